"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.storage import StoredTable


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest one."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a, b``) that
    isn't the smallest of its component; ``component`` is that smallest node.

    The number of rounds grows with the logarithm of the graph.  Each round is
    written out and replaces the last, so lost executors cost one round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = StoredTable(edges, "edges"), None
    while True:
        mark = current.rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return current.rows.select(F.col("a").alias("node"), F.col("b").alias("component"))
        contracted = StoredTable(_small_star(_large_star(current.rows)), "edges")
        current.drop()
        current, seen = contracted, mark
