"""Exact order statistics per group, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_UNIT = 64


def conformal_quantile(rows: DataFrame, group: str, value: str, percent: int, bins_per_unit: int = BINS_PER_UNIT) -> DataFrame:
    """``group, n, quantile``: of the n values of a group, the k-th smallest, k being
    ``percent`` of n + 1, rounded up; null if k is larger than n.

    So many values of a further, equally distributed row stay within it.  Counts
    per narrow bin of values show which bin holds the k-th one, and only that bin
    is sorted.  Rows with a null group or value are left out.
    """
    binned = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).alias("_value"), F.floor(F.col(value) * bins_per_unit).alias("_bin"))
    counts = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_here"))
    whole, order = Window.partitionBy(group), Window.partitionBy(group).orderBy("_bin")
    counts = counts.withColumns({"n": F.sum("_here").over(whole), "_until": F.sum("_here").over(order)})
    counts = counts.withColumn("_k", F.floor((percent * (F.col("n") + 1) + 99) / 100))
    rank = (F.col("_k") - F.col("_until") + F.col("_here")).alias("_rank")
    hit = counts.where("_k > _until - _here and _k <= _until").select(group, "_bin", rank)
    place = F.row_number().over(Window.partitionBy(group).orderBy("_value"))
    found = (binned.join(hit, [group, "_bin"]).withColumn("_place", place).where("_place = _rank")
             .select(group, F.col("_value").alias("quantile")))
    return counts.groupBy(group).agg(F.first("n").alias("n")).join(found, group, "left")
