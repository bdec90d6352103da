"""Exact deduplication by distributed radix partitioning.

Documents are split by their length and first bytes, then by the next bytes,
and so on; a group is done when one document is left in it or its texts have
ended.  Texts are compared by their bytes, so equality rests on no digest.
Each round takes a longer run of bytes, so a corpus with texts of any length
needs few rounds, and only documents that still share a group take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.storage import read_documents, stored

FIRST_BYTES = 64
# Each round compares this many times the bytes of the round before.
WIDENING = 16
# White space that one space replaces; single spaces are left as they are.
_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def compared_bytes(text: str) -> Column:
    """What is compared of column ``text``: its bytes, with each run of white
    space as one space; null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE_SPACE, " ").cast("binary")


def _split(rows: DataFrame, prefix: list[str], width: int) -> DataFrame:
    """One radix pass: rows that agree on ``prefix`` and the next ``width``
    bytes form a group, named by the smallest doc_id in it.  A doc_id that comes
    with several texts can name several groups; ``tag`` tells those apart."""
    rows = rows.withColumn("digit", F.expr(f"if(doc_id is null, null, substring(rest, 1, {width}))"))
    keys = [*prefix, "digit"]
    groups = (rows.where("doc_id is not null").groupBy(*keys)
              .agg(F.min("doc_id").alias("keep"), F.count(F.lit(1)).alias("copies"), F.min(F.xxhash64(*prefix, "rest")).alias("next_tag"))
              .where("copies > 1"))
    # One row per group on the right: a group that holds much of the corpus is
    # split over tasks by adaptive execution.
    joined = rows.join(groups.withColumnRenamed("keep", "next_keep"), keys, "left")
    rest = F.expr(f"substring(rest, {width + 1})")
    text_sha256 = F.col("text_sha256") if "text_sha256" in rows.columns else F.sha2("rest", 256).alias("text_sha256")
    return joined.select(
        "doc_id", text_sha256, F.coalesce("next_keep", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"), F.col("next_tag").alias("tag"),
        F.when(F.col("copies").isNotNull() & (F.octet_length("rest") > width), rest).alias("rest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, keep_id, group_size,
    kept, text_sha256``.

    Texts are equal when they are identical once each run of white space is one
    space; null text is empty.  The smallest doc_id of a group is kept.  Rows
    that repeat one doc_id and its text count in the group and are kept
    together; a row without doc_id is kept and grouped with nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), compared_bytes("text").alias("rest"))
    rows = rows.select("doc_id", "rest", F.octet_length("rest").alias("size"))
    split = _split(rows, ["size"], FIRST_BYTES)
    done, width = [], FIRST_BYTES
    while True:
        current = stored(split, "radix")
        done.append(current.where("rest is null").drop("rest", "tag"))
        active = current.where("rest is not null")
        if active.isEmpty():
            break
        width *= WIDENING
        split = _split(active.drop("group_size"), ["keep_id", "tag"], width)
    result = done[0]
    for finished in done[1:]:
        result = result.unionByName(finished)
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_duplicates(read_documents(spark, data_dir))
