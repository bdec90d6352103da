"""Bounded samples of labelled rows, for models fitted on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, by the CRC-32 of its
    doc_id as text; true or false also for a null doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` different rows (``doc_id, label``) of each label,
    picked by a hash of doc_id, so that the choice doesn't depend on partitions.
    Spark drops the rest before it shuffles."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = rows.select("doc_id", "label", F.dense_rank().over(order).alias("place"))
    return ranked.where(F.col("place") <= per_class).select("doc_id", "label").distinct()


def sampled_texts(docs: DataFrame, chosen: DataFrame) -> list[Row]:
    """``doc_id, label, text`` of the ``chosen`` documents, in order.  Of rows that
    repeat a doc_id, the first text counts, so the result is as bounded as
    ``chosen``, which each task holds."""
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts.orderBy("doc_id", "label").collect()
