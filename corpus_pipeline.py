"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, written as
Parquet, and decides about all of them.  All but the last return documents
with their columns unchanged.  A doc_id can come with several texts; each is
decided about by itself.  A row without doc_id is treated like the others, and
goes if it equals one of them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.decontamination import benchmark_leaks
from skylag.llm.exact_dedup import compared_bytes, exact_duplicates
from skylag.llm.language_id import in_known_language, train_on_sample
from skylag.llm.near_dedup import near_duplicates
from skylag.llm.packing import pack_documents
from skylag.llm.storage import read_documents, stored
from skylag.sources.tables import read_table

# A document goes if no language has this share of its words.
MIN_LANGUAGE_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    return in_known_language(docs, train_on_sample(docs), MIN_LANGUAGE_SHARE)


# Rows without doc_id are numbered from here on, behind all others.
_NAMELESS = 1 << 62


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has it."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _document_number() -> Column:
    """The doc_id; a row without one is numbered by its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(F.lit(_NAMELESS - 1)) + _NAMELESS)


def _with_numbers(docs: DataFrame, document: str, row: str) -> DataFrame:
    """``docs`` with the number of each document and that of each row.  They are the
    same, but for a doc_id that comes with several texts: these get hashes below zero."""
    rows = docs.withColumn(document, _document_number())
    several = stored(rows.groupBy(document).count().where("count > 1").select(document, F.lit(True).alias(row)), "repeated_ids")
    own = F.xxhash64(document, "text").bitwiseOR(F.lit(-1 << 63))
    return rows.join(several, document, "left").withColumn(row, F.when(F.col(row), own).otherwise(F.col(document)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, and one of rows that are repeated."""
    document, digest = _free_name(docs, "document"), _free_name(docs, "digest")
    copies = (exact_duplicates(docs.select(_document_number().alias("doc_id"), "text")).where("not kept")
              .select(F.col("doc_id").alias(document), F.col("text_sha256").alias(digest)))
    rows = docs.withColumns({document: _document_number(), digest: F.sha2(compared_bytes("text"), 256)})
    # Rows that repeat a doc_id and its text can differ in other columns; maps have no order.
    order = [F.xxhash64("text"), *[c for c, kind in docs.dtypes if c != "text" and not re.search("map<|variant", kind)]]
    single = rows.groupBy(document, digest).agg(F.min_by(F.struct(*docs.columns), F.struct(*order)).alias("row"))
    return single.join(copies, [document, digest], "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies: that with the smallest doc_id."""
    document, row = _free_name(docs, "document"), _free_name(docs, "row")
    rows = _with_numbers(docs, document, row)
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    members = stored(found.join(rows.select(row, document), row), "near_copies")
    kept = (members.groupBy("component_id").agg(F.min(F.struct(document, row)).alias("first"), F.count(F.lit(1)).alias("size"))
            .where("size > 1").select("component_id", F.col(f"first.{row}").alias("kept_row")))
    copies = members.join(kept, "component_id").where(F.col(row) != F.col("kept_row")).select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    document, row = _free_name(docs, "document"), _free_name(docs, "row")
    rows = _with_numbers(docs, document, row)
    leaks = benchmark_leaks(rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    rows = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), name)
    return rows
