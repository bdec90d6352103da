"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated, modified Kneser-Ney model of characters: each
order of n-gram has discounts for counts of one, two and more, and shorter
n-grams count the contexts they occur in.  Characters rather than words keep
texts with many rare words comparable.  Counting, smoothing and scoring are
grouped sums and joins on n-grams, so they spread over a cluster with the
corpus.  A document is kept if its perplexity is within what trusted documents
of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.sampling import in_fold
from skylag.llm.storage import read_documents, stored
from skylag.llm.text_arrays import text_slices
from skylag.sources.tables import read_table

ORDER = 4  # four units of 16 bits fill one 64-bit key; characters above U+FFFF are two units
# A language's threshold is the perplexity that this share of its trusted
# documents stay within.  The quantile comes from the mean and the spread of their
# logarithms, so a language with few trusted documents has a steady one too.
KEPT_SHARE = 0.995
# One in so many trusted documents sets thresholds rather than counts: a model
# finds the texts it has counted too easy.
HELD_OUT = 5
# N-grams up to this number are sent to every task (about 100 MB); beyond it,
# documents' n-grams are shuffled to them.
BROADCAST_NGRAMS = 3_000_000
_START, _END = 2, 3
_UNKNOWN_LANGUAGE = ""


def packed_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram) of every character and the end of each text."""
    n = len(offsets) - 1
    codes = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), np.uint16)
    ends = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80).astype(np.int64) + (data >= 0xF0))])[offsets]
    lengths = np.diff(ends)
    row = np.repeat(np.arange(n), lengths)
    padded = np.full(len(codes) + ORDER * n, _START, np.uint64)
    padded[np.arange(len(codes)) + ORDER * row + ORDER - 1] = codes
    last = ends[1:] + ORDER * np.arange(1, n + 1) - 1
    padded[last] = _END
    keys = np.zeros(len(padded), np.uint64)
    for back in range(ORDER):
        keys[back:] |= padded[:len(padded) - back] << np.uint64(16 * back)
    rows = np.repeat(np.arange(n), lengths + ORDER)
    inside = np.ones(len(padded), bool)
    starts = np.concatenate([[0], last[:-1] + 1]) if n else np.zeros(0, np.int64)
    for i in range(ORDER - 1):
        inside[starts + i] = False
    return rows[inside], keys[inside].view(np.int64)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``(gram, n)`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], lower=False):
                grams, n = np.unique(packed_ngrams(data, offsets)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def document_ngrams(docs: DataFrame) -> DataFrame:
    """``(doc_id, gram, n)`` for the different n-grams of each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for first, data, offsets in text_slices(batch["text"], lower=False):
                rows, grams = packed_ngrams(data, offsets)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                for a, b in zip(bounds, bounds[1:]):
                    grams[a:b].sort()
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(rows)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(first + rows[at])), pa.array(grams[at]), pa.array(n.astype(np.int32))],
                                                 ["doc_id", "gram", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, gram long, n int")


def _discounts(counts: DataFrame) -> Column:
    """What is taken off a count ``n``, from how many n-grams occur once, twice,
    three and four times."""
    few = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (few.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    ones, twos, more = (min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) if a and b else i / 2
                        for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, ones).when(F.col("n") == 2, twos).otherwise(more)


def ngram_probabilities(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``(gram, p)`` for every ``gram`` of ``asked``, under the model with these
    ``counts``.  Both are stored tables."""
    shorter = [lambda c, bits=16 * k: c.bitwiseAND(F.lit((1 << bits) - 1)) for k in range(ORDER)]
    levels = [(counts, asked.select("gram"))]
    for k in range(ORDER - 1, 0, -1):
        of_counts, of_asked = levels[-1]
        levels.append((of_counts.groupBy(shorter[k](F.col("gram")).alias("gram")).agg(F.count(F.lit(1)).alias("n")),
                       of_asked.select(shorter[k](F.col("gram")).alias("gram")).distinct()))
    levels.reverse()
    alphabet = levels[0][0].count() + 1
    below = None
    for k, (seen, wanted) in enumerate(levels, 1):
        seen = stored(seen, "counts")
        taken = seen.withColumn("taken", _discounts(seen)).withColumn("context", F.shiftrightunsigned("gram", 16))
        contexts = taken.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("freed"))
        rows = (wanted.withColumn("context", F.shiftrightunsigned("gram", 16))
                .join(taken.select("gram", (F.col("n") - F.col("taken")).alias("own")), "gram", "left").join(contexts, "context", "left"))
        if below is None:
            rows = rows.withColumn("p_below", F.lit(1 / alphabet))
        else:
            rows = rows.withColumn("below", shorter[k - 1](F.col("gram"))).join(
                below.select(F.col("gram").alias("below"), F.col("p").alias("p_below")), "below")
        p = (F.coalesce("own", F.lit(0.0)) + F.col("freed") * F.col("p_below")) / F.col("total")
        below = stored(rows.select("gram", F.coalesce(p, F.col("p_below")).alias("p")), "probabilities")
    return below


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, perplexity`` of ``docs`` under a model of the texts of
    ``trusted``.  Null text is empty and scored by its end alone; rows with one
    doc_id are scored together."""
    counts = stored(ngram_counts(trusted), "counts")
    table = ngram_probabilities(counts, stored(ngram_counts(docs).select("gram"), "ngrams"))
    if table.count() <= BROADCAST_NGRAMS:
        table = F.broadcast(table)
    return (document_ngrams(docs).join(table, "gram").groupBy("doc_id")
            .agg(F.exp(-F.sum(F.col("n") * F.log("p")) / F.sum("n")).alias("perplexity")))


def quality_filter(docs: DataFrame, trusted_ids: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` per doc_id; rows without one
    can't be told apart and are scored and listed as one document.

    ``trusted_ids`` (``doc_id``) names the documents to learn from.  Each
    language's threshold comes from trusted documents that the model hasn't
    counted; a language without any has the threshold of all.
    With no trusted text at all, every document is kept.
    """
    trusted_ids = trusted_ids.where("doc_id is not null").select("doc_id").distinct()
    held_out = in_fold("doc_id", HELD_OUT, 0)
    # The names of trusted documents grow with the corpus, so both are shuffled.
    trusted = docs.select("doc_id", "text").join(trusted_ids.where(~held_out).hint("merge"), "doc_id", "left_semi")
    languages = docs.groupBy("doc_id").agg(F.coalesce(F.min("lang"), F.lit(_UNKNOWN_LANGUAGE)).alias("lang"))
    scores = stored(perplexities(docs, trusted).withColumnRenamed("doc_id", "scored_id").join(languages, F.expr("scored_id <=> doc_id")).drop("scored_id"), "perplexities")
    known = scores.join(trusted_ids.where(held_out), "doc_id", "left_semi")
    log = F.log("perplexity")
    limit = F.exp(F.avg(log) + NormalDist().inv_cdf(kept_share) * F.stddev(log))
    overall = known.agg(limit).first()[0]
    by_language = known.groupBy("lang").agg(limit.alias("own"))
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    return scores.join(by_language, "lang", "left").select(
        "doc_id", F.nullif("lang", F.lit(_UNKNOWN_LANGUAGE)).alias("lang"), "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it is kept; documents labelled
    as good are trusted."""
    return quality_filter(read_documents(spark, data_dir), read_table(spark, data_dir, "labels").where("quality = 1"))
