"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the product of two terms'
vectors is the weight of their occurring together.  So the model can learn
that an insult counts for more beside the mention of a group, which adding up
single weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.sampling import in_fold, sample_per_class, sampled_texts
from skylag.llm.storage import read_documents
from skylag.llm.text_arrays import SpanHasher, find_words, text_slices
from skylag.sources.tables import read_table

BUCKETS = 1 << 20
SAMPLE_PER_CLASS = 2_500
SAMPLE_MAX_CHARS = 20_000
FACTORS = 4
# A term is used if its share of texts differs between the classes by so many
# standard errors; the rest of a vocabulary is chance.
MIN_DEVIATIONS = 4.0
# Two terms are used as well if, among texts with either one, the other changes
# the share of toxic texts by so many standard errors.  There are far more pairs
# than terms, so chance reaches further.
MIN_PAIR_DEVIATIONS = 6.0
MIN_PAIR_TEXTS = 20
PAIR_BLOCK = 1024
PASSES = 150
STEP, DECAY = 0.1, 1e-4


@dataclass
class FactorizationMachine:
    bias: float
    column: np.ndarray  # bucket -> column, 0 for unused terms
    weights: np.ndarray  # per column
    factors: np.ndarray  # columns x FACTORS

    def scores(self, texts: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Log-odds per text, from (text, column) pairs of the terms in it."""
        pairs = np.zeros(n)
        for f in self.factors.T:
            pairs += np.bincount(texts, f[columns], n) ** 2 - np.bincount(texts, f[columns] ** 2, n)
        return self.bias + np.bincount(texts, self.weights[columns], n) + pairs / 2


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word."""
    starts, ends, rows = find_words(data, offsets)
    return rows, (SpanHasher(data).hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)


def _deviations(toxic: np.ndarray, total: np.ndarray, all_toxic: np.ndarray, all_total: np.ndarray) -> np.ndarray:
    """Root of the likelihood ratio between one share of toxic texts in a group
    and its rest, and one share in both."""

    def fit(k: np.ndarray, n: np.ndarray) -> np.ndarray:
        return k * np.log(np.maximum(k, 1) / np.maximum(n, 1)) + (n - k) * np.log(np.maximum(n - k, 1) / np.maximum(n, 1))

    gain = fit(toxic, total) + fit(all_toxic - toxic, all_total - total) - fit(all_toxic, all_total)
    return np.sqrt(2 * np.maximum(gain, 0))


def telling_pairs(rows: np.ndarray, buckets: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Buckets of terms that tell the classes apart beside another term, from
    distinct (text, bucket) pairs."""
    counts = np.bincount(buckets, minlength=BUCKETS)
    common = np.flatnonzero(counts >= MIN_PAIR_TEXTS)
    total, toxic = counts[common].astype(float), np.bincount(buckets, y[rows], BUCKETS)[common]
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    order = np.argsort(place[buckets], kind="stable")
    rows, places = rows[order], place[buckets][order]

    def block(first: int) -> np.ndarray:
        a, b = np.searchsorted(places, [first, first + PAIR_BLOCK])
        held = np.zeros((len(y), min(PAIR_BLOCK, len(common) - first)), np.float32)
        held[rows[a:b], places[a:b] - first] = 1
        return held

    told = np.zeros(len(common), bool)
    for i in range(0, len(common), PAIR_BLOCK):
        left = block(i)
        left_toxic = left[y > 0]
        for j in range(i, len(common), PAIR_BLOCK):
            right = block(j)
            both, both_toxic = left.T @ right, left_toxic.T @ right[y > 0]
            a, b = np.nonzero(both >= 2)
            n, k = both[a, b].astype(float), both_toxic[a, b].astype(float)
            a, b = a + i, b + j
            strong = _deviations(k, n, toxic[a], total[a]) >= MIN_PAIR_DEVIATIONS
            a, b, n, k = a[strong], b[strong], n[strong], k[strong]
            strong = _deviations(k, n, toxic[b], total[b]) >= MIN_PAIR_DEVIATIONS
            told[a[strong]] = told[b[strong]] = True
    return common[told]


def train(texts: list[str], toxic: list[int], share: float | None = None) -> FactorizationMachine:
    """Fit on texts with labels 0 and 1.  ``share`` is the part of toxic texts
    to expect, where it differs from that of the sample."""
    y = np.array(toxic, float)
    n = len(y)
    found = [(first + rows, buckets) for first, data, offsets in text_slices(pa.array(texts, pa.string()))
             for rows, buckets in [terms(data, offsets)]]
    rows, buckets = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ([], [])))
    rows, buckets = np.divmod(np.unique(rows * BUCKETS + buckets), BUCKETS)
    positives, negatives = max(1.0, y.sum()), max(1.0, n - y.sum())
    with_toxic = np.bincount(buckets, y[rows], BUCKETS) / positives
    with_clean = np.bincount(buckets, 1 - y[rows], BUCKETS) / negatives
    pooled = (np.bincount(buckets, minlength=BUCKETS) + 1) / (n + 2)
    deviations = np.abs(with_toxic - with_clean) / np.sqrt(pooled * (1 - pooled) * (1 / positives + 1 / negatives))
    used = np.flatnonzero((deviations >= MIN_DEVIATIONS) & (min(y.sum(), n - y.sum()) > 0))
    used = np.union1d(used, telling_pairs(rows, buckets, y))
    column = np.zeros(BUCKETS, np.int32)
    column[used] = np.arange(1, len(used) + 1)
    model = FactorizationMachine(0.0, column, np.zeros(len(used) + 1), np.random.default_rng(5).normal(0, 0.05, (len(used) + 1, FACTORS)))
    model.factors[0] = 0
    columns = column[buckets]
    rows, columns = rows[columns > 0], columns[columns > 0]
    squares = [1e-8, np.full_like(model.weights, 1e-8), np.full_like(model.factors, 1e-8)]
    size = len(model.weights)
    for _ in range(PASSES if len(used) else 0):
        error = (y - 1 / (1 + np.exp(-model.scores(rows, columns, n)))) / n
        sums = np.stack([np.bincount(rows, f[columns], n) for f in model.factors.T], axis=1)
        steps = [error.sum(), np.bincount(columns, error[rows], size) - DECAY * model.weights, -DECAY * model.factors]
        for j in range(FACTORS):
            rest = sums[rows, j] - model.factors[columns, j]
            steps[2][:, j] += np.bincount(columns, error[rows] * rest, size)
        squares = [s + g * g for s, g in zip(squares, steps)]
        model.bias += STEP * steps[0] / np.sqrt(squares[0])
        model.weights += STEP * steps[1] / np.sqrt(squares[1])
        model.factors += STEP * steps[2] / np.sqrt(squares[2])
    if not len(used):
        model.bias = float(np.log(positives / negatives)) if n else 0.0
    if share and 0 < y.sum() < n:
        model.bias += float(np.log(share / (1 - share)) - np.log(positives / negatives))
    return model


def train_on_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fit on a bounded sample of the labelled documents: as many toxic as clean
    ones, as far as there are enough, corrected for how common each is.  Labels
    of documents that aren't in ``docs`` are not used."""
    known = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    usable = docs.where(F.length("text") <= SAMPLE_MAX_CHARS)
    chosen = sample_per_class(known.join(usable.select("doc_id"), "doc_id"), per_class)
    rows = sampled_texts(usable, chosen)
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r["text"] for r in rows], [r["label"] for r in rows], share if 0 < share < 1 else None)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` (0 to 1) per row of ``docs`` (``doc_id, text``); null
    text is empty and scores as a text without any known term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            odds = []
            for _, data, offsets in text_slices(batch["text"]):
                rows, buckets = terms(data, offsets)
                columns = model.column[buckets]
                size = len(model.weights)
                rows, columns = np.divmod(np.unique((rows * size + columns)[columns > 0]), size)
                odds.append(model.scores(rows, columns, len(offsets) - 1))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the documents is held out from
    training: those marked ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = train_on_sample(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
