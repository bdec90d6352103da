"""Ranked search of a corpus for many items at once.

An item's score of a document depends only on how often its terms occur there
and on how long the document is, in coarse steps.  So documents are restricted
to the words of the items; those that then look the same form a class, and each
class is scored once.  Its members take their places in the ranking by doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.storage import read_documents, stored
from skylag.llm.text_arrays import SpanHasher, find_words, text_slices
from skylag.sources.tables import read_table

TOP = 10
# Items searched for in one pass over the corpus.
ITEMS_PER_PASS = 2_000
# Scores held at once by a task: terms or items, times classes.
CELLS = 4_000_000
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its different ``terms``; rows that share an item_id are one item."""
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0))
    return items.select("item_id", F.explode(terms).alias("term")).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


class Vocabulary:
    """Words by number, found by their hash and then compared."""

    def __init__(self, words: list[str]):
        spelled = [w.encode() for w in words]
        ends = np.cumsum([0, *map(len, spelled)])
        self.data = np.frombuffer(b"".join(spelled), np.uint8)
        self.starts, self.lengths = ends[:-1], np.diff(ends)
        hashes = SpanHasher(self.data).hashes(ends[:-1], ends[1:])
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word of ``data``, or -1."""
        if not len(self.order):
            return np.full(len(starts), -1)
        hashes = SpanHasher(data).hashes(starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = np.where(self.hashes[at] == hashes, self.order[at], -1)
        found[(found >= 0) & (self.lengths[found] != ends - starts)] = -1
        hit = np.flatnonzero(found >= 0)
        sizes = (ends - starts)[hit]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        differs = data[np.repeat(starts[hit], sizes) + within] != self.data[np.repeat(self.starts[found[hit]], sizes) + within]
        found[hit[np.repeat(np.arange(len(hit)), sizes)[differs]]] = -1
        return found


def term_bags(docs: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, length`` (all terms, with repeats) and ``bag``, how often each
    of ``words`` occurs, as pairs of 32-bit numbers, per row of ``docs``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(words))
    n_words = len(words) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], lower=False):
                data, n = _LOWER[data], len(offsets) - 1
                starts, ends, rows = find_words(data, offsets)
                numbers = vocabulary.value.numbers(data, starts, ends)
                keys, times = np.unique(rows[numbers >= 0] * n_words + numbers[numbers >= 0], return_counts=True)
                pairs = np.stack([keys % n_words, times], axis=1).astype("<u4").tobytes()
                bounds = np.searchsorted(keys, np.arange(n + 1) * n_words) * 8
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, n), pa.array(np.bincount(rows, minlength=n)),
                     pa.array([pairs[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "length", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, bag binary")


def document_frequencies(bags: DataFrame, n_words: int) -> np.ndarray:
    """How many rows hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")[::2], minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    found = np.zeros(n_words, np.int64)
    for row in bags.select("bag").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row["word"]] = row["n"]
    return found


def _best(scores: np.ndarray, first: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest positive scores, equal ones by ``first``."""
    at = np.flatnonzero(scores > 0)
    if len(at) > top:
        at = at[scores[at] >= np.partition(scores[at], len(at) - top)[len(at) - top]]
    return at[np.lexsort((first[at], -scores[at]))[:top]]


def class_scores(classes: DataFrame, weights: np.ndarray, items: list[np.ndarray], top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``score``, ``bag, step, first`` of each
    task's best classes."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, CELLS // (len(weights) + len(items) + 1))
            for part in (batch.slice(i, size) for i in range(0, len(batch), size)):
                bags, first = part["bag"].to_pylist(), part["first"].to_numpy()
                pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
                column = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                word, times = pairs[:, 0], pairs[:, 1]
                gained = np.zeros((len(weights), len(bags)), np.int64)
                gained[word, column] = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * part["step"].to_numpy()[column]))
                found = [(i, gained[terms].sum(axis=0)) for i, terms in enumerate(items)]
                best = [(i, scores, _best(scores, first, top)) for i, scores in found]
                at = np.concatenate([b for *_, b in best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([i for i, *_ in best], [len(b) for *_, b in best]), pa.int64()),
                     pa.array(np.concatenate([s[b] for _, s, b in best]), pa.int64()),
                     *(part[c].take(pa.array(at)) for c in ("bag", "step", "first"))], ["item", "score", "bag", "step", "first"])

    return classes.mapInArrow(score, "item long, score long, bag binary, step long, first long")


def _search(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """The ranking for ``items``, pairs of an item_id and its terms."""
    spark = docs.sparkSession
    words = sorted({t for _, terms in items for t in terms})
    number = {w: i for i, w in enumerate(words)}
    bags = stored(term_bags(docs, words), "term_bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_frequencies(bags, len(words)).tolist()], np.int64)
    wide = F.col("length").cast("decimal(38,0)") * (90 * n_docs)
    step = F.when(F.col("length") > 0, 10 + F.floor((wide - wide % max(n_terms, 1)) / max(n_terms, 1))).cast("long")
    held = bags.where((F.octet_length("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "bag", step.alias("step"))
    classes = held.groupBy("bag", "step").agg(F.min("doc_id").alias("first"))
    scored = class_scores(classes, weights, [np.array([number[t] for t in terms], np.int64) for _, terms in items], top)
    # At most ``top`` classes matter per item: each has a member that goes before
    # all members of the classes behind it.
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = stored(scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place", "first"), "best_classes")
    chosen = F.broadcast(best.select("bag", "step").distinct())  # at most ``top`` rows per item of this pass
    within = Window.partitionBy("bag", "step").orderBy("doc_id")
    members = held.join(chosen, ["bag", "step"], "left_semi").withColumn("place", F.row_number().over(within)).where(F.col("place") <= top)
    ranked = best.join(members.drop("place"), ["bag", "step"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The ``top`` rows of ``docs`` (``doc_id, text``) for each of ``items``
    (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits; rare terms weigh more, and long
    documents need more of them.  Null text has no terms.  Rows of one item_id are
    one item; rows that repeat a doc_id are ranked each for itself.  Rows without
    doc_id count in the statistics but aren't ranked.  Items without a term that
    occurs have no rows.
    """
    terms = stored(item_terms(items), "item_terms")
    passes = -(-terms.count() // items_per_pass)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(passes):
        of_pass = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id").collect()
        if of_pass:
            found = found.unionByName(_search(docs, [(r["item_id"], r["terms"]) for r in of_pass], top))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
