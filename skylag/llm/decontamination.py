"""Finding benchmark passages in a corpus by greedy string tiling.

Windows of five words carry Karp-Rabin hashes.  A join on them seeds pairs of
a document and a benchmark item; runs of seeds on one diagonal are their
common passages.  Tiling marks the longest passage that is still free on both
sides, again and again, so a passage counts wherever and in whatever order its
parts appear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.storage import read_documents, stored
from skylag.llm.text_arrays import SpanHasher, find_words, mixed, powers, text_slices
from skylag.sources.tables import read_table

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
# Benchmark windows up to this number are sent to every task (about 50 MB);
# beyond it, both sides are shuffled by window.
BROADCAST_WINDOWS = 1_000_000
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def word_windows(rows: DataFrame, id_column: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``(id_column, place, window)``: the hash of ``size`` words from each word
    on.  Words are runs of letters and digits, in lower case."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = powers(_WORD_BASE, size)
        for batch in batches:
            ids = batch[id_column].to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch["text"]):
                starts, ends, row = find_words(data, offsets)
                if len(starts) < size:
                    continue
                words = SpanHasher(data).hashes(starts, ends)
                n = len(words) - size + 1
                window = mixed(sum(words[i:i + n] * factors[i] for i in range(size)))
                begins = np.searchsorted(row, np.arange(len(offsets) - 1))
                place = np.arange(n) - begins[row[:n]]
                whole = row[:n] == row[size - 1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + row[:n][whole]], pa.int64()), pa.array(place[whole].astype(np.int32)),
                     pa.array(window[whole].view(np.int64))], [id_column, "place", "window"])

    named = rows.where(F.col(id_column).isNotNull() & F.col("text").isNotNull())
    return named.select(F.col(id_column).cast("long"), "text").mapInArrow(windows, f"{id_column} long, place int, window long")


def tiles(doc_places: np.ndarray, item_places: np.ndarray, size: int = WINDOW_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc place, item place, words)`` from the places of equal
    windows.  The longest comes first; of equally long ones, the one first in
    the item, then in the document."""
    found = []
    order = np.lexsort((doc_places, doc_places - item_places))
    doc, item = doc_places[order], item_places[order]
    while len(doc):
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 1) | (np.diff(item) != 1)
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(doc)))
        best = np.lexsort((doc[begin], item[begin], -length))[0]
        at, words = begin[best], int(length[best]) + size - 1
        a, b = int(doc[at]), int(item[at])
        found.append((a, b, words))
        free = ((doc + size <= a) | (doc >= a + words)) & ((item + size <= b) | (item >= b + words))
        doc, item = doc[free], item[free]
    return found


def _tiled(doc_places: pd.Series, item_places: pd.Series) -> pd.DataFrame:
    found = [tiles(np.asarray(d), np.asarray(i)) for d, i in zip(doc_places, item_places)]
    return pd.DataFrame({"tiles": [len(f) for f in found], "words": [sum(t[2] for t in f) for f in found]})


def _telling_windows(items: DataFrame, sizes: DataFrame, hits: DataFrame, min_coverage: float) -> DataFrame:
    """``(item_id, window)`` without each item's commonest windows.

    A passage of n words covers n - 4 windows, at least a fifth of n.  So a document
    with enough of an item shares a known number of its windows, and at least one is
    left when one fewer than that, those found most often, are ignored.
    """
    found = hits.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    shared = F.ceil(F.lit(min_coverage) * F.col("item_words") / WINDOW_WORDS - 1e-9)
    nth = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n"), "item_place", "window"))
    return (items.join(found, "window").join(sizes, "item_id").withColumn("nth", nth)
            .where(F.col("nth") >= shared).select("item_id", "window").distinct())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold at least ``min_coverage`` of a benchmark item's words
    in passages of five words or more: ``doc_id, item_id, coverage, tiles,
    matched_words, item_words``, one row per document and item.

    Null texts and ids match nothing, and neither do items of fewer than five
    words.  Rows that repeat a doc_id or item_id count once.  Documents and items are
    paired by their rarer windows, so a phrase that all of them hold pairs none.
    """
    items = stored(word_windows(benchmark, "item_id").distinct().withColumnRenamed("place", "item_place"), "benchmark")
    sizes = items.groupBy("item_id").agg((F.max("item_place") + WINDOW_WORDS).alias("item_words"))
    windows = items.select("window").distinct()
    if items.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    hits = stored(word_windows(docs, "doc_id").join(windows, "window", "left_semi"), "benchmark-hits")
    telling = _telling_windows(items, sizes, hits, min_coverage)
    candidates = hits.select("doc_id", "window").join(telling, "window").select("doc_id", "item_id").distinct()
    pairs = (candidates.join(hits, "doc_id").join(items, ["item_id", "window"]).groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.struct("place", "item_place")).alias("seeds")))
    # A seed covers five words at most, which rules out pairs with too few.
    covered = F.size(F.array_distinct("seeds.item_place")) * WINDOW_WORDS
    tiled = F.pandas_udf(_tiled, "struct<tiles:int, words:int>")
    return (pairs.join(sizes, "item_id").where(covered >= min_coverage * F.col("item_words"))
            .withColumn("tiled", tiled("seeds.place", "seeds.item_place"))
            .select("doc_id", "item_id", (F.col("tiled.words") / F.col("item_words")).alias("coverage"),
                    "tiled.tiles", F.col("tiled.words").alias("matched_words"), "item_words")
            .where(F.col("coverage") >= min_coverage))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items."""
    return benchmark_leaks(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
