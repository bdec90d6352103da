"""Packing tokenised documents into training sequences of a fixed length.

Best-fit-decreasing packing needs only how many pieces have each length, and
there are at most ``capacity`` lengths.  So the plan is made over that
histogram: it says, for runs of equally long pieces, which sequences and
offsets they take.  Pieces then find their slot by their rank among pieces of
their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.byte_bpe import default_vocabulary, token_ids
from skylag.llm.storage import read_documents, stored

CAPACITY = 2048
SEPARATOR_ID = 0
# Pieces of one length are ranked in this many independent groups.
RANK_BLOCKS = 512


def piece_bounds(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a first
    piece that takes the remainder."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_ids])]


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, on
    request, the piece's ``ids``.  A document is its token ids and a closing
    separator; null text is empty, so every row yields at least one piece.
    A control string of the vocabulary in a text is its one id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), SEPARATOR_ID).astype("<u4")
                for piece, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                    part = ids[start:start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part.tobytes()),
                                 *([part.astype(np.int32)] if with_ids else [])))
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), *([("ids", pa.list_(pa.int32()))] if with_ids else [])]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts.  Each row ``(length, first_rank, last_rank,
    sequence_id, per_sequence, offset)`` places the pieces of one length with
    these ranks, ``per_sequence`` to a sequence, side by side from ``offset``.
    """
    plan = []
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room = capacity
                run = (opened, -(-left // (capacity // length)))
                opened += run[1]
            else:
                run = free[room].pop()
                if not free[room]:
                    del free[room]
            sequence, n = run
            fits = room // length
            full = min(n, left // fits)
            for sequences, each in ((full, fits), (1 if full < n and left - full * fits else 0, left - full * fits)):
                if sequences:
                    plan.append((length, rank, rank + sequences * each - 1, sequence, each, capacity - room))
                    free.setdefault(room - each * length, []).append((sequence, sequences))
                    rank, left, sequence, n = rank + sequences * each, left - sequences * each, sequence + sequences, n - sequences
            if n:
                free.setdefault(room, []).append((sequence, n))
        free.pop(0, None)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.  ``pieces`` is read three
    times, so it should be stored.  Equal pieces (repeated rows) each get a slot.
    """
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BLOCKS)).cast("int")
    blocks = pieces.groupBy("length", block.alias("block")).count()
    histogram = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(histogram, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("block", block).withColumn("place", F.row_number().over(within) - 1)
              .join(bases, ["length", "block"]).withColumn("rank", F.col("base") + F.col("place")))
    nth = F.col("rank") - F.col("first_rank")
    # The plan has a few rows per length, however many documents there are.
    return (ranked.join(F.broadcast(plan), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id, text``) and pack all of them into sequences
    of at most ``capacity`` tokens.  ``vocabulary`` is a rank file, by default
    the one in the folder that TOKENIZER_DIR names.  An empty table gives an
    empty result."""
    vocabulary = vocabulary or default_vocabulary()
    return pack_pieces(stored(tokenize_pieces(docs, vocabulary, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes, in sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, data_dir))
