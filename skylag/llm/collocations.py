"""Phrases whose words stand together more often than their parts suggest.

Every sequence of up to four words gets a fingerprint, so counting them shuffles
numbers and not text, packed into one row per task and shard of fingerprints.
Each count carries a pointer to one occurrence, from which only frequent phrases
are spelled out.  A sequence can be frequent only if its shorter parts are, so
lengths are counted one after the other, and rare parts rule out most of the
longer sequences before they leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.hash_marks import marked, marks
from skylag.llm.storage import read_documents, stored
from skylag.llm.text_arrays import SpanHasher, find_words, mixed, text_slices

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# A phrase goes if a longer candidate around it has this percentage of its count.
ABSORBED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
# Equal sequences are merged whenever a task holds this many.
HELD_SEQUENCES = 300_000
# Words of the corpus per shard of fingerprints, which one task merges at once.
SHARD_WORDS = 1_000_000
_BASE, _CHECK_BASE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, *b".,;:!?", *range(0x0A, 0x0E)]] = False
_ENDS_PIECE = ~_IS_WORD
_ENDS_PIECE[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


# What is known of a sequence: two fingerprints, whether different sequences share
# the first, how often it occurs, and where: in the text of that hash, at that byte.
_COUNT = np.dtype([("print", np.uint64), ("text_hash", np.int64), ("n", np.int64), ("check", np.uint32),
                   ("start", np.int32), ("size_bytes", np.int32), ("shared", np.bool_)], align=True)
_CHUNK_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CHUNKED = 64


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word, taken over chunks of eight bytes and, in very long words,
    over all bytes after the first ``_CHUNKED`` at once."""
    chunks = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    hashes, left, start = (ends - starts).astype(np.uint64), np.arange(len(starts)), starts
    for _ in range(0, _CHUNKED, 8):
        size = ends[left] - start
        hashes[left] = mixed(hashes[left] * _BASE + (chunks[start] & _CHUNK_BYTES[np.minimum(size, 8)]))
        left, start = left[size > 8], start[size > 8] + 8
        if not len(left):
            return hashes
    hashes[left] = mixed(hashes[left] * _BASE + SpanHasher(data).hashes(start, ends[left]))
    return hashes


class WordSequences:
    """Fingerprints of all word sequences of a run of texts, each a polynomial over
    the hashes of its words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        self.starts, self.ends, self.rows = find_words(self.data, offsets, _IS_WORD)
        self.pieces = np.searchsorted(np.flatnonzero(_ENDS_PIECE[self.data]), self.starts) + self.rows
        self.words = _word_hashes(self.data, self.starts, self.ends)

    def within_pieces(self, size: int) -> np.ndarray:
        """First words of the sequences of ``size`` words."""
        n = max(0, len(self.starts) - size + 1)
        return np.flatnonzero(self.pieces[:n] == self.pieces[size - 1:])

    def fingerprints(self, at: np.ndarray, size: int, salts: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
        """``salts`` (per word) keep equal sequences of different languages apart."""
        total = self.words[at]
        for i in range(1, size):
            total = total * base + self.words[at + i]
        return mixed(total * base + salts[at])

    def phrase(self, at: int, size: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(at, at + size)).decode()


def _languages(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(code per row, names, a hash per name)."""
    codes = pc.fill_null(column, UNKNOWN_LANGUAGE).dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in codes.dictionary.to_pylist()]
    return codes.indices.to_numpy(zero_copy_only=False), codes.dictionary, np.array(salts, np.uint64)


def word_totals(docs: DataFrame) -> DataFrame:
    """``lang, n``: how many words the texts of each language have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, names, _ = _languages(batch["lang"])
            for first, data, offsets in text_slices(batch["text"], lower=False):
                n = np.bincount(codes[first + find_words(data, offsets, _IS_WORD)[2]], minlength=len(names))
                yield pa.RecordBatch.from_arrays([names, pa.array(n)], ["lang", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _sequences(batch: pa.RecordBatch, size: int, parts: np.ndarray | None, bits: int):
    """Per run of texts: its first row and row offsets, its ``WordSequences``, and
    first words, fingerprints and salts (per word) of those of ``size`` words.
    Where ``parts`` is given, both parts of a word less must be marked there."""
    codes, _, salts = _languages(batch["lang"])
    kept_bits = np.uint64((1 << bits) - 1)
    for first, data, offsets in text_slices(batch["text"], lower=False):
        found = WordSequences(data, offsets)
        salt = salts[codes[first + found.rows]]
        at = found.within_pieces(size)
        if parts is not None:
            shorter, frequent = found.within_pieces(size - 1), np.zeros(len(found.starts), bool)
            frequent[shorter] = marked(parts, found.fingerprints(shorter, size - 1, salt) & kept_bits)
            at = at[frequent[at] & frequent[at + 1]]
        yield first, offsets, found, at, found.fingerprints(at, size, salt) & kept_bits, salt


def _merged(rows: np.ndarray) -> np.ndarray:
    """One of ``rows`` per fingerprint, in ascending order, with their total count.

    Of its occurrences the one in the text with the smallest hash stays, so all
    frequent phrases together point to few texts.
    """
    if not len(rows):
        return rows
    rows = rows.take(np.argsort(rows["print"]))  # much faster than indexing whole records
    prints, checks, hashes = (np.ascontiguousarray(rows[name]) for name in ("print", "check", "text_hash"))
    is_first = np.append(True, prints[1:] != prints[:-1])
    first, entry = np.flatnonzero(is_first), np.cumsum(is_first) - 1
    smallest = np.flatnonzero(hashes == np.minimum.reduceat(hashes, first)[entry])
    merged = rows.take(smallest[np.append(True, np.diff(entry[smallest]) > 0)])
    merged["n"] = np.add.reduceat(rows["n"], first)
    merged["shared"][entry[rows["shared"]]] = True
    merged["shared"][entry[1:][~is_first[1:] & (checks[1:] != checks[:-1])]] = True
    return merged


def _in_shards(rows: np.ndarray, shards: int) -> pa.RecordBatch:
    """``rows``, ordered by fingerprint, as the bytes of those of each shard."""
    edges = np.arange(shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards)
    bounds = np.append(np.searchsorted(rows["print"], edges), len(rows))
    filled = np.flatnonzero(np.diff(bounds))
    places = np.append(bounds[filled], len(rows)) * _COUNT.itemsize
    counts = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(rows)])
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), counts], ["shard", "counts"])


def _packed_counts(docs: DataFrame, size: int, parts: np.ndarray | None, bits: int, shards: int) -> DataFrame:
    """``shard, counts``: what each task counts of the sequences of ``size`` words."""
    sent = docs.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            text_hashes = batch["text_hash"].to_numpy(zero_copy_only=False)
            for first, offsets, found, at, prints, salt in _sequences(batch, size, sent.value, bits):
                rows, row, start = np.zeros(len(at), _COUNT), found.rows[at], found.starts[at]
                rows["print"], rows["n"], rows["text_hash"] = prints, 1, text_hashes[first + row]
                rows["check"] = found.fingerprints(at, size, salt, _CHECK_BASE) >> np.uint64(32)
                rows["start"], rows["size_bytes"] = start - offsets[row], found.ends[at + size - 1] - start
                held.append(rows)
                n_held += len(at)
                if n_held >= HELD_SEQUENCES:
                    yield _in_shards(_merged(np.concatenate(held)), shards)
                    held, n_held = [], 0
        if n_held:
            yield _in_shards(_merged(np.concatenate(held)), shards)

    return docs.mapInArrow(count, "shard long, counts binary")


def _counted(docs: DataFrame, size: int, parts: np.ndarray | None, min_count: int, bits: int, shards: int) -> DataFrame:
    """``print, a, shared, text_hash, start, size_bytes``: fingerprints of ``size``
    words that occur ``min_count`` times or more."""

    def merge(shard: pa.Table) -> pa.Table:
        rows = _merged(np.concatenate([np.frombuffer(counts.as_buffer(), _COUNT) for counts in shard["counts"]]))
        rows = rows[rows["n"] >= min_count]
        columns = {"print": rows["print"].view(np.int64), "a": rows["n"]} | {name: rows[name] for name in ("shared", "text_hash", "start", "size_bytes")}
        return pa.table({name: np.ascontiguousarray(values) for name, values in columns.items()})

    return (_packed_counts(docs, size, parts, bits, shards).groupBy("shard")
            .applyInArrow(merge, "print long, a long, shared boolean, text_hash long, start int, size_bytes int"))


def _counted_by_text(docs: DataFrame, size: int, parts: np.ndarray | None, shared: DataFrame, bits: int) -> DataFrame:
    """``lang, phrase, a`` of the sequences whose fingerprint is in ``shared``."""
    sent = docs.sparkSession.sparkContext.broadcast((parts, marks(shared, "print")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, wanted = sent.value
        for batch in batches:
            for first, _, found, at, prints, _ in _sequences(batch, size, parts, bits):
                at, prints = at[hit := marked(wanted, prints)], prints[hit]
                phrases = pa.array([found.phrase(i, size) for i in at.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(first + found.rows[at])), pa.array(prints.view(np.int64)), phrases],
                                                 ["lang", "print", "phrase"])

    spelled = docs.mapInArrow(spell, "lang string, print long, phrase string")
    return spelled.join(shared.select("print"), "print", "left_semi").groupBy("lang", "phrase").agg(F.count("*").alias("a"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, bits: int = 64, n_words: int = SHARD_WORDS) -> DataFrame:
    """``lang, size, phrase, a``: all sequences of up to ``longest`` words that
    occur ``min_count`` times or more (``a``) in a language.

    ``bits`` is the length of fingerprints.  Where different sequences share one,
    they are told apart by counting them by their text.  ``n_words`` says about how
    many words the texts have, so that no task merges more at once as they grow.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    docs = docs.withColumn("text_hash", F.xxhash64("lang", "text"))
    marked_parts, levels, by_text = None, [], []
    for size in range(1, longest + 1):
        counted = stored(_counted(docs, size, marked_parts, min_count, bits, n_words // SHARD_WORDS + 1), "phrases")
        if not (shared := counted.where("shared")).isEmpty():
            told_apart = _counted_by_text(docs, size, marked_parts, shared, bits).where(F.col("a") >= min_count)
            by_text.append(told_apart.select("lang", F.lit(size).alias("size"), "phrase", "a"))
        levels.append(counted.where("not shared").withColumn("size", F.lit(size)))
        marked_parts = marks(counted, "print")
    return reduce(DataFrame.unionByName, by_text, _spelled(docs, reduce(DataFrame.unionByName, levels)))


def _spelled(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """``lang, size, phrase, a``: each phrase as it stands at its occurrence."""
    sent = docs.sparkSession.sparkContext.broadcast(marks(counted, "text_hash"))

    def pointed_to(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(sent.value, batch["text_hash"].to_numpy(zero_copy_only=False))))

    texts = docs.mapInArrow(pointed_to, docs.schema).dropDuplicates(["text_hash"])
    spelled = F.expr("cast(substring(cast(text as binary), start + 1, size_bytes) as string)")
    lower = F.translate(spelled, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.join(texts, "text_hash").select("lang", "size", F.regexp_replace(lower, r"[\x20\x09]+", " ").alias("phrase"), "a")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of two words or more per language of ``docs``
    (``lang, text``): ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that holds it
    together least, ``n`` all words.  Phrases don't reach over punctuation or line
    ends.  A phrase that mostly occurs inside one longer phrase is left out.  Null
    text has no words; rows without a language form one of their own, ``und``.
    """
    totals = stored(word_totals(docs), "word_totals")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    phrases = stored(frequent_phrases(docs, min_count, longest, bits, n_words), "frequent_phrases")
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    cut = candidates.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Products may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(38,0))) div cast(l + r as decimal(38,0))")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
    inner = inner.select("lang", "a", "words", "part_size", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)).alias("first"))
    around = inner.groupBy("lang", _part(F.col("first"), F.col("part_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    absorbed = F.expr(f"100 * cast(longer as decimal(38,0)) >= {ABSORBED_PERCENT} * cast(a as decimal(38,0))")
    left = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def phrases_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the corpus."""
    return collocations(read_documents(spark, data_dir))
