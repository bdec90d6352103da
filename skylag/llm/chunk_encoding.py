"""Token ids of a corpus in which texts repeat each other's passages.

A rolling hash cuts every text where its content says so, so a passage that
many documents share is cut into the same chunks in all of them.  Such chunks
are encoded once.  A cut can fall inside a word, where ids depend on both
sides; so at every join the ids around the cut are turned back into text, and
encoded anew from the last place before the cut to the first one behind it at
which any encoding must begin a token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.byte_bpe import decoded, default_vocabulary, token_bytes, token_ids
from skylag.llm.hash_marks import MARK_BITS, marked, marks
from skylag.llm.storage import read_documents
from skylag.llm.text_arrays import text_slices

# Chunks have about this many bytes, and at least MIN_CHUNK (but for the last).
MEAN_CHUNK = 1024
MIN_CHUNK = 128
ROLLING_BYTES = 32  # bytes that decide on a cut
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)

# Bytes that can't end a white-space character.  A space or line feed behind one
# always begins a token: no token holds white space after anything else.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[:0x21] = _ENDS_WORD[0x7F] = False
_ENDS_WORD[[*range(0x80, 0x8B), 0x9A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def cuts(data: np.ndarray, offsets: np.ndarray, mean_chunk: int = MEAN_CHUNK, min_chunk: int = MIN_CHUNK) -> list[np.ndarray]:
    """Bounds of each text's chunks, between characters.  An empty text has none."""
    rolling = _GEAR[data]
    step = 1
    while step < ROLLING_BYTES:  # each pass doubles the bytes that a hash covers
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        step *= 2
    character = np.append((data & 0xC0) != 0x80, True)[1:]
    places = np.flatnonzero((rolling >= np.uint32((1 << 32) - (1 << 32) // mean_chunk)) & character) + 1
    bounds = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        kept = [a]
        for place in places[np.searchsorted(places, a + ROLLING_BYTES):np.searchsorted(places, b)].tolist():
            if place - kept[-1] >= min_chunk:
                kept.append(place)
        bounds.append(np.array([*kept, b] if b > a else [], np.int64))
    return bounds


def _name(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _hashes(names: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(names), np.int64)[::2]


def _named_chunks(column: pa.Array, mean_chunk: int) -> Iterator[tuple[int, bytes, np.ndarray, list[bytes]]]:
    """(row, bytes, bounds, name of each chunk) per text."""
    for first, data, offsets in text_slices(column, lower=False):
        whole = data.tobytes()
        for i, bounds in enumerate(cuts(data, offsets, mean_chunk)):
            text = whole[offsets[i]:offsets[i + 1]]
            bounds = bounds - offsets[i]
            yield first + i, text, bounds, [_name(text[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def _forced_starts(ids: np.ndarray, spelled: list[bytes]) -> np.ndarray:
    """Places in ``ids`` at which any encoding of this text begins a token."""
    first = np.array([spelled[i][0] for i in ids.tolist()], np.uint8)
    last = np.array([spelled[i][-1] for i in ids.tolist()], np.uint8)
    return np.flatnonzero(np.isin(first[1:], (0x20, 0x0A)) & _ENDS_WORD[last[:-1]]) + 1


def joined(parts: list[np.ndarray], vocabulary: str) -> np.ndarray:
    """Ids of the text whose successive chunks have the ids ``parts``."""
    spelled = token_bytes(vocabulary)
    done, open_parts = [], []  # ids that no later chunk changes; those since the last forced start

    def close() -> None:
        ids = np.concatenate(open_parts)
        done.append(ids if len(open_parts) == 1 else token_ids(decoded(ids, vocabulary).decode(), vocabulary))

    for ids in parts:
        starts = _forced_starts(ids, spelled)
        if len(starts):
            open_parts.append(ids[:starts[0]])
            close()
            done.append(ids[starts[0]:starts[-1]])
            open_parts = [ids[starts[-1]:]]
        else:
            open_parts.append(ids)
    if open_parts:
        close()
    return np.concatenate([np.zeros(0, np.uint32), *done]).astype(np.uint32)


def shared_chunk_marks(docs: DataFrame, mean_chunk: int = MEAN_CHUNK, bits: int = MARK_BITS) -> np.ndarray:
    """Bitmap of the chunks that occur more than once."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [name for *_, chunk_names in _named_chunks(batch["text"], mean_chunk) for name in chunk_names]
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(found))], ["hash"])

    counted = docs.select("text").mapInArrow(names, "hash long").groupBy("hash").count()
    return marks(counted.where("count > 1"), "hash", bits)


def _batches(rows: Iterator[tuple], fields: list[tuple[str, pa.DataType]], max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, cut by the size of their binary values."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held), fields)], [n for n, _ in fields])

    for row in rows:
        held.append(row)
        size += 50 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > max_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


class _Encoder:
    """What tasks need: the vocabulary and the bitmap of shared chunks.  Ids are
    kept in two bytes where the vocabulary allows it."""

    def __init__(self, docs: DataFrame, vocabulary: str, mean_chunk: int):
        self.vocabulary, self.mean_chunk = vocabulary, mean_chunk
        self.id_type = "<u2" if len(token_bytes(vocabulary)) <= 1 << 16 else "<u4"
        self.shared = docs.sparkSession.sparkContext.broadcast(shared_chunk_marks(docs, mean_chunk))

    def ids(self, text: bytes) -> bytes:
        return token_ids(text.decode(), self.vocabulary).astype(self.id_type).tobytes()

    def texts(self, column: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray, list[bytes], np.ndarray]]:
        """(row, bytes, bounds, names, which are shared) of the chunks per text."""
        for row, text, bounds, names in _named_chunks(column, self.mean_chunk):
            yield row, text, bounds, names, marked(self.shared.value, _hashes(names))

    def whole_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """``doc_id, ids`` of texts without shared chunks."""
        for batch in batches:
            for row, text, _, _, shared in self.texts(batch["text"]):
                if not shared.any():
                    yield batch["doc_id"][row].as_py(), self.ids(text)

    def shared_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """``name, chunk``; the last chunks that the task has seen aren't repeated."""
        sent: set[bytes] = set()
        for batch in batches:
            for _, text, bounds, names, shared in self.texts(batch["text"]):
                for i in np.flatnonzero(shared).tolist():
                    if names[i] not in sent:
                        yield names[i], text[bounds[i]:bounds[i + 1]]
                        sent.add(names[i])
            if len(sent) > 100_000:
                sent.clear()

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """``doc_id, text_no, part, name, ids`` of texts with shared chunks: a row
        per shared chunk, without ids, and one per stretch between them."""
        text_no = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, text, bounds, names, shared in self.texts(batch["text"]):
                if not shared.any():
                    continue
                text_no += 1
                edges = [0, *(np.flatnonzero(shared[1:] | shared[:-1]) + 1).tolist()]
                for part, (at, end) in enumerate(zip(edges, [*edges[1:], len(names)])):
                    # A stretch of its own needs a name that no chunk has.
                    name = names[at] if shared[at] else f"{text_no}:{part}".encode()
                    own = None if shared[at] else self.ids(text[bounds[at]:bounds[end]])
                    yield batch["doc_id"][row].as_py(), text_no, part, name, own

    def encoded_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, chunk in zip(batch["name"], batch["chunk"]):
                yield name.as_py(), self.ids(chunk.as_py())

    def joined_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, parts in zip(batch["doc_id"], batch["parts"]):
                ids = joined([np.frombuffer(p["ids"].as_py(), self.id_type) for p in parts], self.vocabulary)
                yield doc_id.as_py(), ids.astype(self.id_type).tobytes()


_COLUMNS = {"doc_id": ("long", pa.int64()), "text_no": ("long", pa.int64()), "part": ("int", pa.int32()),
            "name": ("binary", pa.binary()), "chunk": ("binary", pa.binary()), "ids": ("binary", pa.binary())}


def _mapped(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """``columns`` of the tuples that ``task`` makes of Arrow batches."""
    fields = [(c, _COLUMNS[c][1]) for c in columns]
    return rows.mapInArrow(lambda batches: _batches(task(batches), fields), ", ".join(f"{c} {_COLUMNS[c][0]}" for c in columns))


def encode(docs: DataFrame, vocabulary: str | None = None, mean_chunk: int = MEAN_CHUNK) -> tuple[DataFrame, str]:
    """``(rows, id_type)``: ``rows`` has ``doc_id`` and ``ids``, the token ids as
    bytes that numpy reads as ``id_type``, per row of ``docs`` (``doc_id, text``).

    Null text is empty and has no ids.  Rows that repeat a doc_id, and rows
    without one, are encoded each for itself.  ``docs`` is read several times, so
    it should be a stored table.  ``vocabulary`` is a rank file.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    encoder = _Encoder(docs, vocabulary or default_vocabulary(), mean_chunk)
    # One copy per chunk survives the partial aggregation of each task.
    chunks = _mapped(docs, encoder.shared_chunks, ["name", "chunk"]).groupBy("name").agg(F.min("chunk").alias("chunk"))
    encoded = _mapped(chunks, encoder.encoded_chunks, ["name", "ids"]).withColumnRenamed("ids", "shared_ids")
    parts = _mapped(docs, encoder.parts, ["doc_id", "text_no", "part", "name", "ids"]).join(encoded, "name", "left")
    texts = parts.groupBy("text_no").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", F.coalesce("ids", "shared_ids").alias("ids")))).alias("parts"))
    rows = _mapped(docs, encoder.whole_texts, ["doc_id", "ids"]).unionByName(_mapped(texts.select("doc_id", "parts"), encoder.joined_texts, ["doc_id", "ids"]))
    return rows, encoder.id_type


def decode(rows: DataFrame, id_type: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, text`` of the result of :func:`encode`."""
    vocabulary = vocabulary or default_vocabulary()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decoded(np.frombuffer(ids.as_py(), id_type), vocabulary).decode("utf-8", "replace") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(spell, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text
    that they decode to."""
    rows, id_type = encode(read_documents(spark, data_dir))
    vocabulary = default_vocabulary()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numerals = list(map(str, range(len(token_bytes(vocabulary)))))
        for batch in batches:
            found = []
            for packed in batch["ids"]:
                ids = np.frombuffer(packed.as_py(), id_type)
                listed = ",".join(map(numerals.__getitem__, ids.tolist()))
                text = decoded(ids, vocabulary).decode("utf-8", "replace")
                found.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            n_tokens, ids_sha256, decoded_sha256 = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_tokens, pa.int64()), pa.array(ids_sha256, pa.string()), pa.array(decoded_sha256, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
