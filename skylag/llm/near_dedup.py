"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most r bits agree on at least two of r + 2
blocks of their bits.  Fingerprints are dealt out by every pair of blocks, and
each shard of equal blocks gets a BK-tree that its members search.  Shards are
small however many documents there are, every pair within r bits meets in one,
and no tree passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.bk_forest import BKForest, merge
from skylag.llm.components import connected_components
from skylag.llm.storage import read_documents, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints in one tree; a shard with more has several trees, and all its
# members search each of them.
TREE_SIZE = 20_000
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half the hashes of the shingles.
    Letters A-Z are lower-cased; a text with no word has fingerprint zero."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BITS_AT_ONCE):
        part = hashes[at:at + _BITS_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (a signed 64-bit fingerprint) per row of ``docs``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, bits long")


def _shard_keys(max_distance: int) -> list:
    """One column per pair of blocks: the pair's number and its bits."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    pairs = np.array([a | b for a, b in combinations(masks, 2)], np.uint64).view(np.int64).tolist()
    return [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(pair).cast("long"))) for i, pair in enumerate(pairs)]


def links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of nodes that connect all fingerprints linked by at most
    ``max_distance`` differing bits.  ``nodes`` has one row ``node, bits`` per
    distinct fingerprint; links that a chain of others implies are left out."""
    dealt = nodes.select("node", "bits", F.explode(F.array(*_shard_keys(max_distance))).alias("shard"))
    shared = dealt.groupBy("shard").count().where("count > 1")
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("node"), trees).cast("int")
    placed = (dealt.join(shared, "shard").select("shard", "node", "bits", own.alias("own"), trees.alias("trees"))
              .select("shard", "node", "bits", "own", F.explode(F.sequence("own", F.col("trees") - 1)).alias("tree"))
              .select("shard", "tree", (F.col("own") != F.col("tree")).alias("visits"), "node", "bits"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if carried is not None:
                table = pa.concat_tables([carried, table])
            shard, tree = (table[c].to_numpy() for c in ("shard", "tree"))
            node, bits = table["node"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
            visits = table["visits"].combine_chunks().to_numpy(zero_copy_only=False)
            new = np.ones(len(node), bool)
            new[1:] = (shard[1:] != shard[:-1]) | (tree[1:] != tree[:-1])
            group = np.cumsum(new) - 1
            # A group's tree comes first, then its visitors.  The last group may
            # go on in the next batch, so its tree goes along.
            last = group == group[-1]
            carried = table.filter(pa.array(last & ~visits))
            indexed = np.flatnonzero(~visits)
            forest = BKForest(bits, group) if len(indexed) == len(node) else None
            if forest is None:
                order = np.concatenate([indexed, np.flatnonzero(visits)])
                node, bits, group = node[order], bits[order], group[order]
                forest = BKForest(bits, group[:len(indexed)])
            root_of = np.full(group.max() + 1, -1)
            root_of[group[forest.roots]] = forest.roots
            labels = np.arange(len(node))
            queries = np.flatnonzero(root_of[group] >= 0)
            for a, b in forest.near(queries, root_of[group[queries]], max_distance):
                merge(labels, a, b)
            moved = np.flatnonzero(labels != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[labels[moved]])], ["a", "b"])

    return (placed.repartition("shard", "tree").sortWithinPartitions("shard", "tree", "visits")
            .mapInArrow(connect, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id reachable over links.

    Null and empty texts share fingerprint zero and link like any others.  A
    row without doc_id gets a fingerprint and, if other documents share it,
    their component.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = connected_components(links(nodes.where("node is not null"), max_distance))
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(read_documents(spark, data_dir))
