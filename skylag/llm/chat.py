"""Formatting conversations for training: reply trees to marked-up transcripts.

Messages form trees by the message each answers.  Every path from a root to a
leaf is a possible conversation; the best ones are chosen by their messages'
scores and written with markers around each turn.  Strings in a text that look
like markers are escaped, so a transcript can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.storage import stored

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Starts of control strings of this and other usual templates.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>"
_TO_ESCAPE = re.compile(rf"([<\[]\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_CONTROL})")


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of ``(role, text)`` turns and the spans to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + BODY, escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(transcript: str) -> list[tuple[str, str]]:
    """The turns of a transcript."""
    turns = []
    for part in transcript.split(TURN)[1:]:
        role, _, text = part.removesuffix(END).partition(BODY)
        turns.append((unescape(role), unescape(text)))
    return turns


def as_reply_chain(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as messages that each
    answer the one before.  Rows of equal turn follow by role and text; null
    turns come first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", "role", "text", place.alias("message_id")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(conv_id, branch, message_id, above_leaf)``: the messages on the
    ``branches`` best root-to-leaf paths of each tree.

    A path's score is the mean score of its messages; ties go to the smaller
    leaf.  A message whose parent is missing is a root.  Messages that answer
    each other in a circle have no root and are on no path.

    Each round of self-joins doubles how far a message sees up its tree, so a
    thread of a thousand replies takes ten rounds.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id")).distinct()
    known = nodes.join(parents.withColumn("found", F.lit(True)), ["conv_id", "parent_id"], "left")
    here = stored(known.select("conv_id", "message_id", F.when(F.col("found"), F.col("parent_id")).alias("up"), "total",
                               F.lit(1).cast("long").alias("steps"), F.col("message_id").alias("root")), "tree")
    leaves = here.join(here.select("conv_id", F.col("up").alias("message_id")).distinct(), ["conv_id", "message_id"], "left_anti")
    # Messages that see their root are done; only the others take another round.
    jumps, longest = [], here.count()
    done, climbing = here.where("up is null"), here.where("up is not null")
    while 1 << len(jumps) <= longest and not climbing.isEmpty():
        jumps.append(climbing.select("conv_id", "message_id", "up"))
        above = done.unionByName(climbing).select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
            F.col("steps").alias("further"), F.col("root").alias("top"))
        higher = stored(climbing.join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("further")).alias("steps"), F.col("top").alias("root")), "tree")
        done, climbing = done.unionByName(higher.where("up is null")), higher.where("up is not null")
    order = Window.partitionBy("conv_id", "root").orderBy(F.desc(F.col("total") / F.col("steps")), "message_id")
    chosen = (done.join(leaves.select("conv_id", "message_id"), ["conv_id", "message_id"], "left_semi")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches))
    path = stored(chosen.select("conv_id", F.col("message_id").alias("branch"), "message_id", F.lit(0).cast("long").alias("above_leaf")), "paths")
    for k, jump in enumerate(jumps):
        path = path.unionByName(stored(path.join(jump, ["conv_id", "message_id"]).select(
            "conv_id", "branch", F.col("up").alias("message_id"), (F.col("above_leaf") + (1 << k)).alias("above_leaf")), "paths"))
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``conv_id, branch`` (the leaf's message_id),
    ``transcript`` and ``learned``, the spans of assistant text in it.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``, with
    message_id unique in a conversation.  Null role and text are empty.
    """
    turns = (best_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
             .groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(F.struct(
                 (-F.col("above_leaf")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch["turns"]]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["branch"], pa.array([t for t, _ in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], spans)],
                ["conv_id", "branch", "transcript", "learned"])

    return turns.mapInArrow(write, "conv_id long, branch long, transcript string, learned array<struct<start:long,end:long>>")


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, transcript, learned in zip(batch["conv_id"].to_pylist(), batch["transcript"].to_pylist(), batch["learned"].to_pylist()):
                turns = parse_turns(transcript)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(transcript[s["start"]:s["end"]]) for s in learned)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(transcript)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.select("conv_id", "transcript", "learned").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
