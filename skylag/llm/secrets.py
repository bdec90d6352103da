"""Secrets in texts: known formats, and credential values that are hard to guess.

A value after a credential word may be a placeholder or a real secret.  How
many guesses it withstands tells them apart: dynamic programming finds the
cheapest way to cut it into words, dates, repeats, keyboard walks and spans
that only brute force can find.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.spans import span_summary
from skylag.llm.storage import read_documents, stored
from skylag.llm.text_arrays import SpanHasher, find_words, text_slices

BASE_KINDS = ["assign", "access", "hex"]
GUESSED_KIND = "credential"
MIN_GUESSES_LOG10 = 10.0

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Wider credential contexts than the base format; the value may hold any
# printable characters.  In quotes it ends at the closing one, else at white space.
_CONTEXT = re.compile(r"""(?ai)(?<![a-z0-9])(?:pwd|pass|passphrase|password|passwd|credentials?|auth|bearer|private_?key|access_?key|client_?secret|secret|token|api_?key)["']?[\x20\t]*(?:=>|:=|[:=])[\x20\t]*(?:"((?:\\[!-~]|[!#-\[\]-~¡-ɏ]){6,})"|'((?:\\[!-~]|[!-&(-\[\]-~¡-ɏ]){6,})'|`((?:\\[!-~]|[!-\[\]-_a-~¡-ɏ]){6,})`|(?!"[^"\s]{0,5}"|'[^'\s]{0,5}'|`[^`\s]{0,5}`)["'`]?([!-~¡-ɏ]{6,}))""")
# What can follow a value without quotes and not belong to it.
_CLOSING = "\"'`.,;:!?)]}>"
_URL = re.compile(r"(?ai)[a-z][a-z0-9+.-]*://(?![^/@]*@)")  # one that names no user
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")

# Words that passwords and placeholders are made of, most usual first.
WORDS = (
    "password pass admin test user root secret login welcome letmein master hello dragon monkey qwerty "
    "changeme example sample default dummy placeholder your here enter insert value string token key api "
    "none null true false undefined redacted hidden secure private public access client server database "
    "system guest demo temp love sunshine princess football baseball summer winter spring autumn shadow "
    "michael jordan super star hunter batman trust iloveyou money freedom whatever computer internet"
).split()
# Words of the corpus that count as guessable beside these: the most frequent ones.
COMMON_WORDS = 20_000
_LONGEST = 20
_LEET = str.maketrans("4@3106$57", "aaeiogsst")
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in _ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}


def word_ranks(common: list[str] = ()) -> dict[str, int]:
    """Guesses by which each word is found: WORDS first, then ``common``, most
    frequent first."""
    ranks: dict[str, int] = {}
    for word in (*WORDS, *common):
        ranks.setdefault(word, len(ranks) + 2)
    return ranks


def common_words(docs: DataFrame, size: int = COMMON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``size`` at most, of 3 to 20 letters a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                starts, ends, _ = find_words(data, offsets)
                fits = (ends - starts >= 3) & (ends - starts <= _LONGEST)
                starts, ends = starts[fits], ends[fits]
                _, first, n = np.unique(SpanHasher(data).hashes(starts, ends), return_index=True, return_counts=True)
                whole = data.tobytes()
                words = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").where(F.col("word").rlike(r"^[a-z]+\z")).groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.withColumn("level", F.floor(8 * F.log2("n"))), "word_counts")
    # Levels of frequency are taken whole, from the top, so no task sorts all words.
    lowest, total = None, 0
    for level, words in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += words
        if total > size:
            break
        lowest = level
    chosen = [] if lowest is None else counted.where(F.col("level") >= lowest).select("n", "word").collect()
    return [r["word"] for r in sorted(chosen, key=lambda r: (-r["n"], r["word"]))]


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33)


def guesses_log10(value: str, ranks: dict[str, int] = word_ranks()) -> float:
    """Log10 of the guesses that ``value`` withstands: the cheapest cut into
    words, dates, repeats, keyboard walks and brute-force characters."""
    n = len(value)
    plain = value.lower() if value.isascii() else value
    spelled = plain.translate(_LEET)
    dates = {}
    for m in _DATE.finditer(value):
        dates[m.start()] = m.end()
    walks, runs = array("l", [1]) * n, {p: array("l", [0]) * (n + 1) for p in (1, 2, 3, 4)}
    for i in range(n - 2, -1, -1):
        if (plain[i], plain[i + 1]) in _NEXT:
            walks[i] = walks[i + 1] + 1
        for p, run in runs.items():
            if i + p < n and value[i] == value[i + p]:
                run[i] = run[i + 1] + 1
    best = array("d", [0.0]) + array("d", [math.inf]) * n
    for i in range(n):
        here = best[i]

        def reach(end: int, cost: float) -> None:
            if here + cost < best[end]:
                best[end] = here + cost

        reach(i + 1, _character_cost(value[i]))
        for end in range(i + 3, min(n, i + _LONGEST) + 1):
            rank = ranks.get(plain[i:end]) or 4 * ranks.get(spelled[i:end], 0)
            if rank:
                reach(end, math.log10(rank if value[i:end].islower() else 2 * rank))
        if i in dates:
            reach(dates[i], math.log10(100 if dates[i] - i == 4 else 36_500))
        if walks[i] >= 3:
            reach(i + walks[i], math.log10(47 * 4 * walks[i]))
        for p, run in runs.items():
            times = run[i] // p + 1
            if times >= 2 and p * times >= 3:
                unit = sum(map(_character_cost, value[i:i + p]))
                reach(i + p * times, unit + math.log10(times))
    return best[n]


def find_secrets(text: str, min_guesses_log10: float = MIN_GUESSES_LOG10, ranks: dict[str, int] = word_ranks()) -> list[tuple[str, int, int, float | None]]:
    """Spans ``(kind, start, end, guesses)`` in code points; ``guesses`` is the
    log10 strength of a credential's value.  Base formats are always reported;
    a further credential, or one that goes on behind its base format, only if it
    withstands enough guesses.  Web addresses are no credentials."""
    found = []
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                found.append(("assign", *m.span(), guesses_log10(m[2], ranks)))
        starts, ends = [a for _, a, _, _ in found], [b for _, _, b, _ in found]
        for m in _CONTEXT.finditer(text):
            value = m[m.lastindex].rstrip("\"'`") if m.lastindex == 4 else m[m.lastindex]
            start = m.start(m.lastindex)
            needed = start + len(value.rstrip(_CLOSING) if m.lastindex == 4 else value)
            after = bisect_right(ends, start)  # the first span that ends behind this start
            if len(value) >= 6 and not _URL.match(value) and (after == len(ends) or starts[after] > start or ends[after] < needed):
                strength = guesses_log10(value, ranks)
                if strength >= min_guesses_log10:
                    found.append((GUESSED_KIND, start, start + len(value), strength))
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    return found


def secret_spans(docs: DataFrame, min_guesses_log10: float = MIN_GUESSES_LOG10, common: list[str] = ()) -> DataFrame:
    """``doc_id`` and ``found``, an array of ``(kind, start, end, guesses)``, per
    row of ``docs`` (``doc_id, text``); null text has no spans.  ``common`` lists
    further guessable words, most frequent first."""
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(common))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "guesses"), s)) for s in find_secrets(text.as_py() or "", min_guesses_log10, ranks.value)]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, found array<struct<kind:string,start:long,end:long,guesses:double>>")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, spans and the strongest credential."""
    docs = read_documents(spark, data_dir)
    found = secret_spans(docs, common=common_words(docs))
    return found.select("doc_id", *span_summary(F.col("found"), BASE_KINDS, [GUESSED_KIND]),
                        F.array_max("found.guesses").alias("strongest_log10"))
