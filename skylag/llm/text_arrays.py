"""Whole Arrow batches of text as flat numpy arrays.

Splitting, hashing and table lookups run over all bytes of a batch at once, so
a task spends its time in compiled loops rather than per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; a longer single text is still taken whole.
SLICE_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_WORD_BYTE = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    IS_WORD_BYTE[_low:_high] = True
IS_LETTER_BYTE = IS_WORD_BYTE.copy()
IS_LETTER_BYTE[0x30:0x3A] = False


def text_slices(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about SLICE_BYTES;
    null text is empty.  ``offsets`` has one entry more than the run has rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = IS_WORD_BYTE):
    """(starts, ends, row of each word): maximal runs of word bytes in a row."""
    inside = word_byte[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(offsets, starts, "right") - 1


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Karp-Rabin hashes of any spans of one byte array, each in constant time
    after one pass over the bytes."""

    _powers = powers(_BASE, SLICE_BYTES)
    _inverses = powers(_BASE_INVERSE, SLICE_BYTES)

    def __init__(self, data: np.ndarray):
        if len(data) > len(self._powers):
            SpanHasher._powers = powers(_BASE, len(data))
            SpanHasher._inverses = powers(_BASE_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def row_sums(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum of ``values`` per row index."""
    return np.bincount(rows, weights=values, minlength=n_rows)
