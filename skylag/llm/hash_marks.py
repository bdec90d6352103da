"""A fixed-size bitmap of hashes that tasks can test against.

It says "perhaps" or "no".  Its size doesn't depend on how many hashes are
marked, so it can be sent to every task at any scale; once many bits are set it
lets more through, which costs time but loses nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 26  # 8 MB
_BUCKET = 32_768  # values in one row of Spark's bitmap functions


def marks(hashes: DataFrame, column: str, bits: int = MARK_BITS) -> np.ndarray:
    """Packed bitmap of the lowest ``bits`` bits of the 64-bit ``column``."""
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    packed = np.zeros(max(1 << bits, _BUCKET) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * _BUCKET // 8
        packed[start:start + _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def marked(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (64-bit) may be among those that ``packed`` was made of."""
    place = hashes.view(np.uint64) & np.uint64(len(packed) * 8 - 1)
    return (packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
