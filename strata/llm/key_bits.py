"""A small table of bits that rules out most keys before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each key, and the most bits of a table: 8 MB, which the driver builds and every task may have to hold.
_PER_KEY, _LEAST, _MOST = 8, 1 << 12, 1 << 26


class KeyBits:
    """Says of 64-bit hashes whether they may be among the keys: never no for a key, rarely yes for others.

    Beyond 8 million keys the table no longer grows and lets more and more
    other hashes pass.  A join afterwards has to decide in any case.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._words = words

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.int64(64 * len(self._words) - 1)
        return (self._words[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def key_bits(keys: DataFrame, column: str) -> KeyBits:
    """The table for a column of evenly spread, signed 64-bit hashes.  ``keys`` is read twice, so pass a saved table."""
    size = min(max(1 << (_PER_KEY * keys.count()).bit_length(), _LEAST), _MOST)
    bit = F.col(column).bitwiseAND(F.lit(size - 1))
    found = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int({column} & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(size // 64, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return KeyBits(words)
