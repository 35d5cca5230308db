"""Words and whole texts as 64-bit codes, for functions that work on Arrow batches.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D).  ``bytes.split`` cuts UTF-8 text at exactly
these, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash

# Multiplier of the polynomial window hash: any large odd number, so that it
# has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


# Characters of text that are worked on together, which bounds a task's memory.
PORTION = 2_000_000


def portions(batches: Iterable, column: str | None = None) -> Iterator:
    """Cut batches (Series of texts, or DataFrames with a text ``column``) into portions of bounded size.

    A text that is longer on its own stays whole.
    """
    for batch in batches:
        texts = batch if column is None else batch[column]
        number = np.cumsum([len(t) if t else 0 for t in texts]) // PORTION
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(number)) + 1):
            yield batch.iloc[part]


def split_words(text: str | None) -> list[bytes]:
    """The words of one text, as UTF-8; no text has no words."""
    return text.encode().split() if text else []


def word_codes(word_lists: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words of a batch in one array, and where each text starts.

    Text i owns ``codes[starts[i]:starts[i + 1]]``.
    """
    lists = list(word_lists)
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(words) for words in lists], out=starts[1:])
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(lists)), np.uint64, int(starts[-1]))
    return codes, starts


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


class RangeHash:
    """Hashes of any range of words of a code array, each in constant time.

    Keeps running sums of ``code * BASE**position`` modulo 2**64; a range's
    sum, moved back to position 0, depends on its words and their order only.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers(_BASE, len(codes)), out=self._sums[1:])
        self._back = self._powers(_INVERSE, len(codes) + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(max(n, 1), base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers)[:n]

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges ``first`` (inclusive) to ``end`` (exclusive)."""
        return mix((self._sums[end] - self._sums[first]) * self._back[first])


def window_starts(starts: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words fits into its own text."""
    lengths = np.diff(starts)
    fits = np.maximum(lengths - size + 1, 0)
    total = int(fits.sum())
    first = np.repeat(starts[:-1] - (np.cumsum(fits) - fits), fits)
    return first + np.arange(total)


def as_signed(codes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return codes.astype(np.uint64).view(np.int64)
