"""Find passages that repeat themselves without a gap: stretches of words with a period.

A run with period q is a stretch in which words q apart are equal, at least
twice as long as q.  Laid over itself, shifted by q, its words match in one
piece: a diagonal of lag q.

1. Seeds: that piece has at least ``SEED`` words, and at least q.  So lags below
   2k need only be looked for where a k-gram occurs twice within 2k words.  k
   doubles from ``SEED`` on, each time for the next longer lags, and only places whose shorter gram
   repeats are indexed again.
2. Occurrence pairs of the same k-gram are enumerated within each text.  A pair
   that continues another pair of its lag lies in the stretch which that one
   covers already, and is passed over in whole blocks.  A text of one word
   repeated a million times thus has a million pairs to extend, not their square.
3. Each remaining pair is extended to the first difference, in steps that halve.

Every text is worked on by itself, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.words import RangeHash, mix, portions, split_words, word_codes

# Fewest words of a run, and the longest seed that every such run must hold.
MIN_WORDS = 12
SEED = 6


def _fenced(word_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words with a code of its own before each text and after the last, and where each text starts.

    No match can run over such a code.
    """
    codes, starts = word_codes(word_lists)
    fences = mix(np.arange(1, len(starts) + 1, dtype=np.uint64))
    return np.insert(codes, starts, fences), starts + np.arange(1, len(starts) + 1)


def _repeated(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the keys that occur more than once, sorted by both."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    same = keys[1:] == keys[:-1]
    twice = np.append(same, False) | np.insert(same, 0, False)
    return keys[twice], places[twice]


def _first_pairs(keys: np.ndarray, places: np.ndarray, before: np.ndarray, lags: range) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with the same key, as far apart as ``lags`` says, with different words before them."""
    group = np.cumsum(np.insert(keys[1:] != keys[:-1], 0, False)) if len(keys) else keys.astype(np.int64)
    # Places of different groups are too far apart to meet.
    spread = group * (int(places.max(initial=0)) + lags.stop + 1) + places
    block = np.flatnonzero(np.append((group[1:] != group[:-1]) | (before[1:] != before[:-1]), True)) + 1
    block_end = block[np.searchsorted(block, np.arange(len(keys)), "right")] if len(keys) else block
    one = np.arange(len(keys))
    other = np.searchsorted(spread, spread + lags.start)
    last = np.searchsorted(spread, spread + lags.stop)
    ones, others = [], []
    while len(one := one[other[one] < last[one]]):
        at = other[one]
        end = np.minimum(block_end[at], last[one])
        new = before[at] != before[one]
        n = (end - at)[new]
        ones.append(np.repeat(one[new], n))
        others.append(np.repeat(at[new] - np.cumsum(n) + n, n) + np.arange(n.sum()))
        other[one] = end
    none = np.zeros(0, np.int64)
    return places[np.concatenate([none, *ones])], places[np.concatenate([none, *others])]


def _extend(ranges: RangeHash, one: np.ndarray, other: np.ndarray, end: int) -> np.ndarray:
    """How many words match from each pair of places on."""
    length = np.zeros(len(one), np.int64)
    step = 1 << max(end, 1).bit_length()
    while step:
        fits = np.flatnonzero(other + length + step <= end)
        a, b = one[fits] + length[fits], other[fits] + length[fits]
        length[fits[ranges.of(a, a + step) == ranges.of(b, b + step)]] += step
        step >>= 1
    return length


def find_runs(word_lists: list[list[bytes]]) -> pd.DataFrame:
    """All runs of some texts: ``text`` (its number), ``start``, ``length`` and ``period``, sorted so.

    A run has at least ``MIN_WORDS`` words and twice its period, which is the
    smallest one it has, and no neighbouring word continues it.
    """
    codes, starts = _fenced(word_lists)
    ranges = RangeHash(codes)
    places, size, found = np.arange(1, len(codes)), SEED, []
    while len(places := places[places + size <= len(codes)]):
        text = np.searchsorted(starts, places, "right").astype(np.uint64)
        keys, places = _repeated(ranges.of(places, places + size) ^ mix(text), places)
        one, other = _first_pairs(keys, places, codes[places - 1], range(1 if size == SEED else size, 2 * size))
        period = other - one
        length = period + _extend(ranges, one, other, len(codes))
        long = length >= np.maximum(MIN_WORDS, 2 * period)
        found.append(np.stack([one, length, period])[:, long])
        places, size = np.sort(places), 2 * size
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    text = np.searchsorted(starts, start, "right") - 1
    runs = pd.DataFrame({"text": text, "start": start - starts[text], "length": length, "period": period})
    # The same stretch also has the multiples of its period.
    return runs.sort_values(["text", "start", "length", "period"]).drop_duplicates(["text", "start", "length"]).sort_values(["text", "start", "period"])


def _collapsed(words: list[bytes], runs: pd.DataFrame) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs["start"] + runs["period"], 1)
    np.add.at(depth, runs["start"] + runs["length"], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def periodic_runs(text: Column) -> Column:
    """Runs of a text and the text without their repetitions.

    A struct of ``runs``, an array of ``start`` (word number from 0), ``length``
    and ``period``, sorted by start and period, and ``collapsed``, the words
    left once each run keeps its first period only, joined by one space.  A NULL
    or empty text has no runs and collapses to an empty text.
    """
    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in portions(batches):
            words = [split_words(t) for t in texts]
            runs = [[] for _ in words]
            collapsed = [None] * len(words)
            for number, own in find_runs(words).groupby("text"):
                runs[number] = own[["start", "length", "period"]].to_dict("records")
                collapsed[number] = _collapsed(words[number], own)
            yield pd.DataFrame({"runs": runs, "collapsed": [(b" ".join(w) if c is None else c).decode() for w, c in zip(words, collapsed)]})

    return find(text)
