"""Adaptive context-mixing range coder for token ids that works on many blocks at once.

Each block is coded on its own, from a fresh model, so any block can be read
without the others.  The coder takes one id of every block per step and keeps
the models and coder states of all blocks in arrays; Python's cost per step is
then shared by hundreds of blocks.

Ids are predicted at three orders.  For order 2 and order 1, a block remembers
the id that last followed the same two ids or one id, and how often in a row
that guess was right.  Order 0 is how frequent each id is in all blocks that are
coded together; these frequencies are stored once, beside the blocks.  The
odds with which the three are mixed adapt within each block, apart for agreeing
and differing guesses and for each of their records of success.

A block is laid out as 4 bytes ``RIC2``, the number of ids, the CRC-32 of the
ids and the coded 32-bit words, all numbers little-endian and unsigned.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
MAGIC = b"RIC2"
_SLOT_BITS = 9
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
# Outcomes of the mixing step: the order-2 guess, the order-1 guess, or neither.
_BY_ORDER_2, _BY_ORDER_1, _NEW = 0, 1, 2
# Longest run of right guesses that is told apart, and the counts that each situation starts from.
_TRUST = 3
_FIRST_ODDS = (1, 1, 14)
_STEP, _MOST = 16, 4096


class Frequencies:
    """How often each id occurs: the order-0 prediction that blocks share."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids = ids.astype(np.uint32)
        self.upto = np.concatenate([[0], np.cumsum(counts, dtype=np.uint64)]).astype(np.uint64)

    @classmethod
    def of(cls, blocks: list[np.ndarray]) -> Frequencies:
        return cls(*np.unique(np.concatenate([np.array([], np.uint32), *blocks]), return_counts=True))

    def packed(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.ids, prepend=np.uint32(0)), np.diff(self.upto)]).astype("<u4").tobytes())

    @classmethod
    def unpacked(cls, packed: bytes) -> Frequencies:
        steps, counts = np.frombuffer(zlib.decompress(packed), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.uint32), counts)


class _Model:
    """What each of ``n`` blocks remembers.  Ids are counted from 0 in order of size; ``nothing`` stands for no guess."""

    def __init__(self, n: int, nothing: int) -> None:
        self.seen_2, self.seen_1 = (np.full(n << _SLOT_BITS, nothing, np.uint32) for _ in range(2))
        self.trust_2, self.trust_1 = (np.zeros(n << _SLOT_BITS, np.uint8) for _ in range(2))
        self.first_slot = np.arange(n) << _SLOT_BITS
        self.situations = 2 * (_TRUST + 1) ** 2
        self.odds = np.tile(np.array(_FIRST_ODDS, np.uint64), (n * self.situations, 1))
        self.last = np.zeros(n, np.uint32)
        self.slot_2, self.slot_1 = self.first_slot.copy(), self.first_slot.copy()

    def guess(self, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guesses of order 2 and order 1 for the first ``m`` blocks, and where the odds between them are kept."""
        at_2, at_1 = self.slot_2[:m], self.slot_1[:m]
        two, one = self.seen_2[at_2], self.seen_1[at_1]
        situation = ((two != one) * (_TRUST + 1) + self.trust_2[at_2]) * (_TRUST + 1) + self.trust_1[at_1]
        return two, one, np.arange(m) * self.situations + situation

    def learn(self, m: int, now: np.ndarray, two: np.ndarray, one: np.ndarray, odds_at: np.ndarray, outcome: np.ndarray) -> None:
        """Adapt the odds, remember which ids followed which, and move on."""
        self.odds[odds_at, outcome] += np.uint64(_STEP)
        full = odds_at[self.odds[odds_at, outcome] > _MOST]
        self.odds[full] = (self.odds[full] + np.uint64(1)) >> np.uint64(1)
        for seen, trust, at, guess in ((self.seen_2, self.trust_2, self.slot_2[:m], two), (self.seen_1, self.trust_1, self.slot_1[:m], one)):
            trust[at] = np.where(guess == now, np.minimum(trust[at] + 1, _TRUST), 0)
            seen[at] = now
        shift = np.uint32(32 - _SLOT_BITS)
        mixed = (now + np.uint32(1)) * np.uint32(2654435761)
        self.slot_1[:m] = self.first_slot[:m] + (mixed >> shift)
        self.slot_2[:m] = self.first_slot[:m] + (((mixed ^ self.last[:m]) * np.uint32(2246822519)) >> shift)
        self.last[:m] = now


class _Coder:
    """The interval of every block: ``low`` and ``size``, as 64-bit numbers."""

    def __init__(self, n: int) -> None:
        self.low = np.zeros(n, np.uint64)
        self.size = np.full(n, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def narrow(self, rows: np.ndarray | slice, unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Shrink the intervals to a part; returns the blocks that are due to pass on 32 bits."""
        self.low[rows] += unit * start
        self.size[rows] = unit * width
        due = np.flatnonzero(self.size <= _LOW)
        low, size = self.low[due], self.size[due]
        # An interval across a 32-bit boundary is cut at the boundary, so no carry can follow.
        across = (low >> _WORD) != ((low + size) >> _WORD)
        self.size[due] = np.where(across, (~low + np.uint64(1)) & _LOW, size)
        return due

    def shift(self, due: np.ndarray) -> None:
        self.low[due] <<= _WORD
        self.size[due] <<= _WORD


def _part(odds: np.ndarray, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of each row's outcome among its odds."""
    start = np.where(outcome == _BY_ORDER_2, np.uint64(0), odds[:, 0] + np.where(outcome == _NEW, odds[:, 1], np.uint64(0)))
    return start, odds[np.arange(len(odds)), outcome]


def _longest_first(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which the blocks that still have ids always come first, and how many they are at each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(int(lengths.max(initial=0)))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), steps, "right")


def encode_blocks(blocks: list[np.ndarray], frequencies: Frequencies) -> list[bytes]:
    """Code every block of unsigned 32-bit ids on its own.  ``frequencies`` has to know all ids."""
    lengths = np.array([len(b) for b in blocks], np.int64)
    order, active = _longest_first(lengths)
    n, upto = len(blocks), frequencies.upto
    # One row for each step, so that a step's ids lie side by side.
    ids = np.zeros((len(active), n), np.uint32)
    for column, i in enumerate(order):
        ids[:lengths[i], column] = np.searchsorted(frequencies.ids, blocks[i])
    model, coder = _Model(n, len(frequencies.ids)), _Coder(n)
    # Both parts of an id can pass on a word each; two more end the block.
    words = np.zeros((n, 2 * len(active) + 2), np.uint32)
    used = np.zeros(n, np.int64)

    def code(rows: np.ndarray | slice, start: np.ndarray, width: np.ndarray, total: np.ndarray | np.uint64) -> None:
        due = coder.narrow(rows, coder.size[rows] // total, start, width)
        words[due, used[due]] = coder.low[due] >> _WORD
        used[due] += 1
        coder.shift(due)

    for now, m in zip(ids, active):
        now = now[:m]
        two, one, odds_at = model.guess(m)
        outcome = np.where(now == two, _BY_ORDER_2, np.where(now == one, _BY_ORDER_1, _NEW))
        odds = model.odds[odds_at]
        code(slice(m), *_part(odds, outcome), odds.sum(axis=1))
        new = np.flatnonzero(outcome == _NEW)
        start = upto[now[new]]
        code(new, start, upto[now[new] + 1] - start, upto[-1])
        model.learn(m, now, two, one, odds_at, outcome)
    for _ in range(2):
        words[np.arange(n), used] = coder.low >> _WORD
        used += 1
        coder.low <<= _WORD
    coded = [b""] * n
    for row, i in enumerate(order):
        head = np.array([lengths[i], zlib.crc32(blocks[i].astype("<u4").tobytes())], "<u4")
        coded[i] = MAGIC + head.tobytes() + words[row, :used[row]].astype("<u4").tobytes()
    return coded


def decode_blocks(coded: list[bytes], frequencies: Frequencies) -> list[np.ndarray]:
    """The ids of every block; raises ValueError where a block is damaged."""
    if any(c[:4] != MAGIC or len(c) < 12 or len(c) % 4 for c in coded):
        raise ValueError("not a block of coded ids")
    heads = np.array([np.frombuffer(c, "<u4", 2, 4) for c in coded], np.int64).reshape(-1, 2)
    order, active = _longest_first(heads[:, 0])
    n, upto = len(coded), frequencies.upto
    words = np.zeros((n, max(map(len, coded), default=12) // 4 + 1), np.uint32)
    for row, i in enumerate(order):
        found = np.frombuffer(coded[i], "<u4", offset=12)
        words[row, :len(found)] = found
    ids = np.zeros((len(active), n), np.uint32)
    model, coder = _Model(n, len(frequencies.ids)), _Coder(n)
    value = (words[:, 0].astype(np.uint64) << _WORD) | words[:, 1]
    used = np.full(n, 2, np.int64)

    def target(rows: np.ndarray | slice, total: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The size of one count, and the count that the coded value points at."""
        unit = coder.size[rows] // total
        return unit, np.minimum((value[rows] - coder.low[rows]) // unit, total - np.uint64(1))

    def take(rows: np.ndarray | slice, unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        due = coder.narrow(rows, unit, start, width)
        value[due] = (value[due] << _WORD) | words[due, np.minimum(used[due], words.shape[1] - 1)]
        used[due] += 1
        coder.shift(due)

    for step, m in enumerate(active):
        two, one, odds_at = model.guess(m)
        odds = model.odds[odds_at]
        unit, at = target(slice(m), odds.sum(axis=1))
        outcome = (at >= odds[:, 0]).astype(np.int64) + (at >= odds[:, 0] + odds[:, 1])
        take(slice(m), unit, *_part(odds, outcome))
        now = np.where(outcome == _BY_ORDER_2, two, one)
        new = np.flatnonzero(outcome == _NEW)
        unit, at = target(new, upto[-1])
        found = np.searchsorted(upto, at, "right") - 1
        take(new, unit, upto[found], upto[found + 1] - upto[found])
        now[new] = found
        model.learn(m, now, two, one, odds_at, outcome)
        ids[step, :m] = now
    blocks = [np.array([], np.uint32)] * n
    # A damaged block can claim a guess where there is none; that reads as 0.
    known = np.append(frequencies.ids, np.uint32(0))
    for row, i in enumerate(order):
        blocks[i] = known[ids[:heads[i, 0], row]]
        if zlib.crc32(blocks[i].astype("<u4").tobytes()) != heads[i, 1]:
            raise ValueError("checksum of a block of ids does not match")
    return blocks
