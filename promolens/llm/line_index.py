"""A minimal perfect hash over 128-bit line hashes, with compact payload arrays.

Keys are placed level by level: a key that has its slot of a level's bit array to
itself stays there, the others go on to the next level. The rank of a key's bit
among all set bits is its number, from 0 to the number of keys less one, so the
payload arrays have no gaps. A stored fingerprint tells keys of the index from
lines that it never saw.
"""

from __future__ import annotations

import numpy as np

LEVELS = 40


def _slots(high: np.ndarray, low: np.ndarray, level: int, bits: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (high + np.uint64(level) * (low | np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) % np.uint64(bits)


class LineIndex:
    """Index of distinct lines; ``count`` and ``keeper`` are their payload."""

    def __init__(self, high: np.ndarray, low: np.ndarray, count: np.ndarray, keeper: np.ndarray) -> None:
        high, low = high.astype(np.uint64), low.astype(np.uint64)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        left, placed = np.arange(len(high)), 0
        while len(left):
            if len(self.levels) == LEVELS:
                raise ValueError("lines with equal hashes in one index")
            bits = 64 * (2 * len(left) // 64 + 1)
            slot = _slots(high[left], low[left], len(self.levels), bits)
            single = np.bincount(slot.astype(np.int64), minlength=bits) == 1
            words = np.packbits(single, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((bits, words, placed + np.cumsum(ones) - ones))
            placed += int(ones.sum())
            left = left[~single[slot]]
        number = self._number(high, low)
        self.fingerprint, self.count, self.keeper = np.empty_like(low), np.empty_like(count), np.empty_like(keeper)
        self.fingerprint[number], self.count[number], self.keeper[number] = low, count, keeper

    def _number(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Number of each key; for lines outside the index any number, or -1."""
        number = np.full(len(high), -1, dtype=np.int64)
        open_ = np.arange(len(high))
        for level, (bits, words, before) in enumerate(self.levels):
            slot = _slots(high[open_], low[open_], level, bits)
            word, bit = slot >> np.uint64(6), slot & np.uint64(63)
            found = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            number[open_[found]] = before[word[found]] + np.bitwise_count(below)
            open_ = open_[~found]
        return number

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line, its count (0 if the index lacks it) and its keeper."""
        if not len(self.fingerprint):
            return np.zeros(len(high), dtype=np.int64), np.zeros(len(high), dtype=np.int64)
        high, low = high.astype(np.uint64), low.astype(np.uint64)
        number = self._number(high, low)
        known = (number >= 0) & (self.fingerprint[number] == low)
        return np.where(known, self.count[number], 0), self.keeper[number]
