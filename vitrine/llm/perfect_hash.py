"""A minimal perfect hash: numbers the keys of a fixed set from 0 without gaps or clashes."""

from __future__ import annotations

import numpy as np

from vitrine.llm.scan import mix

_SPARE = 2


class PerfectHash:
    """Built from distinct unsigned whole numbers; takes about 5 bits a key besides the keys.

    Keys are thrown into a table twice their number. Those that land alone are
    numbered by their place, the others go on to a smaller table with another
    hash, until none is left.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._levels, rest, filled = [], keys.astype(np.uint64), 0
        while len(rest):
            words = _SPARE * len(rest) // 64 + 1
            at = self._place(rest, words, len(self._levels))
            alone = np.bincount(at, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            found = np.bitwise_count(bits).astype(np.int64)
            self._levels.append((bits, filled + np.cumsum(found) - found))
            filled += int(found.sum())
            rest = rest[~alone[at]]
        self.size = filled
        self._keys = np.zeros(filled, np.uint64)
        self._keys[self._number(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, words: int, level: int) -> np.ndarray:
        mixed = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(32)
        return (mixed * np.uint64(words * 64) >> np.uint64(32)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        numbers, left, keys = np.zeros(len(keys), np.int64), np.arange(len(keys)), keys.astype(np.uint64)
        for level, (bits, before) in enumerate(self._levels):
            at = self._place(keys, len(bits), level)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
            numbers[left[hit]] = before[at[hit] >> 6] + below
            left, keys = left[~hit], keys[~hit]
        return numbers

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of every key; -1 for one that is not in the set."""
        if not self.size:
            return np.full(len(keys), -1)
        numbers = self._number(keys)
        return np.where(self._keys[numbers] == keys, numbers, -1)

    def keys(self) -> np.ndarray:
        """The keys in the order of their numbers."""
        return self._keys
