"""Minimal perfect hashing: distinct 64-bit keys numbered from 0 without gaps, in a few bits a key.

Keys are hashed into a bit table; those alone in their slot are placed there, the
others go on to a smaller table, until none are left. A key's number is the count of
placed slots before its own. Keys outside the set can get a number too, so callers
store the keys by number and compare.
"""

from __future__ import annotations

import numpy as np

from reelrank.llm.arrays import mix, seeds

ROOM = 2  # slots a key in each table
_SEEDS = seeds(64, 9)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ _SEEDS[level]) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers of a set of distinct keys; ``sizes`` and ``bits`` are all that has to be stored."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, tables = [], []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            slot = _slots(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[slot]]
        return cls(np.array(sizes, np.int64), np.concatenate(tables) if tables else np.empty(0, np.uint64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of every key; -1 for some of those that are not in the set."""
        out, left, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slot = first + _slots(keys[left], level, size)
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            placed = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[placed]] = (self.before[slot >> 6] + below)[placed]
            left, first = left[~placed], first + size
        return out
