"""A minimal perfect hash function for 128-bit keys, with vectorized construction and lookup.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level is a bitmap in which a key sets its bit if no other key
collides with it; colliding keys move on to the next, smaller level. A key's slot is the rank of its
bit, i.e. the number of set bits before it. This takes about 3.3 bits per key, and the keys
themselves are not stored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets

_BITS_PER_REMAINING_KEY = 2
# Distinct keys need far fewer levels than this, since each level places about 60% of those left.
_MAX_LEVELS = 128


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash stored as concatenated level bitmaps.

    `words` holds the 64-bit words of all levels, and `bounds` holds the level offsets into `words`.
    Keys are the rows of a uint64 array of shape (n, 2).
    """

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bits = 64 * math.ceil(_BITS_PER_REMAINING_KEY * len(keys) / 64)
            positions = _bit_positions(keys, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls(
            words, lengths_to_offsets(np.array([len(level) for level in levels]))
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map the n indexed keys to unique slots in [0, n). Other keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            positions = _bit_positions(keys[pending], level, 64 * (end - start))
            word_indices = start + positions // 64
            prefix_bits = self.words[word_indices] << (63 - positions % 64).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            ranks = self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (_mix64(_mix64(keys[:, 0] + level) ^ keys[:, 1]) % n_bits).astype(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
