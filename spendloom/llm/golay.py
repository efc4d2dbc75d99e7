"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one
codeword, its nearest codeword. A word at distance exactly 3 also has five neighbouring codewords
at distance 4. Two words that differ in one bit therefore either have the same nearest codeword, or
each has the other's as a neighbour. Keying a word by the 12-bit index of its nearest codeword, and
of every neighbouring codeword with a lower index, guarantees that such words share a key.

A fingerprint is split into three segments. Each segment has no differing bits (it matches exactly),
one (it shares a Golay key) or more (it is ignored). There is one hash table for each distribution
of differing bits that no other table covers, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR_POLYNOMIAL = 0b110001110101
LENGTH, CHECK_BITS, INDEX_BITS = 23, 11, 12

# The (bit offset, width) of each fingerprint segment.
SEGMENTS = [(0, 21), (21, 21), (42, 22)]
MAX_DISTANCE = 2 * len(SEGMENTS) - 1

_EXACT, _FUZZY, _IGNORED = 0, 1, 2


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    remainders = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return remainders


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns for its nearest and five neighbouring codewords.

    If there are no neighbours, the pattern for the nearest codeword is repeated as padding.
    """
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(LENGTH), n)
        ]
    )
    patterns_by_syndrome: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for syndrome, pattern in zip(
        compute_syndromes(error_patterns).tolist(), error_patterns.tolist()
    ):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array([np.resize(row, 6) for row in patterns_by_syndrome])


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's nearest codeword index, then five neighbour indices (-1 unless lower)."""
    indices = (
        words[:, None] ^ _build_correction_table()[compute_syndromes(words)]
    ) >> CHECK_BITS
    indices[:, 1:][indices[:, 1:] >= indices[:, :1]] = -1
    return indices


def tables(max_distance: int) -> list[tuple[int, ...]]:
    """Return each hash table's match mode per segment: exact, fuzzy (Golay keys) or ignored."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits")
    mode_combinations = product([_EXACT, _FUZZY, _IGNORED], repeat=len(SEGMENTS))
    return [modes for modes in mode_combinations if sum(modes) == max_distance]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each table's keys and the positions of the fingerprints they belong to.

    Fingerprints within `max_distance` bits of each other share at least one key.
    """
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in SEGMENTS]
    codeword_indices = [nearby_codeword_indices(segment) for segment in segments]
    for table_id, modes in enumerate(tables(max_distance)):
        positions = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for mode, segment, indices, (_, width) in zip(
            modes, segments, codeword_indices, SEGMENTS
        ):
            if mode == _EXACT:
                keys = keys << width | segment[positions]
            elif mode == _FUZZY:
                rows, cols = np.nonzero(indices[positions] >= 0)
                keys = keys[rows] << INDEX_BITS | indices[positions[rows], cols]
                positions = positions[rows]
        yield keys ^ table_id << 58, positions
