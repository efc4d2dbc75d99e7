"""Vectorized tokenization, shingling and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendloom.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
)

HASH_SEED = 42

# The five primes from the XXH64 specification, and the minimum input length processed in stripes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

_NON_LETTER_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    data, offsets = flatten_strings(tokens.values)
    empty_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
    text_offsets = tokens.offsets.to_numpy()
    words = build_string_array(data, np.delete(offsets, empty_indices))
    return words, text_offsets - np.searchsorted(empty_indices, text_offsets)


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but lowercase texts and also split on ASCII digits and punctuation."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    return split_words(
        build_string_array(data.tobytes().translate(_NON_LETTER_TO_SPACE), offsets)
    )


def join_with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each word and return the concatenated bytes with per-word offsets."""
    return flatten_strings(pc.binary_join_element_wise(words, "", " "))


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle of `length` words, with per-text offsets.

    Words are ASCII-lowercased and joined by spaces. A text with fewer than `length` words yields
    a single shingle, and a text without words yields none.
    """
    words, text_offsets = split_words(pc.ascii_lower(texts))
    data, word_starts = join_with_spaces(words)
    n_words = np.diff(text_offsets)
    width = np.minimum(n_words, length)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    ends = word_starts[first_words + np.repeat(width, n_shingles)] - 1
    return hash_slices(data, word_starts[first_words], ends), lengths_to_offsets(
        n_shingles
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each `data[start:end]`, vectorizing short slices by length."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    bounds = lengths_to_offsets(np.bincount(lengths, minlength=_STRIPE_BYTES + 1))
    padded = data.tobytes() + bytes(8)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.flatnonzero(np.diff(bounds[:-1])).tolist():
        indices = order[bounds[length] : bounds[length + 1]]
        hashes[indices] = _hash_short_slices(padded, starts[indices], length)
    long_indices = order[bounds[_STRIPE_BYTES] :]
    hashes[long_indices] = np.fromiter(
        (
            xxhash.xxh64_intdigest(padded[start:end], HASH_SEED)
            for start, end in zip(
                starts[long_indices].tolist(), ends[long_indices].tolist()
            )
        ),
        np.uint64,
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _hash_short_slices(padded: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    state = np.full(len(starts), HASH_SEED + _P5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(lanes[offset:][starts] * _P2, 31) * _P1
        state = _rotate_left(state, 27) * _P1 + _P4
    tail = lanes[length - length % 8 :][starts]
    if length % 8 >= 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail >>= 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32
