"""Split texts into passages and extract a feature vector for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import flatten_strings, lengths_to_offsets, owners
from spendloom.llm.words import hash_slices, split_words

PASSAGE_WORDS = 96
WORD_BUCKETS = 128

# ASCII character classes. All other bytes fall into one additional class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-/",
    "#$%&*+<=>@\\^_`{|}~",
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
        len(_CHAR_CLASSES),
    )
    for b in range(256)
)
# Inclusive lower edge, in bytes, of each word length bin after the first.
_LENGTH_BIN_EDGES = [3, 4, 6, 9, 13, 20]
_LENGTH_TO_BIN = np.digitize(np.arange(_LENGTH_BIN_EDGES[-1] + 1), _LENGTH_BIN_EDGES)

NUM_STYLE_FEATURES = len(_CHAR_CLASSES) + 1 + len(_LENGTH_BIN_EDGES) + 1 + 4
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` values per passage, and the passage offsets of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; a text without words
    has no passages. The first `NUM_STYLE_FEATURES` columns are the relative frequencies of character
    classes and word length bins, three repetition rates, and the passage length. The remaining
    columns are an L2-normalized hashed bag of words.
    """
    words, word_offsets = split_words(texts)
    passage_offsets, bounds = _passage_bounds(word_offsets)
    if len(words) == 0:
        return np.zeros((0, NUM_FEATURES)), passage_offsets
    data, byte_offsets = flatten_strings(words)
    hashes = hash_slices(data, byte_offsets[:-1], byte_offsets[1:])
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    length_bins = _LENGTH_TO_BIN.take(np.diff(byte_offsets), mode="clip")
    features = [
        _class_frequencies(char_classes, len(_CHAR_CLASSES) + 1, byte_offsets[bounds]),
        _class_frequencies(length_bins, len(_LENGTH_BIN_EDGES) + 1, bounds),
        *(
            _class_frequencies(flags, 2, bounds)[:, 1]
            for flags in _repetition_flags(hashes, bounds, word_offsets)
        ),
        np.diff(bounds) / PASSAGE_WORDS,
        np.sqrt(
            _class_frequencies(
                (hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS, bounds
            )
        ),
    ]
    return np.column_stack(features), passage_offsets


def _passage_bounds(word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_words = np.diff(word_offsets)
    n_passages = -(-n_words // PASSAGE_WORDS)
    passage_offsets = lengths_to_offsets(n_passages)
    text_indices = owners(passage_offsets)
    positions = np.arange(len(text_indices)) - passage_offsets[text_indices]
    starts = (
        word_offsets[text_indices]
        + positions * n_words[text_indices] // n_passages[text_indices]
    )
    return passage_offsets, np.append(starts, word_offsets[-1])


def _class_frequencies(
    classes: np.ndarray, n_classes: int, bounds: np.ndarray
) -> np.ndarray:
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    flat_indices += classes
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_classes)
    return counts.reshape(-1, n_classes) / sizes[:, None]


def _repetition_flags(
    hashes: np.ndarray, bounds: np.ndarray, word_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return three per-word repetition masks.

    They flag words that equal the previous word, words seen earlier in the passage, and words that
    end a trigram seen earlier in the text.
    """
    text_indices = owners(word_offsets)
    positions = np.arange(len(hashes)) - word_offsets[text_indices]
    prev_hashes = np.roll(hashes, 1)
    trigrams = np.where(
        positions >= 2, hashes + 3 * prev_hashes + 5 * np.roll(prev_hashes, 1), hashes
    )
    return [
        (hashes == prev_hashes) & (positions >= 1),
        _flag_duplicates(hashes, owners(bounds)),
        _flag_duplicates(trigrams, text_indices),
    ]


def _flag_duplicates(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur earlier in the same group, using a single sort."""
    index_bits = len(hashes).bit_length()
    salted = hashes + groups.astype(np.uint64) * 0x9E3779B97F4A7C15
    keys = np.sort(
        salted >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_keys = keys[1:][(keys[1:] ^ keys[:-1]) >> index_bits == 0]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys & (2**index_bits - 1)] = True
    return is_duplicate
