"""Encode texts with a `tokenizers` file, and compute checksums of token id lists."""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendloom.llm.arrays import (
    flatten_strings,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
)
from spendloom.llm.word_cache import WordCache
from spendloom.llm.words import split_words

_WORDS_PER_CALL = 128

# Encodes differently whole and split if the tokenizer preserves whitespace or case, or uses context
# across split boundaries.
_VALIDATION_TEXT = (
    " It's  a Test,\tof the\nwhite space 12 34 .\r\n\x0b\x0cEnd ΟΔΟΣ \u0301é "
    + " ".join(f"Go{char}s{char}{char}" for char in string.punctuation)
)
# 1 for an ASCII letter, 2 for ASCII punctuation, and 4 for any other byte.
_BYTE_TO_CHAR_CLASS = bytes(
    1 if chr(b) in string.ascii_letters else 2 if chr(b) in string.punctuation else 4
    for b in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes full texts without adding special tokens, and appends `end_id` to each.

    The tokenizer file is read once, on the driver. Texts are split into the smallest segments that
    the tokenizer is verified to encode independently, and each distinct segment is encoded only
    once, which produces the same ids several times faster. With `specials_as_text`, special tokens
    that appear literally in a document are encoded as ordinary text.
    """

    def __init__(self, file: str, end_id: int, specials_as_text: bool = False):
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._any_added = "|".join(map(re.escape, added_tokens))
        self._plain_is_ready = not any(map(str.isalpha, added_tokens)) and all(
            self._model_ids(word)
            == self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in ("a", "unbelievable", string.ascii_lowercase)
        )
        probe = pa.array([" ".join([_VALIDATION_TEXT, *added_tokens])])
        self._by_word = self._encodes_apart(probe, split_words(probe))
        probe = pa.array([_VALIDATION_TEXT])
        self._by_part = self._by_word and self._encodes_apart(
            probe, _split_off_punctuation(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        # Reapply this flag because it is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = self._specials_as_text
        if self._by_part and not self._spells_added_token(texts):
            ids, offsets = self._cache.ids(*_split_off_punctuation(texts))
        elif self._by_word:
            ids, offsets = self._cache.ids(*split_words(texts))
        else:
            ids, offsets = self._encode_texts(texts)
        return build_list_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def _encodes_apart(
        self, probe: pa.Array, segments: tuple[pa.Array, np.ndarray]
    ) -> bool:
        return np.array_equal(
            self._encode_texts(probe)[0], self._cache.ids(*segments)[0]
        )

    def _spells_added_token(self, texts: pa.Array) -> bool:
        matches = pc.match_substring_regex(texts, self._any_added, ignore_case=True)
        return bool(self._any_added) and pc.any(matches).as_py()

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(x, add_special_tokens=False).ids
            for x in texts.to_pylist()
        ]
        return flatten_lists(pa.array(ids, pa.list_(pa.int32())))

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._tokenizer.model.tokenize(word)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, skipping normalization and pre-tokenization for a-z words if both are no-ops."""
        word_strings = words.to_numpy(zero_copy_only=False)
        use_fast_path = (
            np.array(pc.match_substring_regex(words, "^[a-z]+$")) & self._plain_is_ready
        )
        fast_path_ids = pa.array(
            map(self._model_ids, word_strings[use_fast_path]), pa.list_(pa.int32())
        )
        all_ids = pa.concat_arrays(
            [
                build_list_array(
                    *self._encode_in_groups(word_strings[~use_fast_path].tolist())
                ),
                fast_path_ids,
            ]
        )
        return flatten_lists(
            all_ids.take(np.argsort(np.argsort(use_fast_path, kind="stable")))
        )

    def _encode_in_groups(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            word_idx = np.array(encoded.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_idx, minlength=len(batch)
            )
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            lengths
        )


def _split_off_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, then split again wherever punctuation follows a letter.

    Only pure-ASCII segments are lowercased. In other segments, a lowercase letter may compose with
    a combining mark where its uppercase form would not.
    """
    words, text_offsets = split_words(texts)
    data, word_starts = flatten_strings(words)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = char_classes[1:] - char_classes[:-1] == 1
    is_start[word_starts] = True
    starts = np.flatnonzero(is_start)
    lowercased = np.frombuffer(bytearray(data).lower(), np.uint8)
    non_ascii_idx = np.flatnonzero(
        ~np.array(pc.string_is_ascii(build_string_array(data, starts)))
    )
    preserve_case_idx = concat_ranges(
        starts[non_ascii_idx], starts[non_ascii_idx + 1] - starts[non_ascii_idx]
    )
    lowercased[preserve_case_idx] = data[preserve_case_idx]
    return build_string_array(lowercased, starts), np.searchsorted(
        starts, word_starts[text_offsets]
    )


def _to_little_endian(encoded: pa.Array) -> list[np.ndarray]:
    ids, offsets = flatten_lists(encoded)
    return np.split(ids.astype("<u4"), offsets[1:-1])


def ids_sha256(encoded: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of each id list, serialized as little-endian uint32."""
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _to_little_endian(encoded)]
    )


def ids_crc32(encoded: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each id list, serialized as little-endian uint32."""
    return pa.array([zlib.crc32(ids) for ids in _to_little_endian(encoded)], pa.int64())
