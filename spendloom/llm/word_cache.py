"""A word-level encoding cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import flatten_strings, build_string_array

_ID_BYTES = 4


class WordCache:
    """Converts words to token ids with `encode`, caching up to `max_bytes` of results.

    There is no eviction: frequent words appear early, so a full cache simply stops growing. Each
    word's ids are stored as one byte string, which Arrow copies in bulk rather than id by id.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = 32 * 2**20,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids(
        self, words: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, given each text's offset in `words`."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        cached_positions = pc.index_in(self._words, distinct_words)
        hit_idx = cached_positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct_words)), hit_idx)
        new_words = distinct_words.take(miss_idx)
        values, offsets = self._encode(new_words)
        new_ids = build_string_array(values.astype(np.int32), _ID_BYTES * offsets).view(
            pa.binary()
        )
        encodings = pa.concat_arrays(
            [self._ids.filter(cached_positions.is_valid()), new_ids]
        )
        word_to_encoding = np.empty(len(distinct_words), np.int32)
        word_to_encoding[np.concatenate([hit_idx, miss_idx])] = np.arange(
            len(distinct_words)
        )
        if (
            sum(x.nbytes for x in (self._words, self._ids, new_words, new_ids))
            <= self._max_bytes
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        data, offsets = flatten_strings(
            encodings.take(word_to_encoding[encoded.indices.to_numpy()])
        )
        return data.view(np.int32), offsets[text_offsets] // _ID_BYTES
