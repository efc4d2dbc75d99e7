"""Vectorised SentencePiece BPE encoding and decoding over blocks of documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from spendloom.llm.arrays import (
    flatten_strings,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
)
from spendloom.llm.merges import MergeTable
from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.llm.word_cache import WordCache

SPACE_MARKER = "▁"
_ENCODE_BLOCK_SIZE = 4 * 2**20
_DECODE_BLOCK_SIZE = 2**19
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Inputs that detect unsupported models: a normaliser, a non-BPE algorithm or no byte fallback.
_VALIDATION_TEXTS = [
    "Hello, unbelievable world 2024!",
    "  two  spaces \n\tand more ",
    "ﬁ Ａ ½ é 𝔘𓀀",
]


class SentencePieceModel:
    """A BPE model with byte fallback, a dummy prefix and no input normalisation.

    The sentencepiece library is only used to load the vocabulary and validate the model type.
    Unsupported models raise `ValueError`.
    """

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        vocab_ids = range(processor.get_piece_size())
        special_token_checks = [
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        ]
        piece_to_id = {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): i
            for i in vocab_ids
            if not any(check(i) for check in special_token_checks)
        }
        scores = np.array([processor.get_score(i) for i in vocab_ids])
        self._merges = MergeTable(
            _build_merge_pairs(piece_to_id), np.unique(-scores, return_inverse=True)[1]
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        codepoint_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(codepoint_to_id) + 2, -1, np.int32)
        self._character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

        id_to_bytes = dict.fromkeys(vocab_ids, b"") | {
            i: p.encode() for p, i in piece_to_id.items()
        }
        id_to_bytes |= {i: bytes([b]) for b, i in enumerate(self._byte_ids.tolist())}
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(id_to_bytes.values(), pa.binary())
        self._is_control = np.array([processor.is_control(i) for i in vocab_ids])
        self._begins_word = np.isin(
            vocab_ids, [i for p, i in piece_to_id.items() if p[0] == " "]
        )
        self._cache = WordCache(self._encode_words)

        expected = [
            processor.encode(text, add_bos=True, add_eos=True)
            for text in _VALIDATION_TEXTS
        ]
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        if (
            has_multiword_pieces
            or self.encode(pa.array(_VALIDATION_TEXTS)).to_pylist() != expected
        ):
            raise ValueError(
                f"{model_file} is not an unnormalised BPE model with byte fallback"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, including BOS and EOS."""
        ids, offsets = self._cache.ids(*_split_before_spaces(texts))
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids_with_bos_eos = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return build_list_array(ids_with_bos_eos, offsets + 2 * np.arange(len(offsets)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined_text = flatten_strings(words)[0].tobytes().decode()
        codepoints = np.frombuffer(joined_text.encode("utf-32-le"), "<i4")
        symbols = self._character_ids.take(codepoints, mode="clip")
        # Represent out-of-vocabulary characters as ~codepoint until byte fallback is applied.
        symbols, offsets = self._merges.merge(
            np.where(symbols < 0, ~codepoints, symbols),
            lengths_to_offsets(pc.utf8_length(words).to_numpy()),
        )
        oov_indices = np.flatnonzero(symbols < 0)
        oov_bytes, oov_offsets = flatten_strings(
            pa.array(map(chr, ~symbols[oov_indices]), pa.string())
        )
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[oov_indices] = np.diff(oov_offsets)
        ids = np.repeat(symbols, token_counts)
        symbol_offsets = lengths_to_offsets(token_counts)
        ids[concat_ranges(symbol_offsets[oov_indices], token_counts[oov_indices])] = (
            self._byte_ids[oov_bytes]
        )
        return ids, symbol_offsets[offsets]

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids, replacing every invalid UTF-8 byte with U+FFFD."""
        ids, offsets = flatten_lists(encoded)
        data, token_offsets = flatten_strings(self._surfaces.take(ids))
        text_offsets = token_offsets[offsets]
        nonempty_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        first_visible_ids = ids[
            np.searchsorted(token_offsets, nonempty_starts, "right") - 1
        ]
        prefix_positions = nonempty_starts[self._begins_word[first_visible_ids]]
        # A control token ends a byte sequence, so a UTF-8 continuation byte after one is invalid.
        after_control = token_offsets[np.flatnonzero(self._is_control[ids])]
        after_control = after_control[after_control < len(data)]
        data = data.copy()
        data[after_control[data[after_control] & 0xC0 == 0x80]] = 0xFF
        texts = build_string_array(
            np.delete(data, prefix_positions),
            text_offsets - np.searchsorted(prefix_positions, text_offsets),
        )
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            escaped = (
                x.decode(errors="surrogateescape")
                for x in texts.view(pa.binary()).tolist()
            )
            return pa.array([_ESCAPED_BYTE.sub("�", text) for text in escaped])
        return texts


def _build_merge_pairs(piece_to_id: dict[str, int]) -> dict[tuple[int, int], int]:
    """Map each (left id, right id) pair whose concatenation is a piece to the merged piece's id."""
    return {
        (piece_to_id[piece[:split]], piece_to_id[piece[split:]]): merged_id
        for piece, merged_id in piece_to_id.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_to_id and piece[split:] in piece_to_id
    }


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Add the dummy prefix and split into words with leading spaces; no piece spans two words."""
    data, offsets = flatten_strings(texts)
    if SPACE_MARKER.encode() in data.tobytes():
        data, offsets = flatten_strings(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[1:] &= ~is_word_start[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return build_string_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column of token ids, with BOS and EOS, matching sentencepiece on the full text.

    Null and empty texts produce only BOS and EOS. All rows are kept, including duplicates, and an
    existing `output` column is overwritten. No shuffle is needed.
    """
    encode_udf = block_udf(
        docs.sparkSession, model.encode, "array<int>", _ENCODE_BLOCK_SIZE
    )
    return docs.withColumn(output, encode_udf(sanitized_text(text)))


def decode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    ids: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text matching sentencepiece; empty for a null or empty id list."""
    decode_udf = block_udf(
        docs.sparkSession, model.decode, "string", _DECODE_BLOCK_SIZE
    )
    return docs.withColumn(output, decode_udf(ids))
