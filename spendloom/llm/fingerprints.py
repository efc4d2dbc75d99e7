"""Document fingerprints by content-defined chunking, and containment between them.

A chunk ends where the gear hash of the last 16 bytes falls below a threshold, so an insertion only
shifts nearby boundaries. The threshold is strict before the normal size and loose after it, which
keeps sizes close to normal. This is the normalised chunking of Xia et al., "FastCDC" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import flatten_strings, build_list_array, lengths_to_offsets
from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.llm.words import hash_slices

_WINDOW_BYTES = 16
_LENGTH_MASK = 0xFFFF
_HASH_BLOCK_SIZE = 2**16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([b])) >> 16 for b in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes. The defaults give chunks of about ten words.

    The per-byte boundary probability is `1 / normal`, divided by `2 ** normalization` before the
    normal size and multiplied by the same factor after it.
    """

    minimum: int = 16
    normal: int = 48
    maximum: int = 192
    normalization: int = 1

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES
            <= self.minimum
            <= self.normal
            <= self.maximum
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must rise from {_WINDOW_BYTES} to at most {_LENGTH_MASK}"
            )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of every chunk, followed by the end offset of the last."""
        hashes = _gear_hashes(data)
        threshold = 2**_WINDOW_BYTES / self.normal
        find_strict = (hashes < round(threshold / 2**self.normalization)).tobytes().find
        find_loose = (hashes < round(threshold * 2**self.normalization)).tobytes().find
        min_offset = self.minimum - 1
        normal_offset = self.normal - 1
        max_size = self.maximum
        cut_points, start = [0], 0
        for end in offsets[1:].tolist():
            while start < end:
                start = (
                    find_strict(1, start + min_offset, start + normal_offset) + 1
                    or find_loose(1, start + normal_offset, start + max_size) + 1
                    or start + max_size
                )
                if start > end:
                    start = end
                cut_points.append(start)
        return np.array(cut_points)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(texts)
        cut_points = self.boundaries(data, offsets)
        digests = hash_slices(data, cut_points[:-1], cut_points[1:]).view(np.int64)
        entries = digests & ~_LENGTH_MASK | np.diff(cut_points)
        text_idx = np.searchsorted(offsets, cut_points[:-1], "right") - 1
        entries = entries[np.lexsort((entries, text_idx))]
        is_distinct = np.ones(len(entries), bool)
        is_distinct[1:] = (entries[1:] != entries[:-1]) | (
            text_idx[1:] != text_idx[:-1]
        )
        return build_list_array(
            entries[is_distinct],
            lengths_to_offsets(np.bincount(text_idx[is_distinct], None, len(texts))),
        )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + gear[byte]` at every byte by doubling the window four times."""
    hashes = np.empty(len(data), np.uint16)
    for start in range(0, len(data), _HASH_BLOCK_SIZE):
        overlap = min(start, _WINDOW_BYTES)
        block = _GEAR_TABLE.take(data[start - overlap : start + _HASH_BLOCK_SIZE])
        for shift in (1, 2, 4, 8):
            block[shift:] += block[:-shift] << shift
        hashes[start : start + _HASH_BLOCK_SIZE] = block[overlap:]
    return hashes


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add each text's sorted, distinct chunks as longs: a 48-bit digest and a 16-bit length.

    Identical texts have identical fingerprints, and a null or empty text has an empty one. Texts
    are never truncated. All rows are kept, including duplicates, and an existing `output_col` is
    replaced. No shuffle is required.
    """
    fingerprint_udf = block_udf(
        docs.sparkSession, chunking.fingerprints, "array<bigint>"
    )
    return docs.withColumn(output_col, fingerprint_udf(sanitized_text(text_col)))


def containment(part_col: str, whole_col: str) -> Column:
    """Return the fraction of `part_col`, weighted by chunk length, contained in `whole_col`.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    fraction = F.try_divide(
        _total_chunk_length(F.array_intersect(part_col, whole_col)),
        _total_chunk_length(F.col(part_col)),
    )
    return F.when(
        F.size(part_col) == 0, (F.size(whole_col) == 0).cast("double")
    ).otherwise(fraction)


def _total_chunk_length(entries: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        entries, zero, lambda acc, entry: acc + entry.bitwiseAND(_LENGTH_MASK)
    )


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint as space-separated hexadecimal entries."""
    return F.lower(
        F.array_join(F.transform(fingerprint_col, lambda entry: F.hex(entry)), " ")
    )
