"""Ragged data inside a task: one flat array of values, and the offsets at which rows begin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths begin, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings without nulls. The bytes are not copied."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of lists of numbers. A null list counts as empty."""
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    return pc.list_flatten(rows).to_numpy(), lengths_to_offsets(lengths)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_blocks(rows: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Consecutive slices of strings or lists, each within `max_size` bytes or values.

    A larger row is never cut; it is a block by itself.
    """
    measure = pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    offsets = lengths_to_offsets(measure(rows).fill_null(0).to_numpy())
    first = 0
    while first < len(rows):
        fitting = np.searchsorted(offsets, offsets[first] + max_size, "right") - 1
        last = max(first + 1, int(fitting))
        yield rows.slice(first, last - first)
        first = last
