"""Bit-sliced arithmetic on one block of integer vectors.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A bitmap holds one bit
per row in 64-bit words, so each machine operation processes 64 rows; its first axis indexes queries.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from spendloom.llm.vectors import HIGHEST, LOWEST

SCORE_OVERFLOW_MESSAGE = (
    "These vectors are too large for 64-bit scores; lower the scale"
)

# Bitmaps of this many words fit in the CPU cache during addition.
_WORDS_PER_BATCH = 8192


@dataclass(frozen=True)
class BitSlicedBlock:
    """Vectors sorted by ascending `ids`, stored as deltas from each attribute's minimum (`lows`).

    `slices[bit, attribute]` is the bitmap of the rows in which that bit of the delta is set.
    """

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids)
        minimums = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors[order] - minimums).T).view(np.uint64)
        bit_width = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            minimums,
            np.stack([_pack_bits(deltas >> b & 1) for b in range(bit_width)]),
        )

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, row id, score) for each query's top `k` inner products in this block.

        A score above the int64 range raises OverflowError. A score below it is clamped to `LOWEST`,
        since rows in another block may still outrank it.
        """
        common_dim = min(weights.shape[1], len(self.lows))
        weights = np.pad(
            weights[:, :common_dim], [(0, 0), (0, len(self.lows) - common_dim)]
        )
        value_bounds = np.abs(self.lows.astype(float)) + 2.0 ** len(self.slices)
        max_magnitude = max(
            (np.abs(weights.astype(float)) @ value_bounds).max(), value_bounds.max()
        )
        dtype = np.int64 if max_magnitude < 2.0**62 else object
        # A negative weight adds the complement of a slice; the last bitmap zero-pads shorter sums.
        operands = np.concatenate(
            [self.slices, ~self.slices, 0 * self.slices[:, :1]], axis=1
        )
        batch_size = max(1, _WORDS_PER_BATCH // self.slices.shape[2])
        results = []
        for start in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch_weights = weights[start : start + batch_size]
            sum_slices = _weighted_sum(operands, batch_weights)
            eligible = _pack_bits((self.ids != batch_ids[:, None]) | (not skip_own))
            query_idx, row_idx = _select_top_k(sum_slices, eligible, k)
            batch_weights = batch_weights.astype(dtype)
            minimums = self.lows.astype(dtype)
            base_scores = batch_weights @ minimums + np.minimum(batch_weights, 0).sum(
                axis=1
            ) * (2 ** len(self.slices) - 1)
            scores = base_scores[query_idx] + _decode_values(
                sum_slices, query_idx, row_idx, dtype
            )
            if (scores > HIGHEST).any():
                raise OverflowError(SCORE_OVERFLOW_MESSAGE)
            results.append(
                (
                    batch_ids[query_idx],
                    self.ids[row_idx],
                    np.maximum(scores, LOWEST).astype(np.int64),
                )
            )
        return tuple(np.concatenate(column) for column in zip(*results))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits.astype(bool), [(0, 0), (0, -bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _weighted_sum(operands: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each row's weighted sum by shift-and-add, as bit slices, least significant first."""
    magnitudes = np.hstack([np.maximum(weights, 0), -np.minimum(weights, 0)]).astype(
        np.uint64
    )
    addends_by_bit: dict[int, list[np.ndarray]] = defaultdict(list)
    for shift in range(int(magnitudes.max()).bit_length()):
        has_bit = magnitudes >> shift & 1
        padding_idx = magnitudes.shape[1]
        operand_idx = np.sort(
            np.where(has_bit, np.arange(padding_idx), padding_idx), axis=1
        )
        for attribute in operand_idx.T[: has_bit.sum(axis=1).max()]:
            for bit, slices in enumerate(operands):
                _carry_save_add(addends_by_bit, shift + bit, slices[attribute])
    sum_slices = []
    while len(sum_slices) <= max(addends_by_bit, default=-1):
        addends = addends_by_bit[len(sum_slices)]
        if len(addends) != 1:
            _carry_save_add(
                addends_by_bit,
                len(sum_slices),
                np.zeros((len(weights), operands.shape[2]), np.uint64),
            )
        sum_slices.append(addends[0])
    return sum_slices


def _carry_save_add(
    addends_by_bit: dict[int, list[np.ndarray]], bit_position: int, bitmap: np.ndarray
) -> None:
    """Add a bitmap in place, reducing three at one bit position to a sum and a carry to the next."""
    while len(addends_by_bit[bit_position]) == 2:
        first, second = addends_by_bit[bit_position]
        sum_bits = first ^ second
        first &= second
        first |= sum_bits & bitmap
        sum_bits ^= bitmap
        addends_by_bit[bit_position][:] = [sum_bits]
        bit_position, bitmap = bit_position + 1, first
    addends_by_bit[bit_position].append(bitmap)


def _select_top_k(
    sum_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of the top `k`, scanning from the most significant slice.

    Rows still in `candidates` after the last slice are tied at the k-th score; those with the
    lowest ids fill the remaining slots.
    """
    selected = np.zeros_like(candidates)
    for bitmap in reversed(sum_slices):
        with_bit_set = candidates & bitmap
        exceeds_k = (_popcount(selected | with_bit_set) > k)[:, None]
        selected = np.where(exceeds_k, selected, selected | with_bit_set)
        candidates = np.where(exceeds_k, with_bit_set, candidates & ~bitmap)
    query_idx, row_idx = _set_bit_positions(candidates)
    tie_rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    within_k = tie_rank < (k - _popcount(selected))[query_idx]
    selected_query_idx, selected_row_idx = _set_bit_positions(selected)
    return np.concatenate([selected_query_idx, query_idx[within_k]]), np.concatenate(
        [selected_row_idx, row_idx[within_k]]
    )


def _popcount(bitmap: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)


def _set_bit_positions(bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    query_idx, word_idx = np.nonzero(bitmap)
    nonzero_idx, bit_idx = np.nonzero(
        bitmap[query_idx, word_idx, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return query_idx[nonzero_idx], 64 * word_idx[nonzero_idx] + bit_idx


def _decode_values(
    sum_slices: list[np.ndarray],
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    dtype: type,
) -> np.ndarray:
    word_idx = row_idx // 64
    bit_idx = (row_idx % 64).astype(np.uint64)
    values = np.zeros(len(row_idx), dtype)
    for bit_position, bitmap in enumerate(sum_slices):
        values |= (bitmap[query_idx, word_idx] >> bit_idx & 1).astype(
            dtype
        ) << bit_position
    return values
