"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over flat arrays of symbols.

Each round merges one pair per word, so a long word would need as many rounds as it has symbols.
Long words are therefore split into segments that are merged in parallel. This does not change the
result as long as the two pieces adjacent to each split are reproduced when their symbols are merged
in isolation: the first merge to cross the split in the whole word would also cross it there.

Each split is first estimated from a small window of symbols. That is not enough context in a run of
a repeated pattern, such as a line of dashes, where every piece depends on where the run starts. A
split that fails validation is therefore recomputed from the previous split, and is removed if it
does not move.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets, owners, concat_ranges

# Spacing of the anchors in a long word. The word is split at or shortly before each anchor.
SEGMENT_LENGTH = 48

# Size of the window around an anchor that is merged to get an initial estimate of its split.
_TRIAL_LENGTH = 20
# Approximate number of symbols merged per batch, which bounds the size of the working arrays.
_MERGE_BATCH_SIZE = 2**16
_NO_MERGE = np.iinfo(np.int32).max
_DELETED_SYMBOL = np.iinfo(np.int32).min


class MergeTable:
    """BPE merge rules, mapping each pair of pieces to the merged piece.

    Merges with lower `ranks` are applied first, and ties go to the leftmost pair. Symbols are piece
    ids; negative symbols are never merged.
    """

    def __init__(self, merges: Mapping[tuple[int, int], int], ranks: np.ndarray):
        pairs = sorted(merges)
        # The last entry of each array is a sentinel for pairs that are not in the table.
        self._pairs = np.array(
            [left << 32 | right for left, right in pairs] + [2**63 - 1]
        )
        self._merged = np.array([merges[pair] for pair in pairs] + [-1], np.int32)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int64)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until no mergeable pair remains. Words must be non-empty."""
        n_splits = np.maximum(np.diff(offsets) - _TRIAL_LENGTH, 0) // SEGMENT_LENGTH
        anchors = np.repeat(offsets[:-1], n_splits) + SEGMENT_LENGTH * concat_ranges(
            np.ones_like(n_splits), n_splits
        )
        splits = self._tried_cuts(
            symbols, anchors - _TRIAL_LENGTH // 2, anchors, anchors + _TRIAL_LENGTH // 2
        )
        result = self._merged_apart(symbols, np.sort(np.concatenate([offsets, splits])))
        while (invalid := ~self._hold(splits, symbols, result)).any():
            new_splits = self._placed_from_the_left(
                symbols, offsets, anchors, splits, invalid
            )
            moved = new_splits != splits
            changed_splits = new_splits[moved | invalid]
            keep_mask = moved | ~invalid
            anchors = anchors[keep_mask]
            splits = new_splits[keep_mask]
            bounds = np.sort(np.concatenate([offsets, splits]))
            end_indices = np.union1d(
                bounds.searchsorted(changed_splits),
                bounds.searchsorted(changed_splits, "right"),
            )
            positions, remerged = self._merged_between(
                symbols, bounds[end_indices - 1], bounds[end_indices]
            )
            result[positions] = remerged
        piece_starts = np.flatnonzero(result != _DELETED_SYMBOL)
        return result[piece_starts], piece_starts.searchsorted(offsets)

    def _tried_cuts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        anchors: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the start of the piece at each anchor when only its window is merged."""
        positions, merged = self._merged_between(symbols, starts, ends)
        piece_starts = np.flatnonzero(merged != _DELETED_SYMBOL)
        anchor_indices = lengths_to_offsets(ends - starts)[:-1] + anchors - starts
        return np.maximum(
            positions[
                piece_starts[piece_starts.searchsorted(anchor_indices, "right") - 1]
            ],
            starts + 1,
        )

    def _placed_from_the_left(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        anchors: np.ndarray,
        splits: np.ndarray,
        invalid: np.ndarray,
    ) -> np.ndarray:
        """Recompute each invalid split from the previous one, propagating right while splits move.

        Results are cached by window content, so a run of any length needs only a few trial merges.
        """
        next_word = offsets.searchsorted(anchors)
        ends = np.minimum(anchors + SEGMENT_LENGTH, offsets[next_word])
        limits = np.column_stack([offsets[next_word - 1], anchors, ends])
        splits = splits.copy()
        cache = {}
        pending = set(np.flatnonzero(invalid).tolist())
        while True:
            resume_indices = sorted(pending)
            pending = set()
            cache_misses = {}
            for resume_index in resume_indices:
                for i in range(resume_index, len(splits)):
                    word_start, anchor, end = limits[i].tolist()
                    start = max(word_start, int(splits[i - 1])) if i else word_start
                    cache_key = symbols[start:end].tobytes(), anchor - start
                    if cache_key not in cache:
                        cache_misses[cache_key] = start, anchor, end
                        pending.add(i)
                        break
                    if splits[i] == start + cache[cache_key]:
                        break
                    splits[i] = start + cache[cache_key]
            if not cache_misses:
                return splits
            starts, *rest = np.transpose(list(cache_misses.values()))
            cache |= zip(
                cache_misses,
                (self._tried_cuts(symbols, starts, *rest) - starts).tolist(),
            )

    def _hold(
        self, splits: np.ndarray, symbols: np.ndarray, result: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the splits whose two adjacent pieces are unchanged when remerged together."""
        piece_starts = np.append(np.flatnonzero(result != _DELETED_SYMBOL), len(result))
        right_piece = piece_starts.searchsorted(splits)
        starts = piece_starts[right_piece - 1]
        ends = piece_starts[right_piece + 1]
        positions, remerged = self._merged_between(symbols, starts, ends)
        return (
            np.bincount(
                owners(lengths_to_offsets(ends - starts)),
                remerged != result[positions],
                len(splits),
            )
            == 0
        )

    def _merged_between(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = concat_ranges(starts, ends - starts)
        return positions, self._merged_apart(
            symbols[positions], lengths_to_offsets(ends - starts)
        )

    def _merged_apart(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each segment independently.

        Each final piece is stored at the position of its first symbol. All other positions hold
        `_DELETED_SYMBOL`.
        """
        result = np.full(len(symbols), _DELETED_SYMBOL, np.int32)
        batch_bounds = offsets.searchsorted(
            [*range(0, len(symbols), _MERGE_BATCH_SIZE), len(symbols)]
        )
        for start, end in pairwise(np.unique(batch_bounds)):
            positions = np.arange(offsets[start], offsets[end])
            lengths = np.diff(offsets[start : end + 1])
            self._merge_in_rounds(
                symbols[positions].astype(np.int64), positions, lengths, result
            )
        return result

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], -1)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Write each fully merged symbol to `result` at the position of its first character."""
        # candidates[i] is the result of merging symbol i with the next one in its word, or -1.
        candidates = self._piece_of(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            priorities = self._ranks[candidates] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            active = best >> 32 != _NO_MERGE
            merge_indices = best[active] & 0xFFFFFFFF

            symbols[merge_indices] = candidates[merge_indices]
            candidates[merge_indices] = -1
            with_next = merge_indices[merge_indices + 2 < offsets[1:][active]]
            candidates[with_next] = self._piece_of(
                symbols[with_next], symbols[with_next + 2]
            )
            with_prev = merge_indices[merge_indices > offsets[:-1][active]]
            candidates[with_prev - 1] = self._piece_of(
                symbols[with_prev - 1], symbols[with_prev]
            )

            keep_mask = np.repeat(active, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            keep_mask[merge_indices + 1] = False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            candidates = candidates[remaining]
            positions = positions[remaining]
            lengths = lengths[active] - 1
