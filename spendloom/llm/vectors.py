"""Integer vector utilities: quantization, exact inner products and top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import flatten_lists

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantize(
    vectors: DataFrame,
    scale: float = 64,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
) -> DataFrame:
    """Quantize each component x to floor(scale * x); return (id, components) and optionally `label`.

    Rows are dropped if the id, vector or label is null, or if any component is null or non-finite.
    Rows are deduplicated by id, keeping the lexicographically largest quantized vector. Other
    columns are ignored.
    """
    label_cols = [F.col(label).alias("label")] if label else []
    return (
        vectors.select(
            F.col(key).cast("long").alias("id"),
            F.col(vector).cast("array<double>").alias("components"),
            *label_cols,
        )
        .filter("id IS NOT NULL AND forall(components, x -> abs(x) < double('inf'))")
        .filter("label IS NOT NULL" if label else "true")
        .withColumn(
            "components", F.transform("components", lambda x: F.floor(x * float(scale)))
        )
        .groupBy("id")
        .agg(F.max(F.struct("components", *["label"] * len(label_cols))).alias("row"))
        .select("id", "row.*")
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding the shorter vectors."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of the rows of `left` and `right`, clipped to int64."""
    n_dims = min(left.shape[1], right.shape[1])
    left = left[:, :n_dims]
    right = right[:, :n_dims].T
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    if np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max() < 2**53:
        return (left_floats @ right_floats).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object))
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )


class RunningTopK:
    """Tracks the top `k` rows per group over a stream of candidates.

    Rows are ranked by descending score, then ascending id. `bars` holds the minimum score that a
    new candidate needs in each group.
    """

    def __init__(self, n_groups: int, k: int):
        self.k = k
        self.bars = np.full(n_groups, LOWEST)
        self.groups = self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        groups = np.concatenate([self.groups, groups])
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, ~scores, groups))
        ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.groups, self.ids, self.scores = (
            groups[top_idx],
            ids[top_idx],
            scores[top_idx],
        )
        self.bars[groups[kth_idx]] = scores[kth_idx]

    def offer_matrix(
        self, scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray
    ) -> None:
        """Update the top k from the `eligible` cells of a (group, id) score matrix."""
        groups, columns = np.nonzero(eligible & (scores >= self.bars[:, None]))
        self.offer(groups, ids[columns], scores[groups, columns])
