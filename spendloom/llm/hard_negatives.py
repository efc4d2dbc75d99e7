"""Hard negative mining for contrastive training, using a secondary sort.

A hard negative has a different label from its anchor but scores almost as high as one of the
anchor's positives. Scored pairs are packed into keys that sort by anchor, descending score and id,
and are partitioned by anchor only. A single pass over each sorted partition opens a score window
at each positive and assigns it the negatives that follow, so an anchor's pairs are never buffered.

A pair is pruned before the shuffle only if its task has already seen enough better pairs for every
window it falls in. This requires an initial scan to find the window bounds.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.scans import ScannedTable
from spendloom.llm.vectors import (
    HIGHEST,
    LOWEST,
    RunningTopK,
    inner_products,
    to_padded_matrix,
)
from spendloom.session import get_shuffle_partitions
from spendloom.sources.scratch import materialize, temporary_folder

TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

# (anchor id, score, is_negative, candidate id). The flag sorts a positive before tied negatives.
_PAIR_KEY_STRUCT = struct.Struct(">QQ?Q")
_ANCHOR_BYTES = 8


@dataclass(frozen=True)
class Mining:
    """Selection criteria and block sizes for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the anchor's label to use as positives,
            excluding the anchor itself.
        negatives: Number of negatives per positive.
        floor_pct: Minimum score of a negative, as a percentage of its positive's score.
        block_anchors, block_rows: Dimensions of the score matrix a task holds in memory.
    """

    positives: int = 5
    negatives: int = 5
    floor_pct: int = 80
    block_anchors: int = 256
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not 0 <= self.floor_pct <= 100:
            raise ValueError(
                "Mining needs a positive, a negative and a floor from 0 to 100"
            )

    def floor(self, positive_score: int) -> int:
        """Return the lower bound of a positive's score window."""
        return -(-self.floor_pct * positive_score // 100)


def mine_hard_negatives(
    candidates: DataFrame, anchors: DataFrame, mining: Mining = Mining()
) -> DataFrame:
    """Return the top negatives by `rank` for each anchor and positive, as `TRIPLET_SCHEMA` rows.

    Both inputs are (id, components, label) as produced by `vectors.quantize`, which handles nulls
    and duplicate ids. The score is the inner product with the anchor; results are ordered by
    descending score, then ascending id. A negative must score between `mining.floor` and its
    positive's score, so a positive scoring below zero has none, and several positives may share a
    negative. The candidate with the anchor's id is excluded. Empty inputs and anchors without
    positives or negatives produce no rows. Shorter vectors are zero-padded, and scores saturate at
    the 64-bit limits.
    """
    spark = candidates.sparkSession
    columns = ["id", "components", "label"]
    with temporary_folder(spark, "vectors") as folder:
        table = ScannedTable(candidates.select(*columns), folder, mining.block_rows)
        anchors = _with_positives(table, materialize(anchors.select(*columns)), mining)
        keys = table.scan(
            anchors,
            mining.block_anchors,
            partial(_build_pair_keys, mining),
            "key binary",
        )
        triplets = (
            keys.rdd.map(lambda row: (bytes(row.key), None))
            .repartitionAndSortWithinPartitions(
                get_shuffle_partitions(spark), _hash_anchor
            )
            .keys()
            .mapPartitions(partial(sweep, mining))
        )
        return materialize(
            spark.createDataFrame(triplets, TRIPLET_SCHEMA, verifySchema=False)
        )


def pack(anchor_id: int, score: int, is_negative: bool, candidate_id: int) -> bytes:
    """Encode a key that sorts bytewise by anchor, descending score, positives first, then id."""
    return _PAIR_KEY_STRUCT.pack(
        anchor_id - LOWEST, HIGHEST - score, is_negative, candidate_id - LOWEST
    )


def _unpack_pair_key(key: bytes) -> tuple[int, int, bool, int]:
    biased_anchor_id, inverted_score, is_negative, biased_candidate_id = (
        _PAIR_KEY_STRUCT.unpack(key)
    )
    return (
        biased_anchor_id + LOWEST,
        HIGHEST - inverted_score,
        is_negative,
        biased_candidate_id + LOWEST,
    )


def _hash_anchor(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_BYTES])


@dataclass
class _WindowState:
    positive: int
    top: int
    floor: int
    taken: int = 0


def sweep(mining: Mining, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Yield triplets from sorted keys, skipping duplicates. Only open windows stay in memory."""
    pairs = (_unpack_pair_key(key) for key, _ in groupby(keys))
    for anchor_id, anchor_pairs in groupby(pairs, itemgetter(0)):
        windows: list[_WindowState] = []
        for _, score, is_negative, candidate_id in anchor_pairs:
            if not is_negative:
                windows.append(_WindowState(candidate_id, score, mining.floor(score)))
                continue
            windows = [
                w for w in windows if w.floor <= score and w.taken < mining.negatives
            ]
            for window in windows:
                window.taken += 1
                yield anchor_id, window.positive, window.taken, candidate_id, window.top, score


def _with_positives(
    table: ScannedTable, anchors: DataFrame, mining: Mining
) -> DataFrame:
    """Add a `positives` array of (id, score) structs, dropping anchors that have none."""
    schema = "anchor bigint, id bigint, score bigint"
    rank_window = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = (
        table.scan(
            anchors, mining.block_anchors, partial(_find_top_positives, mining), schema
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= mining.positives)
        .groupBy("anchor")
        .agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    return anchors.join(positives.withColumnRenamed("anchor", "id"), "id")


def _score_batches(
    anchors: pa.Table, batches: Iterator[pa.RecordBatch], alike: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the score matrix, candidate ids and a mask of eligible pairs for each batch.

    The mask selects pairs with matching labels if `alike` is true, and with different labels
    otherwise. Self-pairs are always excluded.
    """
    anchor_ids = anchors["id"].to_numpy()[:, None]
    anchor_vectors = to_padded_matrix(anchors["components"])
    labels = anchors["label"].unique()
    anchor_labels = pc.index_in(anchors["label"], labels).to_numpy()[:, None]
    for batch in batches:
        ids = batch["id"].to_numpy()
        same_label = (
            anchor_labels
            == pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()
        )
        scores = inner_products(anchor_vectors, to_padded_matrix(batch["components"]))
        yield scores, ids, (same_label == alike) & (anchor_ids != ids)


def _find_top_positives(
    mining: Mining, anchors: pa.Table, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    top_k = RunningTopK(len(anchors), mining.positives)
    for scored_batch in _score_batches(anchors, batches, alike=True):
        top_k.offer_matrix(*scored_batch)
    anchor_ids = anchors["id"].take(top_k.groups)
    return pa.table({"anchor": anchor_ids, "id": top_k.ids, "score": top_k.scores})


def _build_pair_keys(
    mining: Mining, anchors: pa.Table, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    """Build sort keys for the anchors' positives and this slice's top negatives in each window."""
    anchor_ids, keys = anchors["id"].to_numpy(), set()
    ceilings = np.full((mining.positives, len(anchors)), LOWEST)
    floors = np.full_like(ceilings, HIGHEST)
    for row, positives in enumerate(anchors["positives"].to_pylist()):
        for window, (positive_id, score) in enumerate(
            map(itemgetter("id", "score"), positives)
        ):
            ceilings[window, row], floors[window, row] = score, mining.floor(score)
            keys.add(pack(int(anchor_ids[row]), score, False, positive_id))
    top_k_by_window = [RunningTopK(len(anchors), mining.negatives) for _ in ceilings]
    for scores, ids, mask in _score_batches(anchors, batches, alike=False):
        # Prefilter so that each window only checks the few pairs in the anchor's overall range.
        thresholds = np.maximum(floors, [top_k.bars for top_k in top_k_by_window])
        mask &= (thresholds.min(axis=0)[:, None] <= scores) & (
            scores <= ceilings.max(axis=0)[:, None]
        )
        rows, columns = np.divmod(np.flatnonzero(mask), len(ids))
        candidate_scores = scores[rows, columns]
        for top_k, ceiling, threshold in zip(top_k_by_window, ceilings, thresholds):
            in_window = (threshold[rows] <= candidate_scores) & (
                candidate_scores <= ceiling[rows]
            )
            top_k.offer(
                rows[in_window], ids[columns[in_window]], candidate_scores[in_window]
            )
    for top_k in top_k_by_window:
        negatives = np.column_stack(
            [anchor_ids[top_k.groups], top_k.scores, top_k.ids]
        ).tolist()
        keys.update(
            pack(anchor_id, score, True, negative_id)
            for anchor_id, score, negative_id in negatives
        )
    return pa.table({"key": pa.array(sorted(keys), pa.binary())})
