"""Near-duplicate detection using SimHash, Golay-code bucketing and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm import golay
from spendloom.llm.arrays import flatten_lists, owners
from spendloom.llm.frames import row_identity, replicate_rows
from spendloom.llm.runtime import block_udf, prepare_session, sanitized_text
from spendloom.llm.words import shingle_hashes
from spendloom.operators.common.components import connected_components
from spendloom.operators.common.joins import lookup
from spendloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_CHUNK_SIZE = 1024

_HASH_BLOCK_SIZE = 2**19
_COMPARISONS_PER_TASK = 2 * 10**9
# Fixed cost of processing one tile, measured in comparisons.
_TILE_OVERHEAD = 10_000
_MAX_BUFFERED_EDGES = 2**20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Return each text's SimHash, the bitwise majority of its shingle hashes, as a signed long."""
    hashes, offsets = shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * owners(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (key, fingerprint, component_id) per row; the id is the component's minimum key.

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`, with no false negatives. Texts are hashed in full. A text shorter than one
    shingle is treated as a single shingle, and a null or blank text has fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. A null key is assigned to its component
    but ignored when choosing the id, so a component with only null keys has a null id. Other
    columns are ignored, and empty input gives an empty result.

    Texts are never shuffled, and exact duplicates collapse to one fingerprint before matching.
    """
    simhash_fn = partial(simhashes, shingle_words=shingle_words)
    fingerprint_udf = block_udf(
        docs.sparkSession, simhash_fn, "bigint", _HASH_BLOCK_SIZE
    )
    fingerprints_df = materialize(
        docs.select(
            F.col(key).alias("id"),
            fingerprint_udf(sanitized_text(text)).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("least"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").selectExpr(
        "fingerprint", "least", "coalesce(root, fingerprint) AS root"
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    with_component_df = lookup(with_root_df, component_ids_df, ["root"], "inner")
    return fingerprints_df.join(with_component_df, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum key in each near-duplicate group.

    Exactly one unmodified row is kept per group, even with duplicate rows or null keys. Null keys
    sort first. See `near_duplicate_groups` for how groups are formed.
    """
    row_id = row_identity(key, text)
    keyed_df = docs.select(row_id.alias("identity"), F.col(text).alias("text"))
    groups_df = near_duplicate_groups(
        keyed_df, "identity", "text", shingle_words, max_distance
    )
    representatives_df = groups_df.selectExpr(
        "component_id AS identity", "1 AS copies"
    ).distinct()
    return replicate_rows(docs, row_id, representatives_df)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    piece_size: int = BUCKET_CHUNK_SIZE,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`.

    The input must be unique on `fingerprint`. Fingerprints are bucketed by Golay key. To handle
    skew, each bucket is split into chunks of about `piece_size`, and each pair of chunks forms a
    tile whose distances are verified by one task, so a large bucket is spread across the cluster.
    Each task emits only a spanning forest of its matches rather than every matching pair.
    """
    spark = prepare_session(fingerprints.sparkSession)
    golay.tables(max_distance)
    bucketed_df = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _emit_bucket_keys(batches, max_distance),
        "bucket bigint, fingerprint bigint",
    )
    candidate_buckets_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    candidate_buckets_df = candidate_buckets_df.selectExpr(
        "bucket", f"ceil(count / {piece_size}) AS n_pieces"
    )
    tiles_df = materialize(
        lookup(bucketed_df, candidate_buckets_df, ["bucket"], "inner")
        .groupBy(
            "bucket",
            "n_pieces",
            F.expr("pmod(xxhash64(fingerprint), n_pieces) AS piece"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .withColumn("other", F.expr("explode(sequence(0, n_pieces - 1))"))
        .groupBy("bucket", F.least("piece", "other"), F.greatest("piece", "other"))
        .agg(F.min("members").alias("left"), F.max("members").alias("right"))
        .select("left", "right")
        .distinct()
    )
    tile_cost = F.size("left").cast("long") * F.size("right") + _TILE_OVERHEAD
    total_cost = tiles_df.agg(F.sum(tile_cost)).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost // _COMPARISONS_PER_TASK
    )
    return tiles_df.repartition(n_partitions).mapInArrow(
        lambda batches: _emit_verified_edges(batches, max_distance),
        "a bigint, b bigint",
    )


def _emit_bucket_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for keys, indices in golay.fuzzy_keys(fingerprints, max_distance):
            yield pa.record_batch(
                {"bucket": keys, "fingerprint": fingerprints[indices]}
            )


def _emit_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), np.int64)]
    pending_size = 0
    for pairs in _find_close_pairs(batches, max_distance):
        edge_buffer.append(pairs)
        pending_size += pairs.shape[1] + 16
        if pending_size > _MAX_BUFFERED_EDGES:
            edge_buffer = [_reduce_to_star_edges(np.hstack(edge_buffer))]
            pending_size = 0
            if edge_buffer[0].shape[1] > _MAX_BUFFERED_EDGES:
                yield pa.record_batch(list(edge_buffer[0]), ["a", "b"])
                edge_buffer = [edge_buffer[0][:, :0]]
    yield pa.record_batch(
        list(_reduce_to_star_edges(np.hstack(edge_buffer))), ["a", "b"]
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        sides = (flatten_lists(batch[side]) for side in ("left", "right"))
        for left, right in zip(
            *(np.split(values, offsets[1:-1]) for values, offsets in sides)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            i, j = np.nonzero(distances <= max_distance)
            yield np.array([left[i], right[j]])


def _reduce_to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return np.array([nodes[is_non_root], nodes[root[is_non_root]]])
