"""Bounded, deterministic training samples and a hash-based train/test split."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.llm.words import shingle_hashes
from spendloom.sources.scratch import materialize

NUM_FOLDS = 5
_SKETCH_WORDS = 5
_SKETCH_SIZE = 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes in a training sample."""

    documents: int
    text_bytes: int


def held_out(key: str = "doc_id") -> Column:
    """Flag the 20% of ids whose string form has a CRC-32 divisible by 5; false for null ids."""
    return (F.crc32(F.col(key).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def aggregate_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one (id, label) row per id, ignoring non-binary labels and averaging conflicts."""
    return (
        labels.select(
            F.col(key).alias("id"), F.col(label).cast("double").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )


def sample_texts(
    docs: DataFrame,
    limits: SampleLimits,
    key: str,
    text: str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample whole texts within `limits` as (draw, text), plus `label` if `labels` is given.

    `labels` is the output of `aggregate_labels`. Documents are sampled in id hash order, so the
    result does not depend on partitioning. Texts without words or over the remaining byte budget
    are skipped. So are exact and near duplicates of an already sampled text, since a large
    duplicate group would otherwise dominate training.
    """
    texts_df = docs.select(F.col(key).alias("id"), sanitized_text(text).alias("text"))
    ids_df = texts_df.select("id").dropna().distinct()
    ids_df = ids_df if labels is None else ids_df.join(labels, "id")
    sampled_ids_df = ids_df.orderBy(F.xxhash64("id"), "id").limit(limits.documents)
    candidates_df = materialize(
        texts_df.join(F.broadcast(materialize(sampled_ids_df)), "id")
        .withColumn("draw", F.xxhash64("id", "text"))
        .drop("id")
    )
    sketch_udf = block_udf(docs.sparkSession, _minhash_sketches, "array<bigint>")
    summaries = (
        candidates_df.select(
            "draw",
            F.octet_length("text").alias("bytes"),
            sketch_udf("text").alias("sketch"),
        )
        .groupBy("draw", "bytes", "sketch")
        .count()
        .orderBy("draw")
        .limit(limits.documents)
        .collect()
    )
    selected_keys = pa.table(
        {"draw": pa.array(_select_distinct_samples(summaries, limits), pa.int64())}
    )
    sample_df = candidates_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected_keys)), "draw"
    )
    has_duplicates = any(summary["count"] > 1 for summary in summaries)
    return sample_df.dropDuplicates(["draw"]) if has_duplicates else sample_df


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return each text's bottom-k MinHash sketch; near duplicates share most of its hashes."""
    hashes, offsets = shingle_hashes(texts, _SKETCH_WORDS)
    hashes_per_text = np.split(hashes.view(np.int64), offsets[1:-1])
    sketches = [
        np.unique_counts(text_hashes).values[:_SKETCH_SIZE]
        for text_hashes in hashes_per_text
    ]
    return pa.array(sketches, pa.list_(pa.int64()))


def _select_distinct_samples(summaries: list, limits: SampleLimits) -> list[int]:
    selected_keys = []
    seen_hashes = set()
    remaining_bytes = limits.text_bytes
    for sample_key, n_bytes, sketch, _ in summaries:
        if n_bytes <= remaining_bytes and 2 * len(
            seen_hashes.intersection(sketch)
        ) < len(sketch):
            selected_keys.append(sample_key)
            seen_hashes.update(sketch)
            remaining_bytes -= n_bytes
    return selected_keys
