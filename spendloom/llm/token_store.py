"""Store token ids in ORC files sorted by document id.

`tokens/` has one file per range of document ids and one row per document. ORC compresses the ids
with integer run-length encoding, and keeps a row index and a Bloom filter on `doc_id` in every
stripe. Readers can therefore split a file by stripe, and document lookups skip the files, stripes
and row groups that cannot match. `shards/` records each file's start offset in the global token
stream; it is written last, so its presence indicates a complete store.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.frames import prefix_sums
from spendloom.llm.runtime import prepare_session, sanitized_text
from spendloom.llm.tokenizing import DocumentEncoder
from spendloom.operators.common.joins import broadcast_if_small

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of file splits and data skipping."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    @property
    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(
                min(self.rows_per_index_entry, 10_000)
            ),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    layout: OrcLayout = OrcLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full and write the ids to a new directory, in ascending `key` order.

    A null or empty text encodes to just the end id. Null keys sort first. Rows with duplicate keys
    are all written, in a deterministic order based on their text. Other columns are ignored, and
    empty input produces an empty store. The texts are shuffled once and encoded once. Identical
    rows are interchangeable, so large groups of them are split across files by source partition
    to limit skew.
    """
    spark = prepare_session(docs.sparkSession)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    (
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .withColumns({"digest": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "digest", "origin")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", sanitized_text("text").alias("text"))
        .mapInArrow(
            lambda batches: _encode_shard(batches, broadcast_encoder.value),
            TOKENS_SCHEMA,
        )
        .write.options(**layout.options)
        .orc(f"{path}/tokens")
    )
    shard_sizes = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = prefix_sums(shard_sizes, ["shard"], reached="n_tokens")
    running_totals.selectExpr("shard", "reached - n_tokens AS shard_start").write.orc(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids), where `start` is the document's global token offset.

    Filters on `doc_id` are pushed down to the ORC indexes, and `ids` is pruned when unused.
    """
    shards = spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    return (
        _read_tokens(spark, path)
        .join(broadcast_if_small(shards, shards), "shard")
        .selectExpr("doc_id", "shard_start + offset AS start", "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        ids = encoder.encode(batch["text"].cast(pa.string()))
        offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
        tokens_written = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(ids), shard, np.int32),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
