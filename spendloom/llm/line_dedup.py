"""Remove lines that are repeated across many documents, such as notices, menus and footers.

Lines are reduced to 128-bit hashes and counted. Common lines are partitioned into shards, and in
each shard a minimal perfect hash indexes three flat arrays: a fingerprint that identifies the line,
its document frequency, and the id of the document that retains it. Documents then probe these
arrays. This avoids a self-join on lines, and the index takes about 20 bytes per common line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    flatten_strings,
    build_list_array,
    lengths_to_offsets,
    owners,
)
from spendloom.llm.perfect_hash import PerfectHash
from spendloom.llm.runtime import prepare_session, sanitized_text
from spendloom.operators.common.joins import MAX_BROADCAST_BYTES, lookup
from spendloom.sources.scratch import materialize

# Each array of a shard is serialized to a single binary value.
_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "bounds": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
)

_ASCII_WHITESPACE = " \t\n\v\f\r"
_NULL_ID = -(2**63)
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Only `min_chars` and `min_documents` affect the result.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.

    Attributes:
        min_chars: Minimum key length in code points. Shorter lines are never removed.
        min_documents: Minimum number of documents that must contain a key for it to be common.
        shard_keys: Approximate number of keys per shard.
        max_broadcast_bytes: Maximum size of an index that is broadcast. For a larger index, the
            probes are shuffled to the shards instead.
        lane_probes: Approximate number of probes per shard replica when probes are shuffled.
    """

    min_chars: int = 40
    min_documents: int = 5
    shard_keys: int = 2**17
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    lane_probes: int = 2**20


class _HashedLines(NamedTuple):
    """Row index, line number and key hash of each line that meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _HashedLines:
        lines = pc.split_pattern(texts.cast(pa.string()), "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.values, _ASCII_WHITESPACE))
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        data, offsets = flatten_strings(keys)
        buffer = memoryview(data)
        ranges = zip(offsets[eligible].tolist(), offsets[eligible + 1].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(buffer[start:end]) for start, end in ranges]
        )
        line_offsets = lines.offsets.to_numpy()
        row_indices = owners(line_offsets)[eligible]
        line_numbers = (eligible - line_offsets[row_indices]).astype(np.int32)
        return cls(
            row_indices, line_numbers, np.frombuffer(digests, "<u8").reshape(-1, 2)
        )

    @property
    def halves(self) -> dict[str, np.ndarray]:
        return dict(zip(["high", "low"], self.hashes.view(np.int64).T))


def _to_hash_array(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


class _IndexShard:
    """An index shard deserialized from a `SHARD_SCHEMA` row."""

    def __init__(self, row: dict):
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        self._slots = PerfectHash(arrays.pop("words"), arrays.pop("bounds")).slots
        self._fingerprints, self._counts, self._keepers = arrays.values()

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines that are common and are retained by a different document."""
        slots = self._slots(hashes)
        counts = np.where(
            self._fingerprints[slots] == hashes[:, 1], self._counts[slots], 0
        )
        return (counts >= min_documents) & (self._keepers[slots] != doc_ids)


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of the lines that are common according to `rule`. Empty shards have no row."""

    shards: DataFrame
    n_shards: int
    rule: LineDedupConfig

    def size(self) -> int:
        """Return the total size of all shard arrays in bytes."""
        size_expr = " + ".join(
            f"bigint(octet_length({name}))" for name in _SHARD_ARRAY_DTYPES
        )
        return self.shards.selectExpr(f"ifnull(sum({size_expr}), 0)").first()[0]


def build_line_index(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> LineIndex:
    """Index the common lines of the full texts. The document with the largest id retains a line.

    Every row, including duplicates, is a document and counts at most once per line. Null ids sort
    first. Only hashes are shuffled, after map-side aggregation.
    """
    prepare_session(docs.sparkSession)
    common_lines = materialize(
        docs.select(_id_column(key), sanitized_text(text).alias("text"))
        .mapInArrow(
            partial(_emit_distinct_keys, config.min_chars),
            "high bigint, low bigint, id bigint",
        )
        .groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.max("id").alias("keeper"))
        .filter(F.col("count") >= config.min_documents)
    )
    n_shards = max(1, math.ceil(common_lines.count() / config.shard_keys))
    by_shard = common_lines.withColumn("shard", _shard_column(n_shards)).groupBy(
        "shard"
    )
    return LineIndex(
        materialize(by_shard.applyInArrow(_build_shard, SHARD_SCHEMA)), n_shards, config
    )


def drop_common_lines(
    docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove each indexed line from every document except the one that retains it.

    Texts are split on line feeds and the remaining lines are rejoined unchanged. A null or empty
    text counts as one empty line and yields an empty string, as does a text whose lines are all
    removed. All rows and other columns are preserved, and all rows with the retaining document's
    id keep the line. `n_lines` (counted before removal) and `n_dropped` are added or replaced.
    Empty input returns no rows.

    The false positive probability for a line that is not in the index is 2^-64.
    """
    prepare_session(docs.sparkSession)
    df = docs.select(
        F.struct(*docs.drop(text).columns), _id_column(key), sanitized_text(text)
    )
    df = df.toDF("others", "id", "text")
    can_broadcast = index.size() <= index.rule.max_broadcast_bytes
    flagged = (
        _probe_broadcast_index(df, index)
        if can_broadcast
        else _probe_partitioned_index(df, index)
    )
    kept_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    output_columns = {name: F.col("others")[name] for name in docs.columns} | {
        text: F.expr(f"if(lines IS NULL, text, array_join({kept_lines_expr}, '\\n'))"),
        "n_lines": F.expr(
            "1L + octet_length(text) - octet_length(replace(text, '\\n'))"
        ),
        "n_dropped": F.size("dropped").cast("long"),
    }
    lines = F.when(F.size("dropped") > 0, F.split("text", "\n"))
    return (
        flagged.withColumn("lines", lines)
        .select(*output_columns.values())
        .toDF(*output_columns)
    )


def _id_column(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(_NULL_ID)).alias("id")


def _shard_column(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def _emit_distinct_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct line key per document."""
    for batch in batches:
        lines = _HashedLines.of(batch["text"], min_chars)
        doc_keys = pa.table({**lines.halves, "row": lines.rows})
        doc_keys = doc_keys.group_by(
            doc_keys.column_names, use_threads=False
        ).aggregate([])
        doc_ids = batch["id"].take(doc_keys["row"])
        yield from doc_keys.select(["high", "low"]).append_column(
            "id", doc_ids
        ).to_batches()


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _to_hash_array(keys)
    perfect_hash = PerfectHash.of(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    arrays = {
        "words": perfect_hash.words,
        "bounds": perfect_hash.bounds,
        "fingerprints": hashes[slot_order, 1],
        "counts": np.minimum(keys["count"].to_numpy()[slot_order], _MAX_COUNT),
        "keepers": keys["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": keys["shard"][:1], **serialized})


def _probe_broadcast_index(df: DataFrame, index: LineIndex) -> DataFrame:
    """Add the `dropped` line numbers, broadcasting the index to avoid a shuffle."""
    shards = {
        row["shard"]: _IndexShard(row) for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = df.sparkSession.sparkContext.broadcast(shards)
    n_shards, config = index.n_shards, index.rule

    @F.arrow_udf("array<int>")
    def find_dropped_lines(ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _HashedLines.of(texts, config.min_chars)
        doc_ids = ids.to_numpy()[lines.rows]
        shard_ids = lines.halves["high"] % n_shards
        shard_order = np.argsort(shard_ids)
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(shard_ids)))
        ):
            if start < end and shard_id in broadcast_shards.value:
                indices = shard_order[start:end]
                probe = broadcast_shards.value[shard_id].drops
                drop_mask[indices] = probe(
                    lines.hashes[indices], doc_ids[indices], config.min_documents
                )
        drop_counts = np.bincount(lines.rows[drop_mask], minlength=len(texts))
        return build_list_array(
            lines.numbers[drop_mask], lengths_to_offsets(drop_counts)
        )

    return df.withColumn("dropped", find_dropped_lines("id", "text"))


def _probe_partitioned_index(df: DataFrame, index: LineIndex) -> DataFrame:
    """Add the `dropped` line numbers by shuffling probes to the shards of an index of any size.

    To handle skew, a shard with many probes is replicated and its probes are salted by `lane`.
    """
    config = index.rule
    df = df.withColumn("digest", F.xxhash64("text"))
    schema = "id bigint, digest bigint, line int"
    probes = df.select("id", "digest", "text").mapInArrow(
        partial(_emit_probes, config.min_chars), f"{schema}, high bigint, low bigint"
    )
    probes = materialize(probes.distinct()).withColumn(
        "shard", _shard_column(index.n_shards)
    )
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / config.lane_probes).alias("lanes")
    )
    replica_counts = materialize(
        replica_counts.join(index.shards, "shard", "left_semi")
    )
    replicate_expr = "explode(sequence(0, lanes - 1)) AS lane"
    salt_expr = "pmod(xxhash64(id, digest, line), lanes) AS lane"
    replicas = index.shards.join(replica_counts, "shard").selectExpr(
        *index.shards.columns, replicate_expr
    )
    salted_probes = probes.join(replica_counts, "shard").selectExpr(
        *probes.columns, salt_expr
    )

    def probe_shard(probe_group: pa.Table, shard: pa.Table) -> pa.Table:
        probe = _IndexShard(*shard.to_pylist()).drops
        drop_mask = probe(
            _to_hash_array(probe_group),
            probe_group["id"].to_numpy(),
            config.min_documents,
        )
        return probe_group.select(["id", "digest", "line"]).filter(drop_mask)

    dropped_lines = (
        salted_probes.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(probe_shard, schema)
        .groupBy("id", "digest")
        .agg(F.collect_list("line").alias("dropped"))
    )
    flagged = lookup(df, dropped_lines, ["id", "digest"])
    return flagged.withColumn("dropped", F.expr("ifnull(dropped, array())"))


def _emit_probes(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = _HashedLines.of(batch["text"], min_chars)
        doc_columns = {name: batch[name].take(lines.rows) for name in ("id", "digest")}
        yield pa.record_batch({**doc_columns, "line": lines.numbers, **lines.halves})
