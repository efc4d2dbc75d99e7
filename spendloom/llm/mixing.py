"""Mix sources to target weights by sampling whole documents with the cube method."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import cube
from spendloom.llm.frames import prefix_sums, row_identity, replicate_rows
from spendloom.llm.runtime import prepare_session
from spendloom.session import get_shuffle_partitions
from spendloom.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    Attributes:
        weights: Weight per source; unlisted sources get 0. A sequence is cycled over the sources
            in code point order, with null last.
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Cap on each target as a multiple of its source's size. The excess is
            redistributed by weight until no target exceeds its cap.
        shard_size: Number of documents that one task balances at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    shard_size: int = 2048

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and nothing in it may be negative"
            )
        if self.shard_size < 4 * cube.LANDING_SIZE:
            raise ValueError(
                f"A shard must hold at least {4 * cube.LANDING_SIZE} documents"
            )


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return key, source, size, source_size, target, copies and taken (copies * size) for each row.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one more with probability equal to the fractional part. The extra copies are
    sampled so that the source meets both its token and document totals, up to the error from a
    landing phase over eight documents.

    Null is a valid source, and a null or negative size counts as 0. Nothing is sampled from a
    source of size 0. Null ids and duplicate rows are treated as ordinary documents, other columns
    are ignored, and empty input returns no rows. The result depends on the seed but not on the
    partitioning.

    Only ids and sizes are shuffled. A large source is balanced across many shards, and the few
    undecided documents from each are regrouped into fewer shards until a single shard remains for
    the landing phase. This holds even if all of the source's rows are identical.
    """
    prepare_session(docs.sparkSession)
    units = materialize(
        docs.select(
            F.col(key).alias("id"),
            F.struct(F.col(source).alias("name")).alias("origin"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
        .groupBy("id", "origin", "size")
        .agg(F.count("*").alias("n_rows"))
    )
    source_targets, max_documents = _compute_source_targets(units, config)
    rate = F.least(
        F.expr("zeroifnull(try_divide(target, source_size))"), F.lit(config.max_epochs)
    )
    rows = _explode_units(units, config.shard_size)
    undecided = rows.join(source_targets, "origin").withColumns(
        {
            "whole": F.floor(rate),
            "chance": rate - F.floor(rate),
            "draw": F.xxhash64(
                "id", "size", F.lit(config.seed), F.nullifzero("repeat")
            ),
        }
    )
    copies = F.expr("int(whole + chance)")
    return _round_probabilities(undecided, max_documents, config).select(
        F.col("id").alias(key),
        F.col("origin.name").alias(source),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row unchanged, replicated according to `plan_mix` with word counts as sizes.

    Rows that differ in any column are distinct documents, even if they have the same id and text.
    """
    identity = row_identity(key, text, F.to_json(F.struct(*docs.drop(text).columns)))
    doc_sizes = docs.select(
        identity.alias("identity"),
        F.col(source).alias("source"),
        word_count(text).alias("words"),
    )
    return replicate_rows(
        docs, identity, plan_mix(doc_sizes, config, F.col("words"), "identity")
    )


def _explode_units(units: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each unit into `n_rows` rows, numbered by a zero-based `repeat` column.

    To avoid skew, units with many rows are first split into chunks and repartitioned.
    """
    is_large = F.col("n_rows") > chunk_size
    chunks = (
        units.filter(is_large)
        .withColumn("first", F.expr(f"explode(sequence(0, n_rows - 1, {chunk_size}))"))
        .repartition(get_shuffle_partitions(units.sparkSession), "id", "first")
        .unionByName(units.filter(~is_large).withColumn("first", F.lit(0)))
    )
    repeat_index = F.expr(
        f"explode(sequence(first, least(first + {chunk_size}, n_rows) - 1))"
    )
    return chunks.select("id", "origin", "size", repeat_index.alias("repeat"))


def _compute_source_targets(
    units: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return (origin, documents, source_size, target) per source, and the largest document count.

    Uses water-filling: each target is `level * weight`, limited to the source's cap. Sources
    saturate in order of cap / weight. Each source gives a candidate level by assuming that all
    earlier sources are saturated, and the highest candidate is used.
    """
    sources = units.groupBy("origin").agg(
        F.sum("n_rows").alias("documents"),
        F.expr("sum(size * n_rows)").alias("source_size"),
    )
    cumulative = prefix_sums(
        _with_source_weights(sources, config.weights),
        [F.expr("try_divide(source_size, weight)").asc_nulls_last(), "origin"],
        size_so_far="source_size",
        weight_so_far="weight",
    )
    saturated_size = (F.col("size_so_far") - F.col("source_size")) * float(
        config.max_epochs
    )
    remaining_budget = (
        F.col("size_so_far_total") * float(config.budget) - saturated_size
    )
    remaining_weight = F.expr("weight_so_far_total - weight_so_far + weight")
    level, max_documents = cumulative.agg(
        F.max(F.when(F.col("weight") > 0, remaining_budget / remaining_weight)),
        F.max("documents"),
    ).first()
    target = F.least(
        F.col("weight") * (level or 0.0),
        F.col("source_size") * float(config.max_epochs),
    )
    targets = cumulative.select(
        "origin", "documents", "source_size", target.alias("target")
    )
    return targets, max_documents or 0


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(
            *(F.struct(F.lit(name).cast("string").alias("name")) for name in weights)
        )
        weight_index = F.array_position(names, F.col("origin")) - 1
        values, df = weights.values(), sources
    else:
        weight_index = (F.col("place") - 1) % len(weights)
        values, df = weights, prefix_sums(
            sources, [F.asc_nulls_last("origin.name")], place="1"
        )
    weight = F.zeroifnull(
        F.get(F.lit([float(value) for value in values]), weight_index.cast("int"))
    )
    return df.select(*sources.columns, weight.alias("weight"))


def _round_probabilities(
    undecided: DataFrame, max_documents: int, config: MixConfig
) -> DataFrame:
    """Round every `chance` to 0 or 1. `documents` is an upper bound on a source's undecided rows."""
    decided_dfs = []
    while True:
        n_shards = F.ceil(F.col("documents") / config.shard_size)
        sharded = undecided.withColumns(
            {
                "shard": F.pmod(F.xxhash64("draw", F.lit(len(decided_dfs))), n_shards),
                "lands": n_shards == 1,
                "documents": n_shards * cube.LANDING_SIZE,
            }
        )
        balanced = sharded.groupBy("origin", "shard").applyInArrow(
            _balance, sharded.schema
        )
        if max_documents <= config.shard_size:
            return reduce(DataFrame.unionByName, decided_dfs, balanced)
        balanced = materialize(balanced)
        decided_dfs.append(balanced.filter("chance IN (0, 1)"))
        undecided = balanced.filter("chance NOT IN (0, 1)")
        max_documents = math.ceil(max_documents / config.shard_size) * cube.LANDING_SIZE


def _balance(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("chance", "ascending")])
    sizes = shard["size"].to_numpy()
    rng = np.random.default_rng([shard["draw"][0].as_py() % 2**64, len(shard)])
    probabilities = cube.run_flight_phase(shard["chance"].to_numpy(), sizes, rng)
    if shard["lands"][0].as_py():
        probabilities = cube.run_landing_phase(probabilities, sizes, rng)
    return shard.set_column(
        shard.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
