"""Ranked lexical search using pipelined term partitioning and integer BM25 scores.

Based on Moffat, Webber, Zobel and Baeza-Yates, "A pipelined architecture for distributed text query
evaluation" (2007). Each term is assigned to one pipeline stage, its owner, and stages run from the
rarest terms to the most common. Each query item has an accumulator with the partial scores of the
documents matched so far. Each stage cogroups the accumulators with its posting lists and adds
their score contributions.

Accumulators are partitioned by document shard and item block, so neither very common terms nor
many duplicates cause skew. They are kept sparse by pruning documents that cannot reach the top k
even with the maximum contribution from the remaining terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.llm.postings import (
    COUNT,
    ID,
    PLACE,
    DOCUMENT_TABLE_TERM,
    TermFilter,
    build_postings,
    term_lists,
)
from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.operators.common.joins import lookup
from spendloom.sources.scratch import (
    materialize,
    materialize_as_parquet,
    temporary_folder,
)

_GROUP_KEYS = ["shard", "block"]
_ACCUMULATOR_SCHEMA = pa.schema(
    dict.fromkeys([*_GROUP_KEYS, "item_id"], pa.int64())
    | {"places": pa.binary(), "scores": pa.binary()}
)
_CANDIDATE_SCHEMA = pa.schema(dict.fromkeys(["item_id", "doc_id", "score"], pa.int64()))
# Upper bound on a term's contribution per unit of weight, regardless of term frequency.
_SATURATION = 10**6
# This weight difference corresponds to a tenfold difference in document frequency.
_WEIGHT_PER_OWNER = 2303


@dataclass(frozen=True)
class Ranking:
    """BM25 parameters and partitioning settings. Only the BM25 parameters affect the result.

    Given N non-empty documents with L terms in total, a document of n terms has the length norm
    m = 100 - b_pct + (b_pct n N) div L. A term with document frequency df has the weight
    w = floor(1000 ln((2N + 2) / (2 df + 1))). With term frequency tf, it contributes
    w ((10^9 tf) div (1000 tf + k1_tenths m)).
    """

    k1_tenths: int = 8
    b_pct: int = 90
    owners: int = 3
    shard_documents: int = 2**14
    block_items: int = 256

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_pct <= 100 or self.owners < 1:
            raise ValueError("Ranking needs k1 from 0, b from 0 to 100, and an owner")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    ranking: Ranking = Ranking(),
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for each item's exact top `k` positive-score documents.

    Texts are never truncated, and each term of an item counts once. Ties are broken by smaller id.
    Null or empty texts have no terms and never match. Rows with a null id are dropped. Items with
    the same id are merged into one query with all their terms, but `docs` is not deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    terms = block_udf(spark, term_lists, "array<string>")("text")
    query_terms = (
        _select_texts(items, item_id_col, text_col)
        .select("id", F.explode(terms))
        .toDF("item_id", "term")
    )
    query_terms = materialize(query_terms.distinct())
    index = build_postings(
        _select_texts(docs, id_col, text_col),
        TermFilter.of(query_terms),
        ranking.shard_documents,
    )
    with temporary_folder(spark, "postings") as folder:
        index = materialize_as_parquet(index, folder)
        document_tables = index.where(F.col("term") == DOCUMENT_TABLE_TERM)
        n_documents, n_terms = document_tables.agg(
            F.sum("n_documents"), F.sum("n_occurrences")
        ).first()
        stage = _TermOwnerStage(ranking, k, n_documents or 0, n_terms or 1)
        routes = materialize(
            _build_term_routes(query_terms, index, stage.n_documents, ranking)
        )
        postings = index.select("shard", "term", "documents", "counts").join(
            routes, "term"
        )

        accumulators = spark.createDataFrame(_ACCUMULATOR_SCHEMA.empty_table())
        pipeline = [(stage.pass_on, _ACCUMULATOR_SCHEMA)] * (ranking.owners - 1) + [
            (stage.select, _CANDIDATE_SCHEMA)
        ]
        for stage_idx, (stage_fn, schema) in enumerate(pipeline):
            stage_postings = postings.where(F.col("owner") == stage_idx).groupBy(
                *_GROUP_KEYS
            )
            cogrouped = accumulators.groupBy(*_GROUP_KEYS).cogroup(stage_postings)
            accumulators = cogrouped.applyInArrow(
                _as_cogroup_function(stage_fn), from_arrow_schema(schema)
            )
        rank_window = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return materialize(
            accumulators.select("item_id", rank, "doc_id", "score").where(
                f"rank <= {k}"
            )
        )


def _select_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return (
        df.select(F.col(id_col).cast("long"), sanitized_text(text_col))
        .toDF("id", "text")
        .dropna()
    )


def _as_cogroup_function(method):
    """Wrap a method so that Spark's arity check does not mistake `self` for a grouping key."""
    return lambda accumulators, postings: method(accumulators, postings)


def _build_term_routes(
    query_terms: DataFrame, index: DataFrame, n_documents: int, ranking: Ranking
) -> DataFrame:
    """Return the `owner` stage, `weight` and querying items (`asks`) per term and item `block`.

    Each entry in `asks` includes `ahead`, the item's total term weight in later stages.
    The document tables are routed to every stage.
    """
    weights = (
        index.groupBy("term")
        .agg(F.sum("n_documents").alias("df"))
        .withColumn(
            "weight", F.expr(f"floor(1000 * ln({2 * n_documents + 2}D / (2 * df + 1)))")
        )
        .where("weight > 0")
    )
    n_blocks = (
        1 + query_terms.select("item_id").distinct().count() // ranking.block_items
    )
    later_stages = Window.partitionBy("item_id").orderBy("owner")
    later_stages = later_stages.rangeBetween(1, Window.unboundedFollowing)
    bucketed_terms = query_terms.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    )
    owner_expr = f"greatest({ranking.owners - 1} - weight DIV {_WEIGHT_PER_OWNER}, 0)"
    term_routes = (
        lookup(bucketed_terms, weights, ["term"], "inner")
        .withColumn("owner", F.expr(owner_expr))
        .withColumn("ahead", F.zeroifnull(F.sum("weight").over(later_stages)))
        .groupBy("term", "block", "owner", "weight")
        .agg(F.collect_list(F.struct("item_id", "ahead")).alias("asks"))
    )
    all_owners = F.explode(F.lit(list(range(ranking.owners)))).alias("owner")
    document_table_routes = (
        bucketed_terms.select("block")
        .distinct()
        .select("*", F.lit(DOCUMENT_TABLE_TERM).alias("term"), all_owners)
    )
    return term_routes.unionByName(document_table_routes, allowMissingColumns=True)


@dataclass(frozen=True)
class _TermOwnerStage:
    """One pipeline stage, applied to the accumulators and posting lists of a shard and block."""

    ranking: Ranking
    k: int
    n_documents: int
    n_terms: int

    def pass_on(self, accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        """Return the updated accumulators for the next stage."""
        group_key = {name: postings[name][0].as_py() for name in _GROUP_KEYS}
        rows = [
            group_key
            | {
                "item_id": item_id,
                "places": positions.tobytes(),
                "scores": scores.tobytes(),
            }
            for item_id, positions, scores in self._added(accumulators, postings)
        ]
        return pa.Table.from_pylist(rows, _ACCUMULATOR_SCHEMA)

    def select(self, accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        """Run the final stage and return each item's top `k` documents in the shard."""
        doc_ids, _ = _decode_document_table(postings)
        rows = [
            {"item_id": item_id, "doc_id": doc_ids[positions[i]], "score": scores[i]}
            for item_id, positions, scores in self._added(accumulators, postings)
            for i in np.lexsort((doc_ids[positions], -scores))[: self.k]
        ]
        return pa.Table.from_pylist(rows, _CANDIDATE_SCHEMA)

    def _added(
        self, accumulators: pa.Table, postings: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Add this stage's contributions and yield (item id, positions, scores) after pruning."""
        _, doc_lengths = _decode_document_table(postings)
        b = self.ranking.b_pct
        norms = (
            100
            - b
            + doc_lengths.astype(object) * (b * self.n_documents) // self.n_terms
        )
        scaled_norms = self.ranking.k1_tenths * norms.astype(np.int64)
        contributions = defaultdict(list)
        remaining_weight = {}
        for row in accumulators.to_pylist():
            positions = np.frombuffer(row["places"], PLACE)
            contributions[row["item_id"]].append(
                (positions, np.frombuffer(row["scores"], np.int64))
            )
        for row in postings.filter(postings["asks"].is_valid()).to_pylist():
            positions = np.frombuffer(row["documents"], PLACE).astype(np.intp)
            term_freqs = np.frombuffer(row["counts"], COUNT).astype(np.int64)
            scores = row["weight"] * (
                10**9 * term_freqs // (1000 * term_freqs + scaled_norms[positions])
            )
            for query in row["asks"]:
                contributions[query["item_id"]].append((positions, scores))
                remaining_weight[query["item_id"]] = query["ahead"]
        for item_id, partial_scores in contributions.items():
            if item_id not in remaining_weight:
                yield item_id, *partial_scores[0]
                continue
            totals = np.zeros(max(len(doc_lengths), self.k), np.int64)
            for positions, scores in partial_scores:
                totals[positions] += scores
            # A pruned document ends below the k-th best score, even if a later term re-adds it.
            threshold = (
                int(np.partition(totals, -self.k)[-self.k])
                - remaining_weight[item_id] * _SATURATION
            )
            candidates = np.flatnonzero(totals >= max(threshold, 1))
            yield item_id, candidates.astype(PLACE), totals[candidates]


def _decode_document_table(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and lengths, indexed by position in the shard."""
    [row] = postings.filter(postings["asks"].is_null()).to_pylist()
    return np.frombuffer(row["documents"], ID), np.frombuffer(row["counts"], COUNT)
