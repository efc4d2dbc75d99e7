"""Exact top-k inner-product search over a bit-sliced index of quantised vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.bit_slices import SCORE_OVERFLOW_MESSAGE, BitSlicedBlock
from spendloom.llm.runtime import prepare_session
from spendloom.llm.scans import ScannedTable, dealt
from spendloom.llm.vectors import LOWEST, RunningTopK, to_padded_matrix
from spendloom.sources.scratch import materialize, temporary_folder

INDEX_SCHEMA = "block int, ids array<bigint>, lows array<bigint>, slices binary"


def build_index(quantized_df: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build a bit-sliced index from `vectors.quantize` output, one `INDEX_SCHEMA` row per block.

    The index is a regular DataFrame, so it can be persisted and reused across searches.
    """
    prepare_session(quantized_df.sparkSession)
    blocked_df, _ = dealt(quantized_df.select("id", "components"), block_rows)
    return blocked_df.groupBy("block").applyInArrow(_build_index_block, INDEX_SCHEMA)


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_queries: int = 512,
) -> DataFrame:
    """Return the top `k` inner products per quantised query as (query_id, rank, vec_id, score).

    Ties are broken by ascending id, and a query with fewer than `k` candidates returns them all.
    `skip_own` excludes the vector with the query's own id. Shorter vectors are zero-padded, so an
    empty vector scores 0. The result is empty if the index or the queries are. An error is raised
    if a returned score would overflow 64 bits; scores outside the top `k` may be of any size.

    The index is not shuffled: each task streams index blocks against one block of queries and keeps
    a running top `k`. Neither side is broadcast, and a task holds one block's bitmaps at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    checked_score = F.when(
        F.col("score") == LOWEST, F.raise_error(SCORE_OVERFLOW_MESSAGE)
    ).otherwise(F.col("score"))
    search_fn = partial(_search_block, k, skip_own)
    schema = "query_id bigint, vec_id bigint, score bigint"
    with temporary_folder(index.sparkSession, "bit-slices") as temp_dir:
        return materialize(
            ScannedTable(index, temp_dir, batch_rows=1)
            .scan(queries.select("id", "components"), block_queries, search_fn, schema)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
            .withColumn("score", checked_score)
        )


def _build_index_block(rows: pa.Table) -> pa.Table:
    block = BitSlicedBlock.of(
        rows["id"].to_numpy(), to_padded_matrix(rows["components"])
    )
    return pa.table(
        {
            "block": rows["block"].slice(0, 1),
            "ids": [block.ids],
            "lows": [block.lows],
            "slices": [block.slices.tobytes()],
        }
    )


def _search_block(
    k: int, skip_own: bool, queries: pa.Table, index: Iterator[pa.RecordBatch]
) -> pa.Table:
    queries = queries.sort_by("id")
    query_ids = queries["id"].to_numpy()
    query_vectors = to_padded_matrix(queries["components"])
    top_matches = RunningTopK(len(queries), k)
    for batch in index:
        for row in batch.to_struct_array():
            ids = row["ids"].values.to_numpy()
            lower_bounds = row["lows"].values.to_numpy()
            slices = np.frombuffer(row["slices"].as_py(), "<u8")
            block = BitSlicedBlock(
                ids,
                lower_bounds,
                slices.reshape(-1, len(lower_bounds), math.ceil(len(ids) / 64)),
            )
            matched_query_ids, matched_vec_ids, scores = block.top(
                query_ids, query_vectors, k, skip_own
            )
            top_matches.offer(
                np.searchsorted(query_ids, matched_query_ids), matched_vec_ids, scores
            )
    return pa.table(
        {
            "query_id": query_ids[top_matches.groups],
            "vec_id": top_matches.ids,
            "score": top_matches.scores,
        }
    )
