import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from spendloom.llm import queries
from spendloom.llm.bit_slices import BitSlicedBlock
from spendloom.llm.search import build_index, top_k
from spendloom.llm.vectors import quantize


@pytest.mark.parametrize("reach", [0, 1, 40, 10**8])
@pytest.mark.parametrize("n_rows", [1, 64, 150])
def test_block_top_k_matches_brute_force(reach, n_rows):
    rng = np.random.default_rng(reach + n_rows)
    ids = rng.permutation(n_rows) * 3 - 20
    vectors = rng.integers(-reach, reach + 1, (n_rows, 9))
    actual = BitSlicedBlock.of(ids, vectors).top(
        ids[:30], vectors[:30], 5, skip_own=True
    )
    expected = [
        (query_id, neighbor_id, -neg_score)
        for query_id, query_vector in zip(ids[:30], vectors)
        for neg_score, neighbor_id in sorted(
            p for p in zip(-vectors @ query_vector, ids) if p[1] != query_id
        )[:5]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_raises_when_scores_overflow_64_bits():
    vectors = np.array([[2**40], [-(2**40)]])
    with pytest.raises(OverflowError):
        BitSlicedBlock.of(np.arange(2), vectors).top(
            np.arange(2), vectors, 1, skip_own=False
        )


def test_overflow_check_applies_only_to_returned_scores(spark):
    vectors = [[1e8, 0.0], [1.0, 1.0], [0.5, 1.0], [-1e8, 0.0]]
    schema = "vec_id long, embedding array<double>"
    quantized_df = quantize(spark.createDataFrame(enumerate(vectors), schema))
    index = build_index(quantized_df)
    outlier_df = quantized_df.filter("id = 0")
    scores = sorted(row.score for row in top_k(index, outlier_df, 2).collect())
    assert scores == [64 * 10**8 * 32, 64 * 10**8 * 64]
    with pytest.raises(PySparkException, match="too large"):
        top_k(index, outlier_df, 3)


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    vectors = np.random.default_rng(1).normal(0, 0.2, (300, 12))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    quantized_df = quantize(embeddings_df)
    actual_df = top_k(
        build_index(quantized_df, block_rows=70),
        quantized_df.filter("id < 40"),
        7,
        block_queries=16,
    )
    int_vectors = np.floor(64 * vectors).astype(int)
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in range(40)
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted(
                (-int_vectors[query_id] @ int_vectors[i], i)
                for i in range(300)
                if i != query_id
            )[:7],
            1,
        )
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_handles_edge_case_vectors_and_empty_tables(spark):
    rows = [
        (0, [0.5, -0.01]),
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    valid_df = quantize(
        embeddings_df.selectExpr("*", "'x' AS id", "'x' AS block", "'x' AS score")
    )
    index = build_index(valid_df)
    empty_df = valid_df.limit(0)
    actual = top_k(index, valid_df.filter("id = 0"), 20).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in actual] == [(1, 2048), (2, 0), (3, -64)]
    assert (
        top_k(index, empty_df, 3).count()
        == top_k(build_index(empty_df), valid_df, 3).count()
        == 0
    )


def test_top_inner_products_matches_reference_sql(spark, tiny_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tiny_data}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    actual = queries.top_inner_products(spark, tiny_data).collect()
    assert sorted(map(tuple, actual)) == sorted(expected) != []
