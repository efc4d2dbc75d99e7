import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.llm import queries
from spendloom.llm.hard_negatives import Mining, mine_hard_negatives, pack, sweep
from spendloom.llm.vectors import HIGHEST, LOWEST, inner_products, quantize
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

SCHEMA = "vec_id long, embedding array<double>, label string"
LONGS = st.integers(LOWEST, HIGHEST)


def brute_force_hard_negatives(rows, anchor_ids, config):
    """Compute the expected triplets from (id, integer vector, label) rows by exhaustive search."""
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] in anchor_ids
    ):
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        )
        positives = [
            (-s, vec_id) for s, vec_id, label in ranked if label == anchor_label
        ][: config.positives]
        for positive_score, positive_id in positives:
            negatives = [
                (vec_id, -s)
                for s, vec_id, label in ranked
                if label != anchor_label
                and config.floor_pct * positive_score
                <= -100 * s
                <= 100 * positive_score
            ]
            for rank, (vec_id, score) in enumerate(negatives[: config.negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triplets)


def collect_hard_negatives(df, anchor_filter, config=Mining()):
    quantized_df = quantize(df, 1, label="label")
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                quantized_df, quantized_df.filter(anchor_filter), config
            ).collect(),
        )
    )


@given(st.lists(st.tuples(LONGS, LONGS, st.booleans(), LONGS)))
def test_packed_keys_sort_by_anchor_score_desc_role_and_id(pairs):
    sorted_by_packed_key = sorted(pairs, key=lambda pair: pack(*pair))
    assert sorted_by_packed_key == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:])
    )


def test_sweep_yields_triplets_lazily():
    def generate_keys():
        yield from [
            pack(1, 100, False, 9),
            pack(1, 100, False, 9),
            pack(1, 100, True, 2),
        ]
        pytest.fail("read beyond the first negative")

    assert next(sweep(Mining(), generate_keys())) == (1, 9, 1, 2, 100, 100)


def test_inner_products_are_exact_up_to_64_bits():
    left = np.array([[2**30 + 1, 1], [2**62, 0]])
    right = np.array([[2**30 + 1, 2, 5], [-4, 0, 5]])
    expected = [[(2**30 + 1) ** 2 + 2, -(2**32) - 4], [HIGHEST, LOWEST]]
    assert inner_products(left, right).tolist() == expected


@pytest.mark.parametrize("reach, floor_pct", [(2, 80), (60, 35)])
def test_matches_brute_force_across_partitions_with_ties_and_skew(
    spark, set_conf, reach, floor_pct
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(reach)
    vectors = rng.integers(-reach, reach + 1, (600, 6))
    vectors[::3] = vectors[0]
    labels = rng.choice(list("aaaaabbcd"), 600).tolist()
    rows = list(zip(range(-300, 300), vectors.tolist(), labels))
    df = spark.createDataFrame(rows, SCHEMA.replace("double", "long"))
    config = Mining(4, 3, floor_pct, block_anchors=40, block_rows=16)
    expected = brute_force_hard_negatives(rows, range(-300, 300, 10), config)
    assert collect_hard_negatives(df, "id % 10 = 0", config) == expected != []


def test_handles_score_boundaries_invalid_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (9, [100.0], "a"),
        (10, [], "a"),
        (11, [-5.0, 1.0], "a"),
        *(
            (vec_id, [float(x), 3.0, 7.0], "b")
            for vec_id, x in enumerate([101, 100, 80, 79, 0, -5], 1)
        ),
        (20, [1.0], "alone"),
    ]
    bad_rows = [valid_rows[1], (30, None, "b"), (31, [90.0], None), (None, [90.0], "b")]
    bad_rows += [
        (32 + n, [90.0, x], "b") for n, x in enumerate([None, math.nan, math.inf])
    ]
    conflicting_cols = (
        f"'other' AS {name}"
        for name in [*CONFLICTING_COLUMN_NAMES, "anchor", "task"]
        if name != "label"
    )
    df = spark.createDataFrame(valid_rows + bad_rows, SCHEMA).selectExpr(
        "*", *conflicting_cols
    )
    assert collect_hard_negatives(df, "id IN (0, 20)") == [
        (0, 9, 1, 2, 100, 100),
        (0, 9, 2, 3, 100, 80),
        (0, 10, 1, 5, 0, 0),
    ]
    assert (
        collect_hard_negatives(df, "false")
        == collect_hard_negatives(df.limit(0), "true")
        == []
    )


def test_matches_brute_force_on_sample_data(spark, small_data):
    embeddings = queries.read_table(spark, small_data, "embeddings")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in embeddings.collect()
    ]
    actual = sorted(map(tuple, queries.build_training_triplets(embeddings).collect()))
    assert (
        actual == brute_force_hard_negatives(rows, range(0, 10**6, 100), Mining()) != []
    )
