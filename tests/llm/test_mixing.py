from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.llm import cube, mixing, queries
from spendloom.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from tests.llm.corpus import make_edge_case_rows, documents


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped: dict = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in allocations
            if allocations[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def collect_totals_by_source(plan) -> dict:
    sums = [F.sum(name).alias(name) for name in ("size", "taken", "copies")]
    totals = plan.groupBy("source", "target").agg(
        F.count("*").alias("documents"), *sums
    )
    return {row.source: row for row in totals.collect()}


@pytest.mark.parametrize("spread", [0, 1, 2.5])
def test_flight_phase_preserves_document_and_token_totals(spread):
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(5, spread, 3000).round()
    probs = rng.random(3000)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert ((flight_probs > 0) & (flight_probs < 1)).sum() <= cube.LANDING_SIZE
    assert flight_probs.min() == 0 and flight_probs.max() == 1
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes), rel=1e-7
    )
    assert set(cube.run_landing_phase(flight_probs, sizes, rng)) == {0, 1}


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(2)
    sizes = rng.lognormal(4, 1.2, 30).round()
    probs = np.linspace(0.1, 0.9, 30)
    mean = np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(600)], axis=0
    )
    assert mean == pytest.approx(probs, abs=0.08)


def test_balanced_sampling_has_lower_token_error_than_bernoulli_sampling():
    rng = np.random.default_rng(3)
    sizes = rng.lognormal(5, 1, 400).round()
    probs = np.full(400, 0.4)
    balanced_samples = [
        cube.run_landing_phase(cube.run_flight_phase(probs, sizes, rng), sizes, rng)
        for _ in range(60)
    ]
    bernoulli_samples = rng.random((60, 400)) < probs
    assert np.mean(balanced_samples) == pytest.approx(
        bernoulli_samples.mean(), abs=0.01
    )
    token_errors = [
        np.abs((samples - probs) @ sizes).mean()
        for samples in (np.array(balanced_samples), bernoulli_samples)
    ]
    assert 50 * token_errors[0] < token_errors[1]


def test_small_source_uses_optimal_rounding(spark):
    sizes = [3, 17, 40, 41, 150, 220, 701]
    rows = [(n, "web", size) for n, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    [totals] = collect_totals_by_source(
        plan_mix(docs, MixConfig((1,), 1.3, max_epochs=2), F.col("n"))
    ).values()
    candidate_totals = (
        np.dot(copies, sizes) for copies in product([1, 2], repeat=len(sizes))
    )
    assert totals.taken == min(
        candidate_totals, key=lambda total: abs(total - 1.3 * sum(sizes))
    )


def test_skewed_source_is_balanced_across_shards_regardless_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        """CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'small'
                WHEN id % 3 = 0 THEN 'unused' END AS source""",
        "1 + pmod(hash(id), 40) * pmod(hash(id, 1), 40) AS n",
    )
    weights = {"hot": 2, "small": 5, None: 3}
    config = MixConfig(weights, budget=0.9, max_epochs=2.5, shard_size=64)
    plan = plan_mix(docs, config, F.col("n"))
    totals = collect_totals_by_source(plan)
    sizes = {source: row.size for source, row in totals.items()}
    targets = reference_mixing_targets(sizes, weights | {"unused": 0}, 0.9, 2.5)
    for source, row in totals.items():
        assert row.target == pytest.approx(targets[source])
        assert row.taken == pytest.approx(row.target, rel=0.005)
        assert (
            abs(row.copies - row.documents * row.target / row.size) < cube.LANDING_SIZE
        )
    assert sorted(plan.collect()) == sorted(
        plan_mix(docs.repartition(5), config, F.col("n")).collect()
    )


def test_plan_and_mix_handle_edge_case_rows(spark):
    sources = ["empty"] * 3 + ["Z", "a", "é", None] * 3
    rows = [
        (*row, None, source)
        for row, source in zip(make_edge_case_rows(), sources, strict=True)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, queries.MIX_CONFIG, word_count()).collect()
    assert sorted(row.size for row in plan) == sorted(
        len((r[1] or "").encode().split()) for r in rows
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in plan
    )
    assert {(row.target, row.copies) for row in plan if row.source == "empty"} == {
        (0, 0)
    }
    upsampled_df = mix_sources(docs, MixConfig([1], budget=9, max_epochs=2))
    assert upsampled_df.columns == docs.columns
    assert Counter(row[:4] for row in upsampled_df.collect()) == Counter(2 * rows[3:])
    assert mix_sources(docs.limit(0), queries.MIX_CONFIG).count() == 0


def test_query_meets_per_source_targets(spark, small_data):
    totals = collect_totals_by_source(queries.source_mix(spark, small_data))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = reference_mixing_targets(
        {source: row.size for source, row in totals.items()}, weights, 1.5, 2
    )
    for source, row in totals.items():
        assert row.target == pytest.approx(targets[source])
        assert row.taken == pytest.approx(row.target, rel=0.01)


def test_duplicate_rows_are_balanced_without_oversized_shards(spark, monkeypatch):
    original_balance = mixing._balance

    def balance_with_size_check(shard):
        assert len(shard) < 200
        return original_balance(shard)

    monkeypatch.setattr(mixing, "_balance", balance_with_size_check)
    docs = spark.range(3000).selectExpr(
        "if(id < 2001, NULL, id) AS doc_id",
        "'web' AS source",
        "if(id < 2001, 7, id % 9) AS n",
    )
    config = MixConfig([1], budget=0.4, shard_size=100)
    plan = plan_mix(docs, config, F.col("n")).collect()
    assert Counter(row[:3] for row in plan) == Counter(map(tuple, docs.collect()))
    assert sum(row.taken for row in plan) == pytest.approx(plan[0].target, abs=8)
    assert Counter(plan) == Counter(
        plan_mix(docs.repartition(5), config, F.col("n")).collect()
    )


def test_preserves_rows_that_differ_only_in_extra_column(spark):
    rows = [(1, "same words", "web", {"url": url}) for url in ("first", "second")]
    schema = "doc_id long, text string, source string, extra map<string, string>"
    mixed_df = mix_sources(
        spark.createDataFrame(rows, schema), MixConfig((1,), budget=1, max_epochs=1)
    )
    assert sorted(row.extra["url"] for row in mixed_df.collect()) == ["first", "second"]
