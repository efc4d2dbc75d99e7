"""Test the skew-tolerant operators against brute force, with and without group splitting."""

from __future__ import annotations

import random
import statistics
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spendloom.operators.common import joins, ordered
from spendloom.operators.common.compare import Tolerance, diff_by_key
from spendloom.operators.common.components import connected_components
from spendloom.operators.common.rows import keep_first, keep_last
from spendloom.session import MAX_LISTED_KEYS
from tests.builders import make_df, values

_rng = random.Random(3)
GROUPS = {
    name: [_rng.randrange(-3, 25) for _ in range(size)]
    for name, size in {
        "hot": 120,
        "odd": 31,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
        "e": 7,
    }.items()
} | {"tied": [5] * 20}
ROWS = [
    (name, n, value) for name, group in GROUPS.items() for n, value in enumerate(group)
]


@pytest.fixture(params=["1000", "4"], ids=["whole", "sliced"])
def rows(request, spark, set_conf):
    set_conf({ordered.MAX_GROUP_ROWS_SETTING: request.param})
    return make_df(spark, "name STRING, n INT, value INT", ROWS)


def test_running_totals(rows):
    result = ordered.with_running_totals(rows, ["name"], [F.desc("n")], so_far="value")
    assert values(result, "name", "-n", "so_far", "so_far_total") == sorted(
        (name, index + 1 - len(group), running_total, sum(group))
        for name, group in GROUPS.items()
        for index, running_total in enumerate(accumulate(reversed(group)))
    )


def test_ties_share_rank_and_nulls_rank_last(rows):
    nullable_df = rows.withColumn("value", F.expr("if(value < 0, NULL, value)"))
    result = ordered.with_descending_rank(
        nullable_df, ["name"], "value", "rank", "size"
    )
    assert values(result, "name", "n", "rank", "size") == sorted(
        (
            name,
            n,
            1 + sum(other > max(value, -1) for other in GROUPS[name]),
            len(GROUPS[name]),
        )
        for name, n, value in ROWS
    )


def test_adjacent_values(rows):
    result = ordered.with_adjacent_values(rows, ["name"], "n")
    assert values(result, "name", "n", "position", "previous", "next") == sorted(
        (
            name,
            n,
            n + 1,
            n - 1 if n else None,
            n + 1 if n + 1 < len(GROUPS[name]) else None,
        )
        for name, n, _ in ROWS
    )


def test_float_totals_match_sequential_summation(rows):
    terms_df = rows.withColumn("term", F.expr("value * 0.1D + 1000.01D"))
    result = ordered.float_total_in_order(terms_df, ["name"], ["n"], "term")
    assert values(result, "name", "float_total") == sorted(
        (name, list(accumulate(value * 0.1 + 1000.01 for value in group))[-1])
        for name, group in GROUPS.items()
    )


def test_exact_median(rows):
    result = ordered.compute_exact_median(rows, ["name"], "value")
    assert values(result, "name", "row_count", "median") == sorted(
        (name, len(group), statistics.median(group)) for name, group in GROUPS.items()
    )


def test_leave_one_out_median(rows):
    def brute_force_median(name: str, n: int) -> float | None:
        others = GROUPS[name][:n] + GROUPS[name][n + 1 :]
        return statistics.median(others) if others else None

    result = ordered.with_leave_one_out_median(rows, ["name"], "value")
    assert values(result, "name", "n", "others", "median_of_others") == sorted(
        (name, n, len(GROUPS[name]) - 1, brute_force_median(name, n))
        for name, n, _ in ROWS
    )


def test_keep_first_and_last_return_whole_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark, "k INT, at INT, note STRING", [(1, None, "x"), (1, 2, None), (1, 1, "z")]
    )
    assert values(keep_last(df, ["k"], ["at"], n="count(*)"), "at", "note", "n") == [
        (2, None, 3)
    ]
    assert values(keep_first(df, ["k"], ["at"]), "at", "note") == [(None, "x")]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((390, leaf) for leaf in range(300, 350)),
    ]
    edges += [(501, 502), (502, 500), (500, 501), (500, 501), (600, 600)]
    roots = dict(connected_components(make_df(spark, "a INT, b INT", edges)).collect())
    assert roots == (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(301, 350), 390], 300)
        | {501: 500, 502: 500}
    )


def test_overlapping_versions_do_not_fan_out_join(spark):
    def january(day: int) -> date:
        return date(2026, 1, day)

    versions_df = make_df(
        spark,
        "k INT, valid_from DATE, valid_to DATE",
        [(1, january(2), january(20)), (1, january(5), january(9))],
    )
    fact_rows = [(1, january(n)) for n in (1, 5, 9, 9, 10)] + [
        (None, january(5)),
        (1, None),
    ]
    result = joins.join_effective_version(
        make_df(spark, "k INT, day DATE", fact_rows),
        versions_df,
        ["k"],
        "day",
        since="max(valid_from)",
    )
    assert values(result, "k", "day(day)", "day(since)") == [
        (1, 1, None),
        (1, 5, 5),
        (1, 9, 5),
        (1, 9, 5),
        (1, 10, 2),
        (1, None, None),
        (None, 5, None),
    ]


@pytest.mark.parametrize(
    "filler", [0, 2 * MAX_LISTED_KEYS], ids=["listed", "listed and ranged"]
)
@pytest.mark.parametrize(
    "key", [["text"], ["day", "text"], ["amount", "number"]], ids=str
)
def test_key_pushdown_handles_mixed_types_and_special_characters(spark, key, filler):
    texts = ["", "it's", '"', "\\", "${x}", "ё\n", None, *map(str, range(filler))]
    rows = [
        (text, date(2026, 1, 1 + n % 9), Decimal(n), -n) for n, text in enumerate(texts)
    ]
    schema = "text STRING, day DATE, amount DECIMAL(9, 2), number BIGINT"
    key_set = joins.KeySet(make_df(spark, schema, rows[::2]), key)
    expected = [row[3] for row in rows[::2] if row[0] is not None or "text" not in key]
    assert values(key_set.keep(make_df(spark, schema, rows)), "number") == sorted(
        expected
    )


@pytest.mark.parametrize("limit, broadcast", [(100_000, True), (1000, False)])
def test_key_set_is_broadcast_only_within_size_limit(
    spark, set_conf, monkeypatch, limit, broadcast
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    key_set = joins.KeySet(spark.range(200).union(spark.range(200)), ["id"])
    matched_df = key_set.keep(spark.range(202))
    unmatched_df = key_set.drop(spark.range(202))
    assert (values(matched_df, "id"), values(unmatched_df, "id")) == (
        list(range(200)),
        [200, 201],
    )
    assert (
        "BroadcastHashJoin" in matched_df._jdf.queryExecution().toString()
    ) == broadcast


@pytest.mark.parametrize(
    "bound, threshold, broadcast",
    [(10, "1", True), (10, "-1", False), (2**62, "1", False)],
)
def test_broadcast_requires_small_size_bound_and_auto_broadcast_enabled(
    spark, set_conf, bound, threshold, broadcast
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": threshold})
    right_df = joins.broadcast_if_small(
        spark.range(2), no_larger_than=spark.range(bound)
    )
    plan = spark.range(4).join(right_df, "id")._jdf.queryExecution().toString()
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_diff_by_key_handles_tolerances_and_nulls(spark):
    def make_amounts_df(*amounts):
        rows = [(key, amount and Decimal(amount)) for key, amount in amounts]
        return make_df(spark, "k INT, amount DECIMAL(9, 2)", rows)

    old_df = make_amounts_df((1, "200"), (2, "200"), (3, None), (4, None), (5, "1"))
    new_df = make_amounts_df((1, "201"), (2, "201.01"), (3, None), (4, "1"), (6, None))
    result = diff_by_key(
        old_df, new_df, ["k"], tolerances={"amount": Tolerance(relative=0.005)}
    )
    assert values(result, "k", "difference") == [
        (2, "changed"),
        (4, "changed"),
        (5, "only_old"),
        (6, "only_new"),
    ]
