"""Test column expressions against plain Python results. The malformed values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from spendloom import Settings
from spendloom.functions import dates, decimals, parsing, payloads
from spendloom.functions.dates import Period
from tests.builders import make_df


def evaluate_expression(spark, schema, rows, expression) -> list:
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def evaluate_on_strings(spark, texts, expression) -> dict:
    return dict(
        zip(
            texts,
            evaluate_expression(
                spark, "text STRING", [(t,) for t in texts], expression
            ),
        )
    )


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


@pytest.mark.parametrize(
    "form, readable, unreadable",
    [
        (
            parsing.WHOLE_NUMBER,
            {"7": 7, "007": 7},
            ["-1", "1.0", " 1", "1\n", "1234567890", "٣"],
        ),
        (
            parsing.QUANTITY,
            {
                "7.5": Decimal("7.5"),
                "-0.00010": Decimal("-0.0001"),
                "9" * 14: Decimal("9" * 14),
            },
            [
                "12,5",
                ".5",
                "5.",
                "+5",
                "1e3",
                "1.00001",
                "1 200",
                "9" * 15,
                "9" * 50,
                "",
            ],
        ),
        (
            parsing.DATE,
            {"2024-02-29": date(2024, 2, 29), "9999-12-31": date(9999, 12, 31)},
            [
                "2025-02-30",
                "2025-2-3",
                "17.03.2025",
                "2025-03-17 ",
                "0000-01-01",
                "2025",
            ],
        ),
        (
            parsing.LOCAL_TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
            ],
        ),
        (
            parsing.INSTANT,
            {},
            ["2025-03-09T02:30:00", "2025-03-09T02:30:00.5Z", "2025-03-09T2:30Z"],
        ),
    ],
)
def test_parsing_is_strict_and_returns_null_for_invalid_input(
    spark, form, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate_on_strings(spark, list(expected), form.read("text")) == expected


def test_rouble_value_preserves_full_precision(spark):
    rng = random.Random(1)

    def random_decimal(precision: int, scale: int) -> Decimal:
        return Decimal(rng.randrange(-(10**precision), 10**precision)).scaleb(-scale)

    precisions = [(8, 10, 9), (17, 4, 9), (3, 3, 17), (2, 2, 2)]
    rows = [
        (random_decimal(q, 4), random_decimal(p, 4), random_decimal(r, 6))
        for q, p, r in precisions
        for _ in range(50)
    ]
    schema = "qty DECIMAL(18, 4), price DECIMAL(18, 4), fx_rate_to_rub DECIMAL(18, 6)"
    results = evaluate_expression(spark, schema, rows, decimals.rouble_value())
    assert list(map(Fraction, results)) == [
        math.prod(map(Fraction, row)) for row in rows
    ]


def test_amount_is_rounded_only_once(spark):
    amount = decimals.round_decimal(
        decimals.rouble_value("0.0001", "49.996", "1"), 20, 2
    )
    assert spark.range(1).select(amount).first()[0] == 0


@pytest.mark.parametrize("scale", [0, 1, 4, 6])
def test_ratios_round_half_away_from_zero(spark, scale):
    rows = [
        (n, d)
        for n in (-2875, -1, 1, 5, 2875, 4999999999)
        for d in (-8, 2, 3, 100, 10**10)
    ]
    ratio = decimals.rounded_ratio("n", "d", 28, scale)
    results = evaluate_expression(spark, "n BIGINT, d BIGINT", [*rows, (1, 0)], ratio)
    assert results == [
        *(round_half_away_from_zero(Fraction(n, d), scale) for n, d in rows),
        None,
    ]


def test_percent_rounds_ties_without_floating_point_error(spark):
    assert spark.range(1).select(decimals.percent("23", "80")).first()[0] == Decimal(
        "28.8"
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_time_ignores_session_time_zone(spark, set_conf, zone):
    set_conf({"spark.sql.session.timeZone": zone})
    # The first two instants are both 01:30 in New York because of the DST transition.
    instants = [(datetime(2025, 11, 2, hour, 30, tzinfo=UTC),) for hour in (5, 6, 21)]
    assert evaluate_expression(
        spark, "at TIMESTAMP", instants, dates.local_time("at")
    ) == [
        datetime(2025, 11, 2, 8, 30),
        datetime(2025, 11, 2, 9, 30),
        datetime(2025, 11, 3, 0, 30),
    ]


def test_order_load_cutoff_is_inclusive(spark):
    load_times = evaluate_on_strings(
        spark,
        ["2026-03-01 02:00:00", "2026-03-01 02:00:01"],
        dates.next_order_load("CAST(text AS TIMESTAMP_NTZ)"),
    )
    assert list(load_times.values()) == [
        datetime(2026, 3, 1, 2),
        datetime(2026, 3, 2, 2),
    ]


def test_periods_are_derived_from_as_of_date():
    august = Settings(as_of=date(2026, 8, 12))
    assert august.delivery_period == Period(date(2026, 2, 1), date(2026, 7, 31))
    assert august.price_period == Period(date(2026, 4, 1), date(2026, 6, 30))
    assert august.financial_year == Period(date(2025, 1, 1), date(2025, 12, 31))
    year_end = Settings(as_of=date(2026, 12, 31))
    assert year_end.price_period == Period(date(2026, 10, 1), date(2026, 12, 31))
    assert year_end.financial_year == year_end.spend_period


def test_parse_json_array_accepts_only_a_single_well_formed_array(spark):
    invalid_texts = [
        "[1",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "['a']",
        "{}",
        "null",
        "",
        None,
    ]
    expected = {"[]": 0, ' [1, {"a": 1, "a": 2}]\n': 2} | dict.fromkeys(invalid_texts)
    parsed_df = make_df(spark, "text STRING", [(text,) for text in expected]).select(
        "text", payloads.parse_json_array("text").alias("elements")
    )
    assert (
        dict(parsed_df.selectExpr("text", "array_size(elements)").collect()) == expected
    )


def test_content_digest_matches_only_for_equivalent_json(spark):
    equivalent = [
        '{"a": {"x": 1, "y": "é"}, "b": null, "relevance": 1}',
        '{ "relevance":2,"b":null, "a":{"y":"\\u00e9","x":1.0} }',
    ]
    different = [
        '{"a": {"x": 1, "y": "é"}}',
        '{"a": {"x": 1, "y": "é", "relevance": 1}, "b": null}',
    ]
    digest = payloads.content_digest("parse_json(text)", ["relevance"])
    digests = evaluate_on_strings(spark, equivalent + different, digest)
    assert digests[equivalent[0]] == digests[equivalent[1]]
    assert len(set(digests.values())) == 3
