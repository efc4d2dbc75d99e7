"""Tests for the source turnover total that every load is reconciled against."""

from __future__ import annotations

from decimal import Decimal, localcontext

import pytest

from spendloom.functions.decimals import rouble_value
from tests.builders import make_df, line

_LATER_TIMESTAMP = "2026-08-01 10:00:00"


def test_rouble_value_is_exact_around_eleven_digit_boundary(spark):
    raw_rows = [
        ("1", "99999999999.9999", "99999999999.999999"),
        ("1", "100000000000", "1.000001"),
        ("0.0001", "-0.0001", "100000000000"),
        ("1234567.8901", "-9876543.2109", "91.234567"),
    ]
    rows = [tuple(map(Decimal, row)) for row in raw_rows]
    schema = "qty DECIMAL(18, 4), price DECIMAL(18, 4), fx_rate_to_rub DECIMAL(18, 6)"
    result_df = make_df(spark, schema, rows).select(rouble_value())
    assert result_df.dtypes[0][1] == "decimal(38,14)"
    with localcontext(prec=60):
        expected = sorted(qty * price * rate for qty, price, rate in rows)
    assert sorted(value for (value,) in result_df.collect()) == expected
