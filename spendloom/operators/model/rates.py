"""Exchange rates to the rouble."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import OPEN_END_DATE, Period

BASE_CURRENCY = "RUB"


def build_quote_intervals(quotes: DataFrame) -> DataFrame:
    """Return each valid quote with its effective date range, `valid_from` to `valid_to`.

    A currency has at most one quote a day, so window partitions are bounded by the number of days.
    """
    next_quote_date = "lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date)"
    return quotes.filter(
        f"rate_date IS NOT NULL AND currency != '{BASE_CURRENCY}' AND rate_to_rub > 0"
    ).selectExpr(
        "currency",
        "rate_to_rub",
        "rate_date AS valid_from",
        f"coalesce(date_sub({next_quote_date}, 1), DATE '{OPEN_END_DATE}') AS valid_to",
    )


def build_daily_rates(quotes: DataFrame, period: Period) -> DataFrame:
    """Build a rate per currency and day, forward-filling quotes over weekends and holidays.

    This table makes currency conversion an equi-join on the date.
    """
    start_date = f"DATE '{period.first}'"
    end_date = f"DATE '{period.last}'"
    dates_expr = f"explode(sequence(greatest(valid_from, {start_date}), least(valid_to, {end_date})))"
    foreign_rates = (
        build_quote_intervals(quotes)
        .filter(f"valid_from <= {end_date} AND valid_to >= {start_date}")
        .selectExpr(
            "currency", f"{dates_expr} AS rate_date", "rate_to_rub", "valid_from"
        )
        .withColumnRenamed("valid_from", "source_rate_date")
    )
    day_count = (period.last - period.first).days + 1
    base_rates = quotes.sparkSession.range(0, day_count, numPartitions=1).selectExpr(
        f"'{BASE_CURRENCY}' AS currency",
        f"date_add({start_date}, CAST(id AS INT)) AS rate_date",
        "CAST(1 AS DECIMAL(18, 6)) AS rate_to_rub",
        "rate_date AS source_rate_date",
    )
    return foreign_rates.unionByName(base_rates)


def with_fx_rate(
    df: DataFrame, rates: DataFrame, date_col: str, output_col: str, how: str = "left"
) -> DataFrame:
    """Join the daily rate on `currency` and `date_col`, adding it as `output_col`."""
    rate_lookup = rates.selectExpr(
        "currency", f"rate_date AS {date_col}", f"rate_to_rub AS {output_col}"
    )
    return df.join(rate_lookup, ["currency", date_col], how)
