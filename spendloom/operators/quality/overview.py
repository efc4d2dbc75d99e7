"""Data quality indicators as of each morning's check, for the weekly review.

Each source is first reduced to its indicator updates per check. The running-value window then
covers one row per indicator and day, which avoids sorting a source or rescanning it for each day.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, aliased_columns
from spendloom.functions.dates import Period, local_time
from spendloom.operators.common.rows import create_df_from_array, union_by_name

CHECK_TIME = time(8, 30)
AGE_INDICATORS = ("orders_age_minutes", "receipts_age_minutes")
COUNT_INDICATORS = ("parked_events", "unknown_items", "duplicate_tax_ids")

_CHECK_OFFSET = f"INTERVAL '{CHECK_TIME}' HOUR TO SECOND"


def _get_next_check_date(local_ts_col: str) -> Column:
    """Return the date of the first check at or after a timestamp in the business time zone."""
    return F.expr(
        f"date_add(CAST({local_ts_col} - {_CHECK_OFFSET} - INTERVAL 1 MICROSECOND AS DATE), 1)"
    )


def _build_indicator_updates(
    indicator: str, df: DataFrame, date_expr: Expression, **update_exprs: Expression
) -> DataFrame:
    updates = df.select(
        *aliased_columns(indicator=F.lit(indicator), day=date_expr, **update_exprs)
    )
    return updates.filter("day IS NOT NULL")


def _get_duplicate_tax_id_dates(cards: DataFrame) -> DataFrame:
    """For each shared tax ID, return the date (`since`) its second supplier ID first appeared."""
    return (
        cards.dropna(subset=["inn", "supplier_id", "valid_from"])
        .groupBy("inn", "supplier_id")
        .agg(*aliased_columns(since="min(valid_from)"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("inn").orderBy("since"))
        )
        .filter("place = 2")
    )


def compute_daily_indicators(
    line_rows: DataFrame,
    item_cards: DataFrame,
    supplier_cards: DataFrame,
    messages: DataFrame,
    parked_events: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute each indicator's `value` at each daily check, and its week-over-week change.

    `AGE_INDICATORS` measure freshness: whole minutes since the latest order update and the latest
    message, or null if there is none. `COUNT_INDICATORS` count events waiting for their order
    line, ordered items without an item card, and tax IDs shared by multiple supplier IDs.
    `parked_events` lists every event that was ever parked, with its `released_on` date.
    """
    line_updates = line_rows.selectExpr("item_id", "updated_at AS at")
    arrivals = messages.select(*aliased_columns(at=local_time("arrived_at")))
    parked_intervals = parked_events.select(
        "released_on", *aliased_columns(at=local_time("arrived_at"))
    )
    item_first_seen = (
        line_updates.groupBy("item_id").agg(*aliased_columns(at="min(at)")).dropna()
    )
    check_date = _get_next_check_date("at")
    date_spine = create_df_from_array(line_rows.sparkSession, "day", period.days())
    indicator_updates = [
        date_spine.withColumn(
            "indicator", F.explode(F.lit([*AGE_INDICATORS, *COUNT_INDICATORS]))
        ),
        _build_indicator_updates(
            "orders_age_minutes", line_updates, check_date, at="at"
        ),
        _build_indicator_updates("receipts_age_minutes", arrivals, check_date, at="at"),
        _build_indicator_updates(
            "parked_events", parked_intervals, check_date, step="1"
        ),
        _build_indicator_updates(
            "parked_events",
            parked_intervals.dropna(),
            F.greatest(check_date, "released_on"),
            step="-1",
        ),
        _build_indicator_updates(
            "unknown_items",
            item_first_seen.join(item_cards, "item_id", "left_anti"),
            check_date,
            step="1",
        ),
        _build_indicator_updates(
            "duplicate_tax_ids",
            _get_duplicate_tax_id_dates(supplier_cards),
            "since",
            step="1",
        ),
    ]
    indicator_window = Window.partitionBy("indicator").orderBy("checked_on")
    age_expr = f"(CAST(checked_on AS TIMESTAMP_NTZ) + {_CHECK_OFFSET} - newest) DIV INTERVAL 1 MINUTE"
    return (
        union_by_name(indicator_updates)
        .filter(F.col("day") <= period.last)
        .groupBy(
            "indicator",
            *aliased_columns(checked_on=F.greatest("day", F.lit(period.first))),
        )
        .agg(*aliased_columns(at="max(at)", step="sum(step)"))
        .withColumns(
            {
                "newest": F.max("at").over(indicator_window),
                "reached": F.sum("step").over(indicator_window),
            }
        )
        .selectExpr(
            "checked_on",
            "indicator",
            f"if(indicator IN {AGE_INDICATORS}, {age_expr}, ifnull(reached, 0)) AS value",
        )
        .withColumn(
            "week_change", F.col("value") - F.lag("value", 7).over(indicator_window)
        )
    )
