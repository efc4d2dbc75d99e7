"""Goods receipts and their totals per order line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, all_not_null, aliased_columns
from spendloom.functions.dates import local_date, local_time, utc_date
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.ordered import with_running_totals
from spendloom.operators.common.rows import computed_once
from spendloom.operators.model.lines import LINE_KEY
from spendloom.sources.schemas import EXTRACT_COLUMNS

QUALITY_STATUSES = ("accepted", "partially_rejected", "rejected")
RECEIPT_DOMAIN_CHECK = f"qty_received > 0 AND quality_status IN {QUALITY_STATUSES}"
IS_ACCEPTED = "quality_status = 'accepted'"
IS_NOT_REJECTED = "quality_status != 'rejected'"
RECEIPT_COLUMNS = """
    receipt_id order_id line_no received_at_utc received_date_msk qty_received quality_status
    warehouse_code
""".split()
# `receipt_id` alone is unique, but stored receipts are also looked up by line key.
RECEIPT_KEY = [*LINE_KEY, "receipt_id"]

# Receiving more than this multiple of the ordered quantity suggests a unit-of-measure mismatch.
OVER_RECEIPT_FACTOR = 1.5


def _is_valid() -> Column:
    return all_not_null(EXTRACT_COLUMNS["receipts"]) & F.expr(RECEIPT_DOMAIN_CHECK)


def with_local_date(receipts: DataFrame) -> DataFrame:
    """Add `received_date_msk`, the local date that is compared with the planned delivery date."""
    return receipts.withColumn("received_date_msk", local_date("received_at_utc"))


def screened_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate typed receipts and add `is_valid`: no nulls, positive quantity, known status."""
    return computed_once(receipts).distinct().withColumn("is_valid", _is_valid())


def filter_valid_receipts(validated: DataFrame) -> DataFrame:
    """Keep the valid rows from `screened_receipts` and add their local date."""
    return with_local_date(validated.filter("is_valid")).selectExpr(*RECEIPT_COLUMNS)


def build_receipt_fact(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep valid receipts that match a line, flagging cancelled lines and receipts before order."""
    line_lookup = lines.select(*LINE_KEY, "status", "order_dttm_msk")
    return _with_dq_flags(lookup(receipts, line_lookup, LINE_KEY, "inner"))


def _with_dq_flags(joined: DataFrame) -> DataFrame:
    return joined.select(
        *RECEIPT_COLUMNS,
        *aliased_columns(
            dq_line_cancelled="status = 'cancelled'",
            dq_before_order=local_time("received_at_utc") < F.col("order_dttm_msk"),
        ),
    )


def rejected_receipts(validated: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rows from `screened_receipts` that are excluded from the fact, with a `reason`."""
    line_lookup = lines.select(*LINE_KEY, *aliased_columns(has_line="true"))
    return _select_rejects(lookup(validated, line_lookup, LINE_KEY))


def _select_rejects(joined: DataFrame) -> DataFrame:
    return joined.filter("NOT is_valid OR has_line IS NULL").selectExpr(
        *LINE_KEY, "receipt_id", "if(is_valid, 'no_line', 'invalid_receipt') AS reason"
    )


def join_receipts_to_lines(
    receipts: DataFrame, lines: DataFrame, handle_skew: bool
) -> DataFrame:
    """Deduplicate and validate typed receipts, then join the line columns `split_receipts` needs.

    Rows are partitioned by line key, so deduplication and the join share one shuffle. Set
    `handle_skew` to skip this repartitioning if a line has too many receipts for one task.
    """
    line_lookup = lines.select(
        *LINE_KEY, "status", "order_dttm_msk", *aliased_columns(has_line="true")
    )
    if handle_skew:
        return lookup(screened_receipts(receipts), line_lookup, LINE_KEY)
    partitioned = computed_once(receipts).repartition(*LINE_KEY)
    return (
        partitioned.distinct()
        .withColumn("is_valid", _is_valid())
        .join(line_lookup, LINE_KEY, "left")
    )


def split_receipts(joined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `join_receipts_to_lines` output into fact rows, rejects and valid unmatched receipts."""
    fact = _with_dq_flags(with_local_date(joined.filter("is_valid AND has_line")))
    unmatched = filter_valid_receipts(joined.filter("has_line IS NULL"))
    other_cols = [name for name in RECEIPT_COLUMNS if name not in LINE_KEY]
    return fact, _select_rejects(joined), unmatched.select(*LINE_KEY, *other_cols)


def aggregate_daily_receipts(receipts: DataFrame) -> DataFrame:
    """Aggregate receipt count and quantity by line, quality status, Moscow date and UTC date.

    Rows per line are then bounded by the number of days rather than receipts. This matters because
    Spark cannot split a skewed key on the nullable side of an outer join.
    """
    return receipts.groupBy(
        *LINE_KEY,
        "quality_status",
        "received_date_msk",
        *aliased_columns(received_date_utc=utc_date("received_at_utc")),
    ).agg(*aliased_columns(receipts="count(*)", qty_received="sum(qty_received)"))


def with_receipt_totals(
    lines: DataFrame, receipts: DataFrame, **aggregates: Expression
) -> DataFrame:
    """Add aggregates over each line's `aggregate_daily_receipts` rows, keeping one row per line.

    Aggregates may reference line columns. Every column of `lines` becomes a grouping key, so pass
    only those needed downstream.
    """
    return (
        lines.join(aggregate_daily_receipts(receipts), LINE_KEY, "left")
        .groupBy(*lines.columns)
        .agg(*aliased_columns(**aggregates))
    )


def with_running_qty(receipts: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `running_qty` per line, and `is_over_limit` where it exceeds the over-receipt limit."""
    return with_running_totals(
        receipts, LINE_KEY, order, running_qty="qty_received"
    ).selectExpr(
        *receipts.columns,
        "running_qty",
        f"running_qty > {OVER_RECEIPT_FACTOR} * qty_ordered AS is_over_limit",
    )


def find_over_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the receipt that takes a line over the over-receipt limit, and all later receipts.

    Receipts are sorted only for lines whose total exceeds the limit.
    """
    over_limit_lines = (
        receipts.groupBy(*LINE_KEY)
        .agg(*aliased_columns(received="sum(qty_received)"))
        .join(lines.selectExpr(*LINE_KEY, "qty AS qty_ordered"), LINE_KEY)
        .filter(f"received > {OVER_RECEIPT_FACTOR} * qty_ordered")
        .drop("received")
    )
    receipt_cols = ["receipt_id", *LINE_KEY, "received_at_utc", "qty_received"]
    return (
        lookup(receipts.select(*receipt_cols), over_limit_lines, LINE_KEY, "inner")
        .transform(with_running_qty, ["received_at_utc", "receipt_id"])
        .filter("is_over_limit")
        .select(*receipt_cols, "running_qty", "qty_ordered")
    )


def reconcile_receipts(history: DataFrame, live: DataFrame) -> DataFrame:
    """Merge the historical export and live state by receipt, with the match status in `seam`.

    The live state takes precedence, even when it is a cancellation with quantity 0.
    """
    value_cols = [name for name in RECEIPT_COLUMNS if name != "receipt_id"]
    receipt_struct = f"struct({', '.join(value_cols)})"
    values_match = " AND ".join(
        f"old.{name} = new.{name}"
        for name in (*LINE_KEY, "qty_received", "quality_status")
    )
    match_status_expr = f"""CASE WHEN new IS NULL THEN 'history_only'
                    WHEN old IS NULL THEN 'live_only'
                    WHEN is_cancelled THEN 'cancelled'
                    WHEN old.received_date_msk != new.received_date_msk THEN 'date_differs'
                    WHEN {values_match} THEN 'same'
                    ELSE 'value_differs' END"""
    current = with_local_date(live).selectExpr(
        "receipt_id", "is_cancelled", f"{receipt_struct} AS new"
    )
    return (
        history.selectExpr("receipt_id", f"{receipt_struct} AS old")
        .join(current, "receipt_id", "full")
        .selectExpr(
            "receipt_id",
            *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in value_cols),
            f"{match_status_expr} AS seam",
        )
    )


def get_effective_receipts(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return non-cancelled live receipts, plus exported receipts absent from the live state.

    Equivalent to the rows of `reconcile_receipts` with a non-zero quantity, but the export is
    filtered rather than shuffled.
    """
    current = with_local_date(live.filter("NOT is_cancelled")).select(*RECEIPT_COLUMNS)
    return history.join(live, "receipt_id", "left_anti").unionByName(current)
