"""Reconciliation checks that detect lost or spurious data in the model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import month_of
from spendloom.functions.decimals import money_total, order_value, safe_ratio
from spendloom.operators.common.compare import Tolerance
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.ordered import float_total_in_order
from spendloom.operators.common.rows import cross_join_summaries
from spendloom.operators.model.line_fact import LINE_DQ_FLAGS, with_order_date
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.receipts import IS_ACCEPTED

TURNOVER_TOLERANCE = Tolerance(relative=0.005)
RECEIPT_DQ_FLAGS = ["dq_line_cancelled", "dq_before_order"]


def compute_checksums(
    latest_lines: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile active line counts and amounts between source and model, by month and currency."""

    def aggregate_monthly(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.filter(IS_ACTIVE)
            .groupBy(month_of("order_date"), "currency")
            .agg(F.count("*"), money_total(order_value()))
            .toDF("month", "currency", f"{prefix}_lines", f"{prefix}_amount")
        )

    orders = with_order_date(headers).filter(
        "order_date IS NOT NULL AND currency IS NOT NULL"
    )
    metric_cols = ["source_lines", "model_lines", "source_amount", "model_amount"]
    return (
        aggregate_monthly(latest_lines.join(orders, "order_id"), "source")
        .join(aggregate_monthly(lines, "model"), ["month", "currency"], "full")
        .selectExpr(
            "month",
            "currency",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_cols),
        )
        .withColumn(
            "within_tolerance",
            F.expr(TURNOVER_TOLERANCE.holds("source_amount", "model_amount")),
        )
    )


def find_float_drift(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find exactly fulfilled lines that show a shortfall when receipts are summed as floats.

    Floating-point addition is order-dependent, so receipts must be sorted. The sort is limited
    to lines with multiple receipts whose exact total equals the ordered quantity.
    """
    accepted = receipts.filter(IS_ACCEPTED)
    multi_receipt_lines = (
        accepted.groupBy(*LINE_KEY)
        .agg(*aliased_columns(exact="sum(qty_received)", receipts="count(*)"))
        .filter("receipts > 1")
        .join(lines.filter(IS_ACTIVE).select(*LINE_KEY, "qty"), LINE_KEY)
        .filter("exact = qty")
    )
    group_cols = [*LINE_KEY, "qty", "receipts"]
    order_cols = ["received_at_utc", "receipt_id"]
    return (
        lookup(accepted, multi_receipt_lines, LINE_KEY, "inner")
        .select(*group_cols, *order_cols, "qty_received")
        .transform(float_total_in_order, group_cols, order_cols, "qty_received")
        .select(*group_cols, *aliased_columns(shortfall="double(qty) - float_total"))
        .filter("shortfall > 0")
    )


def audit_join_fanout(
    lines: DataFrame, receipts: DataFrame, mart: DataFrame, as_of: date
) -> DataFrame:
    """Compare order totals before the receipts join, after it, and under a naive fan-out join.

    The three summaries are computed independently, since the check is whether they agree.
    """
    active_lines = lines.filter(IS_ACTIVE)
    pre_join_totals = active_lines.agg(
        *aliased_columns(
            line_count="count(*)",
            amount_rub=money_total("amount_rub"),
            due_qty=total("qty", where=f"planned_delivery_date <= DATE '{as_of}'"),
        )
    )
    receipt_counts = receipts.groupBy(*LINE_KEY).agg(
        *aliased_columns(receipts="count(*)")
    )
    post_join_totals = active_lines.join(receipt_counts, LINE_KEY, "left").agg(
        *aliased_columns(
            line_grain_amount_rub=money_total("amount_rub"),
            naive_rows=total("coalesce(receipts, 1)"),
            naive_amount_rub=money_total("amount_rub * coalesce(receipts, 1)"),
            max_receipts="coalesce(max(receipts), 0)",
        )
    )
    mart_totals = mart.agg(*aliased_columns(mart_qty=total("qty_ordered")))
    return cross_join_summaries(pre_join_totals, post_join_totals, mart_totals).select(
        "line_count", "amount_rub", *post_join_totals.columns, "due_qty", "mart_qty"
    )


def _count_flags(fact: DataFrame, date_expr: str, flags: Sequence[str]) -> DataFrame:
    return (
        fact.groupBy(*aliased_columns(load_date=date_expr))
        .agg(
            *aliased_columns(
                rows_checked="count(*)", **{flag: f"count_if({flag})" for flag in flags}
            )
        )
        .unpivot(["load_date", "rows_checked"], list(flags), "check_name", "defects")
    )


def count_daily_defects(line_fact: DataFrame, receipt_fact: DataFrame) -> DataFrame:
    """Count rows checked and defects found in the fact tables, per data quality flag and day."""
    return (
        _count_flags(line_fact, "CAST(updated_at AS DATE)", LINE_DQ_FLAGS)
        .union(_count_flags(receipt_fact, "received_date_msk", RECEIPT_DQ_FLAGS))
        .select("check_name", "load_date", "rows_checked", "defects")
    )


def compute_defect_trend(defects: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Add defect rates and a threshold flag to the output of `count_daily_defects`.

    `previous_share` is the rate on the most recent earlier day that the check had rows.
    """
    check_window = Window.partitionBy("check_name").orderBy("load_date")
    return defects.select(
        "*",
        *aliased_columns(
            defect_share=safe_ratio("defects", "rows_checked"),
            threshold=F.lit(float(threshold)),
            over_threshold=f"defects > {threshold}BD * rows_checked",
        ),
    ).withColumn("previous_share", F.lag("defect_share").over(check_window))
