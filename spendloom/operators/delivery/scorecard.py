"""Supplier scorecard: derive the reliability class from delivery data instead of a manual rating."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import Period, month_of, month_start
from spendloom.functions.decimals import safe_ratio
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.ordered import with_descending_rank
from spendloom.operators.delivery.otif import (
    STRICT_OTIF_RULE,
    OtifRule,
    compute_line_otif,
)
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.settings import DEFAULT_SETTINGS
from spendloom.sources.scratch import materialize

TRAILING_MONTHS = 12

# Maps each metric to its weight (out of 100) and a SQL expression for the fraction awarded.
# A lead time standard deviation of 7 days scores half the weight. A null metric scores zero.
SCORE_COMPONENTS = {
    "otif_rate": (40, "otif_rate"),
    "reject_rate": (20, "1 - reject_rate"),
    "lead_time_stddev": (20, "7 / (7 + lead_time_stddev)"),
    "value_at_risk_share": (20, "1 - value_at_risk_share"),
}


def compute_trailing_metrics(
    lines: DataFrame,
    receipts: DataFrame,
    report_period: Period,
    as_of: date,
    min_deliveries: int = DEFAULT_SETTINGS.min_deliveries,
    rule: OtifRule = STRICT_OTIF_RULE,
) -> DataFrame:
    """Compute the four trailing 12-month scorecard metrics per master supplier and month.

    Lines are pre-aggregated by month once. Each monthly aggregate is then exploded to the
    reporting months whose trailing window includes it.
    """
    first_month = month_start(report_period.first)
    last_month = month_start(report_period.last)
    lookback_period = Period(
        month_start(first_month, 1 - TRAILING_MONTHS), report_period.last
    )
    line_otif = compute_line_otif(
        lines.filter(lookback_period.contains("planned_delivery_date")),
        receipts,
        as_of,
        rule,
        carry=["order_date", "amount_rub"],
        qty_rejected=total("qty_received", where="quality_status = 'rejected'"),
    )
    lead_days_expr = "if(last_receipt_date >= order_date, datediff(last_receipt_date, order_date), NULL)"
    monthly_aggs = {
        "deliveries": "count(*)",
        "otif_lines": "count_if(is_otif)",
        "received": "sum(qty_received_total)",
        "rejected": "sum(qty_rejected)",
        "amount": "sum(amount_rub)",
        "missed_amount": total("amount_rub", where="NOT is_otif"),
        "leads": "count(lead)",
        "lead_sum": "sum(lead)",
        "lead_squares": "sum(lead * lead)",
    }
    report_months_expr = f"""sequence(greatest(month, DATE '{first_month}'),
                                 least(add_months(month, {TRAILING_MONTHS - 1}), DATE '{last_month}'),
                                 INTERVAL 1 MONTH)"""
    variance = safe_ratio(
        "leads * lead_squares - lead_sum * lead_sum", "leads * (leads - 1D)"
    )
    return (
        line_otif.withColumn("lead", F.expr(f"CAST({lead_days_expr} AS DECIMAL(7, 0))"))
        .groupBy(MASTER_ID_COL, month_of("planned_delivery_date"))
        .agg(*aliased_columns(**monthly_aggs))
        .withColumn("month", F.explode(F.expr(report_months_expr)))
        .groupBy(MASTER_ID_COL, "month")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in monthly_aggs}))
        .filter(f"deliveries >= {min_deliveries}")
        .select(
            MASTER_ID_COL,
            "month",
            "deliveries",
            *aliased_columns(
                otif_rate=safe_ratio("otif_lines", "deliveries"),
                reject_rate=safe_ratio("rejected", "received"),
                lead_time_stddev=F.sqrt(variance),
                value_at_risk_share=safe_ratio("missed_amount", "amount"),
            ),
        )
    )


def build_scorecard(metrics: DataFrame) -> DataFrame:
    """Score the output of `compute_trailing_metrics` and assign class A, B or C.

    Classes are the tertiles of each month's distinct scores. When the class differs from the
    previous month's, `change_reason` names the metric whose points changed most in that direction.
    """
    points_expr = ", ".join(
        f"coalesce({weight} * ({fraction}), 0) AS {name}"
        for name, (weight, fraction) in SCORE_COMPONENTS.items()
    )
    score_expr = " + ".join(f"points.{name}" for name in SCORE_COMPONENTS)
    scored = materialize(
        metrics.selectExpr(
            "*", f"struct({points_expr}) AS points", f"{score_expr} AS score"
        )
    )
    distinct_scores = scored.select("month", "score").distinct()
    thresholds = (
        with_descending_rank(
            distinct_scores, ["month"], "score", rank="place", size="places"
        )
        .groupBy("month")
        .agg(
            *aliased_columns(
                least_for_a="min(score) FILTER (WHERE 3 * (place - 1) < places)",
                least_for_b="min(score) FILTER (WHERE 3 * (place - 1) < 2 * places)",
            )
        )
    )
    class_expr = "if(score >= least_for_a, 'A', if(score >= least_for_b, 'B', 'C'))"
    point_deltas = ", ".join(
        f"struct(points.{name} - before.points.{name} AS move, '{name}' AS measure)"
        for name in SCORE_COMPONENTS
    )
    reason_expr = f"""CASE WHEN before.month != add_months(month, -1) THEN NULL
                      WHEN computed_class < before.computed_class THEN greatest({point_deltas}).measure
                      WHEN computed_class > before.computed_class THEN least({point_deltas}).measure END"""
    supplier_window = Window.partitionBy(MASTER_ID_COL).orderBy("month")
    return (
        lookup(scored, thresholds, ["month"])
        .withColumn("computed_class", F.expr(class_expr))
        .withColumn(
            "before",
            F.lag(F.struct("month", "computed_class", "points")).over(supplier_window),
        )
        .select(
            *metrics.columns,
            "score",
            "computed_class",
            *aliased_columns(change_reason=reason_expr),
        )
    )
