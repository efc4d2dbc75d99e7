"""Delivery metrics other than OTIF: reject rates, lead times, overdue lines and urgent reorders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import month_of
from spendloom.functions.decimals import safe_ratio
from spendloom.operators.common.joins import lookup
from spendloom.operators.delivery.otif import STRICT_OTIF_RULE, filter_receipts_as_of
from spendloom.operators.model.items import with_item_labels
from spendloom.operators.model.line_fact import ORDER_TYPE_EMERGENCY, ORDER_TYPE_URGENT
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.receipts import with_receipt_totals
from spendloom.operators.model.suppliers import MASTER_ID_COL, get_suppliers_as_of
from spendloom.sources.scratch import materialize


def compute_reject_rates(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the rejected share of received quantity per master supplier and receipt month.

    Partially rejected receipts are reported separately because the export does not split them
    into accepted and rejected quantities.
    """
    qty_aggs = {
        "qty_received": "sum(qty_received)",
        "qty_rejected": total("qty_received", where="quality_status = 'rejected'"),
        "qty_partially_rejected": total(
            "qty_received", "quality_status = 'partially_rejected'"
        ),
    }
    return (
        receipts.groupBy(*LINE_KEY, month_of("received_date_msk"))
        .agg(*aliased_columns(receipts="count(*)", **qty_aggs))
        .join(lines.select(*LINE_KEY, MASTER_ID_COL), LINE_KEY)
        .groupBy(MASTER_ID_COL, "month")
        .agg(
            *aliased_columns(receipts="sum(receipts)"),
            *aliased_columns(
                **{name: f"CAST(sum({name}) AS DECIMAL(28, 4))" for name in qty_aggs}
            ),
        )
        .withColumns(
            {
                "reject_rate": safe_ratio("qty_rejected", "qty_received"),
                "partial_rate": safe_ratio("qty_partially_rejected", "qty_received"),
            }
        )
    )


def compute_lead_times(lines: DataFrame, receipts: DataFrame, as_of: date) -> DataFrame:
    """Compute days from order to last receipt per active line, with the master supplier's average.

    A negative lead time means the order was entered after the goods arrived. Such lines are
    returned but excluded from the average.
    """
    last_receipts = (
        filter_receipts_as_of(receipts, as_of)
        .groupBy(*LINE_KEY)
        .agg(*aliased_columns(last_receipt_date="max(received_date_msk)"))
    )
    lead_times = materialize(
        lines.filter(IS_ACTIVE)
        .select(*LINE_KEY, MASTER_ID_COL, "order_date")
        .join(last_receipts, LINE_KEY)
        .withColumn("lead_days", F.datediff("last_receipt_date", "order_date"))
        .withColumn("is_negative", F.expr("lead_days < 0"))
    )
    averages = (
        lead_times.filter("NOT is_negative")
        .groupBy(MASTER_ID_COL)
        .agg(*aliased_columns(supplier_avg_days="avg(lead_days)"))
    )
    return lookup(lead_times, averages, [MASTER_ID_COL]).select(
        *lead_times.columns, "supplier_avg_days"
    )


def overdue_lines(
    lines: DataFrame, receipts: DataFrame, supplier_dim: DataFrame, as_of: date
) -> DataFrame:
    """Return active lines that are past their planned delivery date and have no receipts."""
    delivered_keys = filter_receipts_as_of(receipts, as_of).select(*LINE_KEY).distinct()
    overdue = lines.filter(
        f"{IS_ACTIVE} AND planned_delivery_date < DATE '{as_of}'"
    ).join(delivered_keys, LINE_KEY, "left_anti")
    return lookup(
        overdue, get_suppliers_as_of(supplier_dim, as_of), [MASTER_ID_COL]
    ).selectExpr(
        *LINE_KEY,
        MASTER_ID_COL,
        "supplier_name",
        "item_id",
        "planned_delivery_date",
        f"datediff(DATE '{as_of}', planned_delivery_date) AS days_overdue",
        "amount_rub",
    )


def compute_urgency_after_failures(
    lines: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    as_of: date,
    lookback_days: int = 14,
) -> DataFrame:
    """Compute the share of urgent lines per category, with and without a recent failed delivery.

    A line is `after_failure` if another order for the same item and city missed its planned date
    in the preceding `lookback_days`. The window runs over one row per item, city and day, so its
    size is independent of order volume. The min and max failed order IDs in the window are enough
    to tell whether any failure belongs to a different order.
    """
    item_city_key = ["item_id", "delivery_city"]
    columns = [
        *LINE_KEY,
        *item_city_key,
        "order_date",
        "order_type",
        "planned_delivery_date",
        "qty",
    ]
    flagged_lines = materialize(
        with_receipt_totals(
            lines.filter(IS_ACTIVE).select(*columns),
            receipts,
            failed=f"planned_delivery_date <= DATE '{as_of}' AND {STRICT_OTIF_RULE.timely_qty()} < qty",
        ).drop("line_no", "qty")
    )
    purchases = flagged_lines.selectExpr(
        *item_city_key, "order_date", "NULL AS failed_order"
    )
    failures = flagged_lines.filter("failed").select(
        *item_city_key, "planned_delivery_date", "order_id"
    )
    lookback_window = (
        Window.partitionBy(*item_city_key)
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-lookback_days, -1)
    )
    recent_failures = (
        purchases.union(failures)
        .groupBy(*item_city_key, "order_date")
        .agg(*aliased_columns(lowest="min(failed_order)", highest="max(failed_order)"))
        .withColumns(
            {
                "lowest": F.min("lowest").over(lookback_window),
                "highest": F.max("highest").over(lookback_window),
            }
        )
        .filter("lowest IS NOT NULL")
    )
    other_order_failed = "(lowest != order_id OR highest != order_id) IS TRUE"
    item_counts = (
        lookup(flagged_lines, recent_failures, [*item_city_key, "order_date"])
        .groupBy("item_id", *aliased_columns(after_failure=other_order_failed))
        .agg(
            *aliased_columns(
                lines="count(*)",
                urgent=f"count_if(order_type IN {ORDER_TYPE_URGENT, ORDER_TYPE_EMERGENCY})",
            )
        )
    )
    return (
        with_item_labels(item_counts, items)
        .groupBy("category", "after_failure")
        .agg(*aliased_columns(line_count="sum(lines)", urgent_lines="sum(urgent)"))
        .withColumn("urgent_share", safe_ratio("urgent_lines", "line_count"))
    )
