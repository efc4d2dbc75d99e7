"""Incremental data quality checks on new order lines and receipts, stored by load date."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import (
    ONE_DAY,
    Period,
    last_order_load,
    local_time,
    next_order_load,
)
from spendloom.operators.common.joins import KeySet, broadcast_if_small, lookup
from spendloom.operators.common.rows import (
    computed_once,
    create_df_from_array,
    keep_last,
    union_by_name,
)
from spendloom.operators.model.lines import LINE_KEY, VERSION_ORDER, filter_valid_rows
from spendloom.operators.model.staging import parse_columns, raw_period_predicate
from spendloom.operators.quality import worklists
from spendloom.plans.model import Model
from spendloom.session import run_concurrently
from spendloom.sources.layout import build_monthly_layout
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Release, Warehouse

# Each expression counts how many `copies` of a row fail the check. IDs match the full quality report.
LINE_CHECKS = {
    "D2": "copies - 1",
    "D4": "if(item_id IS NOT NULL AND has_card IS NULL, copies, 0)",
    "D6": "if(no_quote, copies, 0)",
    "D8": "if(base_uom != card_base_uom, copies, 0)",
    "D13": "if(outside_validity, copies, 0)",
}
RECEIPT_CHECKS = {
    "D10": "if(status = 'cancelled', copies, 0)",
    "D11": "if(happened_at < order_dttm_msk, copies, 0)",
    "D14": "if(quality_status = 'partially_rejected', copies, 0)",
}


def check_new_rows(warehouse: Warehouse, model: Model, run_at: datetime) -> Release:
    """Run quality checks on all unchecked nightly loads up to `run_at`, in business time.

    A row is assigned to the first load at or after its timestamp. The initial run checks the full
    history as one load, including rows without a parseable timestamp; later runs read only the new
    days. One row per load and check is appended to `check_figures`, and the rows that failed are
    appended to `failing_rows`. Results for previously checked loads are never modified.
    """
    latest_load_date = last_order_load(run_at).date()
    with warehouse.draft() as draft:
        watermark = draft.position.get("load_date")
        nights = Period(
            date.fromisoformat(watermark) + ONE_DAY if watermark else latest_load_date,
            latest_load_date,
        )
        if nights.first > nights.last:
            return warehouse.current()
        checks = [
            partial(check, model, nights, not watermark)
            for check in (_check_lines, _check_receipts)
        ]
        results_df = union_by_name(run_concurrently(model.spark, *checks))
        draft.append(
            "failing_rows",
            results_df.filter("defects > 0"),
            build_monthly_layout("load_date"),
        )
        draft.append(
            "check_figures",
            _summarize_checks(results_df, nights),
            build_monthly_layout("load_date"),
        )
        return draft.publish(load_date=str(latest_load_date))


def _select_rows_for_loads(
    raw_df: DataFrame,
    raw_time_col: str,
    event_time: Column,
    nights: Period,
    first: bool,
) -> DataFrame:
    """Return distinct parsed rows for the given loads, with `copies`, `happened_at` and `load_date`."""
    load_date = next_order_load("happened_at").cast("date")
    if first:
        load_date = F.greatest(load_date, F.lit(nights.first))
    else:
        # A load looks back one day, and the date in a raw timestamp may be another day off either way.
        scan_period = Period(nights.first - 2 * ONE_DAY, nights.last + ONE_DAY)
        raw_df = raw_df.filter(raw_period_predicate(raw_time_col, scan_period))
    distinct_df = computed_once(worklists.distinct_rows(raw_df)).withColumn(
        "happened_at", event_time
    )
    return materialize(
        distinct_df.withColumn("load_date", load_date).filter(
            nights.contains("load_date")
        )
    )


def _unpivot_checks(
    df: DataFrame, key_cols: list[str], checks: dict[str, str]
) -> DataFrame:
    id_cols = ["load_date", *key_cols, "happened_at", "copies"]
    results_df = materialize(df.select(*id_cols, *aliased_columns(**checks)))
    return results_df.unpivot(id_cols, list(checks), "check_id", "defects")


def _parse_tables_for_orders(
    df: DataFrame, first: bool, *raw_dfs: DataFrame
) -> list[DataFrame]:
    """Parse raw tables, keeping at least the orders in `df`. The initial load reads them in full."""
    order_keys = None if first else KeySet(df, ["order_id"])
    return [
        parse_columns(order_keys.keep(raw_df) if order_keys else raw_df)
        for raw_df in raw_dfs
    ]


def _check_lines(model: Model, nights: Period, first: bool) -> DataFrame:
    lines_df = _select_rows_for_loads(
        model.raw["po_lines"], "updated_at", F.col("updated_at"), nights, first
    )
    [headers_df] = _parse_tables_for_orders(lines_df, first, model.raw["po_headers"])
    order_defects_df = worklists.order_defects(
        headers_df, lines_df, *map(model.staged, ("fx_rates", "supplier_cards"))
    )
    base_units_df = model.dim_uom.select("uom_code", "base_uom")
    item_cards_df = model.staged("item_cards").join(base_units_df, "uom_code", "left")
    item_cards_df = item_cards_df.selectExpr(
        "item_id", "true AS has_card", "base_uom AS card_base_uom"
    )
    item_cards_df = broadcast_if_small(
        item_cards_df, model.raw["item_cards"].select("item_id")
    )
    enriched_df = lines_df.join(order_defects_df, "order_id", "left").join(
        item_cards_df, "item_id", "left"
    )
    return _unpivot_checks(
        enriched_df.join(base_units_df, "uom_code", "left"), LINE_KEY, LINE_CHECKS
    )


def _check_receipts(model: Model, nights: Period, first: bool) -> DataFrame:
    time_col = "received_at_utc"
    receipts_df = _select_rows_for_loads(
        model.raw["receipts"], time_col, local_time(time_col), nights, first
    )
    headers_df, lines_df = _parse_tables_for_orders(
        receipts_df, first, model.raw["po_headers"], model.raw["po_lines"]
    )
    # Each line version is visible to its own load and all later loads.
    visible_from = F.greatest(
        next_order_load("updated_at").cast("date"), F.lit(nights.first)
    )
    join_keys = [*LINE_KEY, "load_date"]
    cancelled_df = (
        filter_valid_rows(lines_df)
        .filter(visible_from <= nights.last)
        .withColumn(
            "load_date", F.explode(F.sequence(visible_from, F.lit(nights.last)))
        )
        .transform(keep_last, join_keys, VERSION_ORDER)
        .filter("status = 'cancelled'")
        .select(*join_keys, "status")
    )
    order_times_df = headers_df.select("order_id", "order_dttm_msk")
    enriched_df = lookup(receipts_df, cancelled_df, join_keys).join(
        order_times_df, "order_id", "left"
    )
    return _unpivot_checks(enriched_df, [*LINE_KEY, "receipt_id"], RECEIPT_CHECKS)


def _summarize_checks(results_df: DataFrame, nights: Period) -> DataFrame:
    """Count checked rows and defects per load and check, including loads with no rows."""
    check_ids = F.explode(F.lit([*LINE_CHECKS, *RECEIPT_CHECKS]))
    load_dates_df = create_df_from_array(
        results_df.sparkSession, "load_date", nights.days()
    )
    return (
        union_by_name([load_dates_df.withColumn("check_id", check_ids), results_df])
        .groupBy("load_date", "check_id")
        .agg(*aliased_columns(rows_checked=total("copies"), defects=total("defects")))
    )
