"""Data quality checks for the source data and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import (
    ONE_DAY,
    ONE_WEEK,
    Period,
    end_of_day,
    local_time,
    month_start,
    order_load_on,
)
from spendloom.operators.common.compare import diff_by_key
from spendloom.operators.model.receipts import find_over_receipts
from spendloom.operators.quality import audits, freshness, overview, profiles, worklists
from spendloom.operators.spend.prices import PRICE_KEY, price_mart
from spendloom.plans import source_quality
from spendloom.plans.model import open_model
from spendloom.plans.nightly_checks import check_new_rows
from spendloom.plans.quality_mart import update_quality_mart
from spendloom.queries import streams
from spendloom.queries.output import (
    load_reporting_model,
    publish_table,
    get_job_warehouse,
)
from spendloom.settings import DEFAULT_SETTINGS, Settings


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Combine the metrics of all nineteen source data checks into one report."""
    return source_quality.build_quality_report(open_model(spark, data_dir, settings))


def constraint_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the staged rows that violate each model constraint."""
    return source_quality.count_staging_violations(
        open_model(spark, data_dir, settings)
    )


def duplicate_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find supplier codes that share a tax ID, flagging those with conflicting classes."""
    return source_quality.duplicate_suppliers(open_model(spark, data_dir, settings))


def repeated_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicated or edited order lines, noting whether the original quantity was delivered."""
    return source_quality.repeated_lines(open_model(spark, data_dir, settings))


def unknown_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ordered items that are missing from the catalogue, with the affected turnover."""
    model = open_model(spark, data_dir, settings)
    return worklists.with_turnover_at_stake(
        source_quality.unknown_items(model), model.lines
    )


def category_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find items whose two category fields differ, with the potentially misclassified turnover."""
    model = open_model(spark, data_dir, settings)
    return worklists.with_turnover_at_stake(
        source_quality.category_mismatches(model), model.lines
    )


def order_defects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders with no lines, or with no FX quote or valid supplier card on the order date."""
    return source_quality.order_defects(open_model(spark, data_dir, settings))


def receipt_defects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Receipts on cancelled lines, before their order, in the future or partly rejected."""
    return source_quality.receipt_defects(open_model(spark, data_dir, settings))


def timezone_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count receipts whose UTC and Moscow dates differ, and those that become late as a result."""
    return source_quality.timezone_shifts(open_model(spark, data_dir, settings))


def currency_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect mislabelled currencies by comparing converted prices with rouble prices."""
    return source_quality.currency_ratios(open_model(spark, data_dir, settings))


def unit_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each unit of measure: item card mismatches, fractional quantities, median price."""
    return source_quality.unit_profile(open_model(spark, data_dir, settings))


def price_dispersion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that prices vary less within an item than they do overall."""
    return source_quality.price_dispersion(open_model(spark, data_dir, settings))


def price_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quartiles of rouble prices per unit of measure."""
    model = open_model(spark, data_dir, settings)
    return profiles.price_quartiles(
        source_quality.get_line_rows_with_currency(model), model.dim_uom
    )


def quality_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the daily defect count, rate and trend for each quality flag."""
    warehouse = get_job_warehouse(spark, settings, "mart_dq")
    model = open_model(spark, data_dir, settings)
    return update_quality_mart(warehouse, model.fct_po_line, model.fct_receipt)[
        "mart_dq"
    ]


def weekly_checksum(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the model (the published one, if any) with its source by month and currency."""
    model = load_reporting_model(spark, data_dir, settings)
    return audits.compute_checksums(
        model.latest_lines, model.staged("po_headers"), model.lines
    )


def release_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff the current price mart against its state at the end of the last closed month."""
    model = open_model(spark, data_dir, settings)
    join_key = [*PRICE_KEY, "month"]
    return diff_by_key(
        price_mart(model.seen_at(end_of_day(settings.closed_months.last)).lines),
        price_mart(model.lines),
        join_key,
        compared=["line_count", "amount_rub"],
        tolerances={"amount_rub": audits.TURNOVER_TOLERANCE},
    ).selectExpr(
        *join_key,
        "difference",
        "old.line_count AS old_lines",
        "new.line_count AS new_lines",
        "old.amount_rub AS old_amount_rub",
        "new.amount_rub AS new_amount_rub",
    )


def float_drift_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find fully delivered lines that floating-point arithmetic would report as short."""
    model = open_model(spark, data_dir, settings)
    return audits.find_float_drift(model.lines, model.receipts)


def join_fanout_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that joining receipts does not inflate order totals; show a naive join's fan-out."""
    model = open_model(spark, data_dir, settings)
    return audits.audit_join_fanout(
        model.lines, model.receipts, model.mart_otif_line, settings.as_of
    )


def over_receipt_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine the receipts that take a line above 150% of its ordered quantity."""
    model = open_model(spark, data_dir, settings)
    return publish_table(
        find_over_receipts(model.receipts, model.lines), settings, "held_receipts"
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days_after: int = 8,
) -> DataFrame:
    """Report the hourly freshness of order and receipt data, flagging when it was stale.

    The checks run from the start of the as-of month until `days_after` days after the extract.
    """
    check_period = Period(
        month_start(settings.as_of), settings.as_of + days_after * ONE_DAY
    )
    model = open_model(spark, data_dir, settings)
    order_freshness = freshness.hourly_freshness(
        model.staged("po_lines"), F.col("updated_at"), freshness.ORDERS, check_period
    )
    receipt_freshness = freshness.hourly_freshness(
        model.raw["wms_messages"],
        local_time("arrived_at"),
        freshness.RECEIPTS,
        check_period,
    )
    return order_freshness.union(receipt_freshness)


def nightly_quality_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the full history as of a week before the extract, then newer rows incrementally."""
    warehouse = get_job_warehouse(spark, settings, "nightly_checks")
    model = open_model(spark, data_dir, settings)
    check_new_rows(warehouse, model, order_load_on(settings.as_of - ONE_WEEK))
    return check_new_rows(warehouse, model, order_load_on(settings.as_of))[
        "check_figures"
    ]


def quality_overview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days_after: int = 8,
) -> DataFrame:
    """Upsert daily indicators: freshness, orphan events, unknown items and duplicate suppliers."""
    model = open_model(spark, data_dir, settings)
    indicators = overview.compute_daily_indicators(
        *map(model.staged, ("po_lines", "item_cards", "supplier_cards")),
        model.raw["wms_messages"],
        streams.orphan_receipts(spark, data_dir, settings),
        Period(settings.history_start, settings.as_of + days_after * ONE_DAY),
    )
    with get_job_warehouse(spark, settings, "quality_overview").draft() as draft:
        draft.upsert("overview", indicators, ["checked_on", "indicator"])
        return draft.publish()["overview"]
