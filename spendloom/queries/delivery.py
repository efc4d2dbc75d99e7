"""Delivery performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import Period, month_start
from spendloom.operators.delivery import definitions, ranking, scorecard, signals
from spendloom.operators.model.lines import (
    get_latest_with_first_qty,
    get_month_end_versions,
)
from spendloom.plans import delivery_risk, reports
from spendloom.plans.model import open_model
from spendloom.queries.output import (
    load_reporting_model,
    publish_table,
    get_job_warehouse,
)
from spendloom.settings import DEFAULT_SETTINGS, Settings


def otif_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank suppliers within their class by OTIF over six months, with the monthly trend."""
    return reports.otif_report(load_reporting_model(spark, data_dir, settings))


def otif_supplier_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each supplier's unrounded OTIF rate, lower confidence bound and rank within class."""
    rates = reports.supplier_rates(load_reporting_model(spark, data_dir, settings))
    return ranking.supplier_ranking(rates)


def otif_monthly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish on-time, in-full and OTIF rates per supplier for every closed month."""
    model = load_reporting_model(spark, data_dir, settings)
    trend = ranking.monthly_trend(model.mart_otif_line, model.settings.closed_months)
    return publish_table(trend, settings, "mart_otif_month")


def otif_value_weighted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank suppliers by OTIF weighted by order value instead of line count."""
    model = load_reporting_model(spark, data_dir, settings)
    rates = reports.supplier_value_rates(model)
    return ranking.value_ranking(rates, model.settings.delivery_period)


def otif_rank_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in supplier ranks when OTIF is weighted by order value."""
    rates = reports.supplier_value_rates(
        load_reporting_model(spark, data_dir, settings)
    )
    return ranking.rank_shift(rates)


def otif_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare actual OTIF across the manually assigned reliability classes."""
    rates = reports.supplier_rates(load_reporting_model(spark, data_dir, settings))
    return ranking.class_summary(rates)


def otif_homogeneity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether the variation in OTIF rates between suppliers is statistically significant."""
    rates = reports.supplier_rates(load_reporting_model(spark, data_dir, settings))
    return ranking.homogeneity_test(rates)


def otif_significant_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify suppliers significantly above average, also correcting for multiple comparisons."""
    rates = reports.supplier_rates(load_reporting_model(spark, data_dir, settings))
    return ranking.significant_suppliers(rates)


def otif_ladder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare ten alternative definitions of a successful delivery on the same order lines."""
    return reports.build_otif_definitions_report(
        load_reporting_model(spark, data_dir, settings)
    )


def otif_tolerance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the effect of a one-day lateness tolerance on strict and lenient OTIF."""
    period = settings.delivery_period
    model = open_model(spark, data_dir, settings).planned_in(period)
    return definitions.tolerance_effect(
        model.lines, model.receipts, period, settings.as_of
    )


def otif_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute OTIF for each rule variant: tolerance, partial rejects and the binding quantity."""
    model = open_model(spark, data_dir, settings).planned_in(settings.delivery_period)
    lines = model.priced(get_latest_with_first_qty(model.valid_line_rows))
    return definitions.sensitivity(
        lines, model.receipts, settings.delivery_period, settings.as_of
    )


def otif_miss_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each supplier's OTIF misses by reason: rejected, late, short or undelivered."""
    period = settings.delivery_period
    model = open_model(spark, data_dir, settings).planned_in(period)
    return definitions.miss_reasons(model.lines, model.receipts, period, settings.as_of)


def otif_history_restate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each closed month's OTIF as of month end with its current restated value."""
    model = open_model(spark, data_dir, settings)
    versions = model.priced(get_month_end_versions(model.valid_line_rows))
    return definitions.restated_history(
        versions, model.receipts, settings.closed_months
    )


def declining_otif(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find suppliers whose OTIF fell in the last closed month, with the length of the decline."""
    model = load_reporting_model(spark, data_dir, settings)
    return ranking.declining_suppliers(
        model.mart_otif_line,
        model.dim_supplier,
        model.settings.closed_months,
        model.settings.delivery_period,
        model.settings.min_deliveries,
    )


def reject_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rejected share of the received quantity per supplier and month."""
    model = load_reporting_model(spark, data_dir, settings)
    return signals.compute_reject_rates(model.receipts, model.lines)


def lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the days from order to last receipt for each line, with its supplier's average."""
    model = load_reporting_model(spark, data_dir, settings)
    return signals.compute_lead_times(model.lines, model.receipts, model.settings.as_of)


def overdue_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find order lines that are past their planned date with nothing received."""
    model = load_reporting_model(spark, data_dir, settings)
    as_of = model.settings.as_of
    return signals.overdue_lines(model.lines, model.receipts, model.dim_supplier, as_of)


def urgent_after_failure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether urgent purchases follow failed deliveries of the same item to the same city."""
    model = open_model(spark, data_dir, settings)
    return signals.compute_urgency_after_failures(
        model.lines, model.receipts, model.catalogue, settings.as_of
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a reliability class per supplier for each month after the first year."""
    model = open_model(spark, data_dir, settings)
    first_month = month_start(settings.history_start, scorecard.TRAILING_MONTHS)
    scoring_period = Period(first_month, settings.closed_months.last)
    metrics = scorecard.compute_trailing_metrics(
        model.lines,
        model.receipts,
        scoring_period,
        settings.as_of,
        settings.min_deliveries,
        settings.otif_rule,
    )
    return scorecard.build_scorecard(metrics)


def delivery_risk_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest OTIF miss predictions on the last six months, training on earlier data.

    Each supplier's historical performance is included as a baseline.
    """
    warehouse = get_job_warehouse(spark, settings, "risk_backtest")
    model = open_model(spark, data_dir, settings)
    return delivery_risk.run_backtest(warehouse, model, settings.delivery_period)[
        "held_out_scores"
    ]


def open_line_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every open line with its predicted risk of not arriving on time and in full."""
    warehouse = get_job_warehouse(spark, settings, "open_line_risk")
    model = open_model(spark, data_dir, settings)
    return delivery_risk.score_open_lines(warehouse, model)["open_line_risk"]
