"""Queries for prices and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.spend import prices, reconciliation, turnover
from spendloom.plans import reports
from spendloom.plans.model import open_model
from spendloom.queries.output import load_reporting_model, publish_table
from spendloom.settings import DEFAULT_SETTINGS, Settings


def price_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return last quarter's top 15 purchases by cost impact of deviation from the peer median."""
    return reports.price_anomalies(load_reporting_model(spark, data_dir, settings))


def overpayments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return last quarter's 15 largest overpayments relative to the peer median."""
    return reports.price_anomalies(
        load_reporting_model(spark, data_dir, settings), overpayments_only=True
    )


def base_unit_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return last quarter's 15 largest price anomalies, comparing prices across pack sizes."""
    return reports.price_anomalies(
        load_reporting_model(spark, data_dir, settings), across_packs=True
    )


def peer_median_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return last quarter's price per supplier and item, with the median of the other suppliers."""
    peers = reports.peer_prices(load_reporting_model(spark, data_dir, settings))
    return peers.withColumns(
        {c: peers[c].cast("double") for c in ("price", "median_others")}
    )


def peer_median_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute peer medians per quarter, approximated for items with five or more suppliers."""
    return prices.approximate_peer_prices(
        load_reporting_model(spark, data_dir, settings).lines
    )


def supplier_price_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which suppliers charge more than their peers in each category, and the excess cost."""
    model = load_reporting_model(spark, data_dir, settings)
    peers = reports.peer_prices(model)
    return prices.price_positions(peers, model.catalogue, settings.anomaly_threshold)


def price_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return price increases per supplier and item between consecutive full quarters."""
    model = load_reporting_model(spark, data_dir, settings)
    return prices.price_rises(model.lines, model.settings.price_period.last)


def price_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish amount, quantity and weighted price per item, unit, supplier and month."""
    mart = prices.price_mart(load_reporting_model(spark, data_dir, settings).lines)
    return publish_table(mart, settings, "mart_price")


def plan_price_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report 12-month overspend and savings against planned prices, by category and supplier."""
    return reports.build_plan_price_variance_report(
        load_reporting_model(spark, data_dir, settings)
    )


def turnover_ordered(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unrounded 12-month ordered turnover per category and supplier."""
    return reports.ordered_turnover(load_reporting_model(spark, data_dir, settings))


def spend_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the suppliers that account for 80% of each category's 12-month turnover."""
    return reports.build_spend_concentration_report(
        load_reporting_model(spark, data_dir, settings)
    )


def turnover_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish ordered, received and cancelled value per category, supplier and month."""
    mart = reports.turnover_mart(load_reporting_model(spark, data_dir, settings))
    return publish_table(mart, settings, "mart_turnover")


def turnover_received(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly value of receipts under each definition that finance might use."""
    model = open_model(spark, data_dir, settings)
    return turnover.received_turnover(
        model.receipts, model.lines, model.fx_rate_daily, settings.calendar
    )


def turnover_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile last year's turnover stepwise from raw extract to ordered and received value."""
    return reports.turnover_bridge(open_model(spark, data_dir, settings))


def turnover_gap_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the gap between last year's ordered and received value into additive causes."""
    model = open_model(spark, data_dir, settings)
    return reconciliation.gap_causes(
        model.lines, model.receipts, model.catalogue, settings.financial_year
    )


def urgent_order_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly share of unplanned (urgent or emergency) orders."""
    model = open_model(spark, data_dir, settings)
    return turnover.unplanned_orders(
        model.staged("po_headers"), model.staged("po_lines")
    )


def order_to_payment_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each line from order to payment, quarantining documents with no line reference."""
    model = open_model(spark, data_dir, settings)
    assigned_docs, unassigned_docs = reconciliation.split_documents(
        model.raw["finance_docs"]
    )
    publish_table(unassigned_docs, settings, "unassigned_documents")
    return reconciliation.order_to_payment(
        model.lines, model.receipts, assigned_docs, settings.financial_year
    )
