"""Queries that build the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import end_of_day
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.model import lines, receipts, staging, suppliers
from spendloom.plans import layers, star_schema
from spendloom.plans.model import open_model
from spendloom.queries.output import publish_table, get_job_warehouse
from spendloom.settings import DEFAULT_SETTINGS, Settings
from spendloom.sources.parquet import ParquetInputs
from spendloom.streaming.events import (
    get_deduplicated_current_events,
    get_latest_receipt_state,
)


def typed_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the extracts into typed staging tables and count the unparseable values."""
    warehouse = get_job_warehouse(spark, settings, "staging")
    release = layers.load_staging_layer(warehouse, ParquetInputs(spark, data_dir))
    return staging.count_unparseable_values(release["unreadable_rows"])


def star_schema_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild, validate and publish the full model; return the control totals per table."""
    warehouse = get_job_warehouse(spark, settings, "model")
    release = star_schema.build_star_schema(
        warehouse, open_model(spark, data_dir, settings)
    )
    return star_schema.compute_control_totals(release)


def unit_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the units of measure with their base unit and conversion factor."""
    return open_model(spark, data_dir, settings).dim_uom


def supplier_master_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map supplier codes that share a tax ID to one master supplier."""
    return open_model(spark, data_dir, settings).map_supplier_master


def supplier_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the SCD Type 2 versions of each master supplier, with a stable surrogate key."""
    return open_model(spark, data_dir, settings).dim_supplier


def supplier_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster supplier codes transitively linked by tax IDs in supplier cards or snapshots."""
    model = open_model(spark, data_dir, settings)
    tax_ids = union_by_name(
        model.raw[name].select("supplier_id", "inn")
        for name in ("supplier_cards", "supplier_snapshots")
    )
    return suppliers.find_identity_clusters(
        staging.nullify_empty_strings(tax_ids), model.map_supplier_master
    )


def item_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the item catalogue, plus a placeholder row for each ordered item missing from it."""
    return open_model(spark, data_dir, settings).dim_item


def daily_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an exchange rate for every currency and calendar day."""
    return open_model(spark, data_dir, settings).fx_rate_daily


def latest_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest valid version of each order line, with its version count."""
    return open_model(spark, data_dir, settings).latest_lines


def lines_as_known_at(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a point-in-time snapshot of the order lines at the end of the as-of date."""
    model = open_model(spark, data_dir, settings)
    return lines.get_lines_as_of(model.valid_line_rows, end_of_day(settings.as_of))


def line_version_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the audit trail of all line versions, with validity intervals and changes."""
    history = lines.build_version_history(
        open_model(spark, data_dir, settings).valid_line_rows
    )
    return publish_table(history, settings, "line_version_history")


def line_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return order lines with master supplier, rouble amounts, base units and quality flags."""
    return open_model(spark, data_dir, settings).fct_po_line


def receipt_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return goods receipts that match an order line, with their Moscow date and quality flags."""
    return open_model(spark, data_dir, settings).fct_receipt


def otif_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build, validate and publish the OTIF result of every order line that is due."""
    warehouse = get_job_warehouse(spark, settings, "mart_otif_line")
    model = open_model(spark, data_dir, settings)
    return star_schema.build_otif_mart(warehouse, model, settings.as_of)[
        "mart_otif_line"
    ]


def fact_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the lines and receipts excluded from the fact tables, with their reject reasons."""
    return publish_table(
        open_model(spark, data_dir, settings).fact_rejects, settings, "fact_rejects"
    )


def stitched_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile batch-exported receipts with streamed ones and publish the combined result."""
    model = open_model(spark, data_dir, settings)
    streamed_receipts = get_latest_receipt_state(
        get_deduplicated_current_events(model.raw["wms_messages"])
    )
    return publish_table(
        receipts.reconcile_receipts(model.receipts, streamed_receipts),
        settings,
        "stitched_receipts",
    )
