"""Queries for tenders, lots and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import ONE_DAY
from spendloom.operators.sourcing import contracts, lots, tenders
from spendloom.operators.sourcing.item_matching import match_items
from spendloom.operators.sourcing.pages import parse_pages
from spendloom.plans import sourcing_loads
from spendloom.plans.model import open_model
from spendloom.plans.price_lists import check_list_prices, load_mailed_sheets
from spendloom.queries.output import (
    MAILED_PRICE_LISTS_JOB,
    publish_table,
    get_job_warehouse,
)
from spendloom.settings import DEFAULT_SETTINGS, Settings
from spendloom.sources.parquet import read_table
from spendloom.sources.scratch import materialize


def _read_tender_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "srm_pages"), "tenders")


def _extract_contract_prices(pages: DataFrame) -> DataFrame:
    records = contracts.extract_contract_records(parse_pages(pages, "contracts"))
    return contracts.explode_price_entries(
        contracts.CONTRACT_DEDUP_RULE.winners(records)
    )


def listing_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether each portal's nightly paginated tender listing was complete."""
    pages = _read_tender_pages(spark, data_dir)
    return tenders.check_run_completeness(pages, tenders.extract_tender_ids(pages))


def tender_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the runs in which each tender first appeared or changed."""
    changes = tenders.detect_content_changes(
        tenders.extract_tender_snapshots(_read_tender_pages(spark, data_dir))
    )
    return changes.select(*tenders.TENDER_KEY, "run_id", "change", "previous_run")


def tender_deletions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return tenders missing from two complete listings since they were last seen."""
    pages = _read_tender_pages(spark, data_dir)
    tender_ids = tenders.extract_tender_ids(pages)
    return tenders.detect_deletions(
        tender_ids, tenders.check_run_completeness(pages, tender_ids)
    )


def tender_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the nightly listings into a versioned tender table with soft deletes."""
    warehouse = get_job_warehouse(spark, settings, "tenders")
    pages = read_table(spark, data_dir, "srm_pages")
    return sourcing_loads.load_tenders(warehouse, pages)["tender_versions"]


def tender_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each tender's lots without losing or duplicating any on failures and retries."""
    warehouse = get_job_warehouse(spark, settings, "lots")
    responses = read_table(spark, data_dir, "srm_lot_responses")
    return sourcing_loads.load_lots(warehouse, responses)["tender_lots"].select(
        *lots.LOT_COLUMNS
    )


def lot_run_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute failure, throttling, token and request rate metrics for each lot download run."""
    responses = read_table(spark, data_dir, "srm_lot_responses")
    return lots.compute_run_metrics(lots.parse_responses(responses))


def lot_fetch_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the next fetch schedule for each tender's lots, as of the day after the extract."""
    responses = lots.parse_responses(read_table(spark, data_dir, "srm_lot_responses"))
    versions = tender_versions(spark, data_dir, settings)
    queue = lots.build_fetch_queue(versions, responses, settings.as_of + ONE_DAY)
    return publish_table(queue, settings, "lot_fetch_queue")


def tender_award_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each awarded lot was ordered from the winning supplier."""
    model = open_model(spark, data_dir, settings)
    responses = lots.parse_responses(model.raw["srm_lot_responses"])
    deduplicated_lots = lots.LOT_DEDUP_RULE.winners(lots.explode_lots(responses))
    return lots.check_awards(deduplicated_lots, model.lines, model.map_supplier_master)


def contract_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load supplier contracts and flatten them into a table of agreed prices."""
    warehouse = get_job_warehouse(spark, settings, "contracts")
    pages = read_table(spark, data_dir, "srm_pages")
    return sourcing_loads.load_contracts(warehouse, pages)["contract_prices"]


def contract_price_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each order line with the contract price in effect on its order date."""
    model = open_model(spark, data_dir, settings)
    agreed_prices = _extract_contract_prices(model.raw["srm_pages"])
    return contracts.check_contract_prices(
        model.lines, agreed_prices, model.map_supplier_master, settings.calendar
    )


def price_list_item_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match unmatched and current-year contract entries to the catalogue by description.

    Low-confidence matches are published for manual review.
    """
    model = open_model(spark, data_dir, settings)
    entries = (
        _extract_contract_prices(model.raw["srm_pages"])
        .filter(f"item_id IS NULL OR valid_from >= DATE '{settings.as_of.year}-01-01'")
        .select(*contracts.PRICE_ENTRY_KEY, "description")
    )
    matches = materialize(match_items(materialize(entries), model.staged("item_cards")))
    publish_table(matches.filter("needs_review"), settings, "doubtful_matches")
    return matches


def price_list_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse and store item, unit, price, currency and validity from supplier spreadsheets."""
    warehouse = get_job_warehouse(spark, settings, MAILED_PRICE_LISTS_JOB)
    return load_mailed_sheets(warehouse, open_model(spark, data_dir, settings))[
        "offers"
    ]


def price_list_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each order line with its supplier's list price and store lines that exceed it."""
    warehouse = get_job_warehouse(spark, settings, MAILED_PRICE_LISTS_JOB)
    model = open_model(spark, data_dir, settings)
    load_mailed_sheets(warehouse, model)
    return check_list_prices(warehouse, model)["checked_lines"]
