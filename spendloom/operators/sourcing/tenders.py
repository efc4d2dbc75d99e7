"""Change data capture from nightly full snapshots of tenders.

Portal pagination order is unstable, so a pass may duplicate or skip a tender. Changes are
therefore detected by comparing content, and only complete runs count towards deletions.
Every window partition here holds one row per night, regardless of portal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.payloads import content_digest, extract_field
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.rows import keep_last, union_by_name
from spendloom.operators.sourcing.pages import RUN_KEY, explode_page_records

TENDER_KEY = ["portal", "tender_id"]
VERSION_KEY = [*TENDER_KEY, "version_no"]
VOLATILE_FIELDS = ["relevance"]
DELETE_AFTER_MISSED_RUNS = 2

_FETCH_ORDER = ["fetched_at", "pass_no", "page_no", "place"]
_ATTRIBUTES = ["title", "status", "budget_amount"]


def extract_tender_ids(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct tender IDs in each run.

    Cheaper than `extract_tender_snapshots` when the content is not needed.
    """
    tender_ids = explode_page_records(parsed_pages).select(
        *RUN_KEY, *aliased_columns(tender_id=extract_field("record", "id"))
    )
    return tender_ids.distinct().filter("tender_id IS NOT NULL")


def extract_tender_snapshots(parsed_pages: DataFrame) -> DataFrame:
    """Return the last fetched record per tender and run, with a content hash in `digest`."""
    records = (
        explode_page_records(parsed_pages)
        .select(
            *RUN_KEY,
            *_FETCH_ORDER,
            *aliased_columns(
                tender_id=extract_field("record", "id"),
                digest=content_digest("record", VOLATILE_FIELDS),
                title=extract_field("record", "title"),
                status=extract_field("record", "status"),
                budget_amount=extract_field(
                    "record", "budget.amount", "DECIMAL(20, 2)"
                ),
            ),
        )
        .filter("tender_id IS NOT NULL")
    )
    return keep_last(records, [*RUN_KEY, "tender_id"], _FETCH_ORDER).drop(*_FETCH_ORDER)


def check_run_completeness(parsed_pages: DataFrame, tender_ids: DataFrame) -> DataFrame:
    """Check that each run's pages report a consistent total that matches its tender count."""
    run_stats = parsed_pages.groupBy(*RUN_KEY).agg(
        *aliased_columns(
            passes="count(DISTINCT pass_no)",
            page_rows="count(*)",
            bad_pages="count_if(records IS NULL)",
            min_total="min(total_count)",
            max_total="max(total_count)",
        )
    )
    status_expr = """CASE WHEN min_total IS NULL THEN 'no_total'
                      WHEN min_total != max_total THEN 'total_changed'
                      WHEN distinct_ids != max_total THEN 'count_mismatch'
                      ELSE 'complete' END"""
    id_counts = tender_ids.groupBy(*RUN_KEY).agg(*aliased_columns(ids="count(*)"))
    return run_stats.join(id_counts, RUN_KEY, "left").selectExpr(
        *RUN_KEY,
        "passes",
        "page_rows",
        "bad_pages",
        "coalesce(ids, 0) AS distinct_ids",
        "min_total",
        "max_total",
        f"{status_expr} AS verdict",
        "verdict = 'complete' AS is_complete",
    )


def detect_content_changes(
    snapshots: DataFrame, previous_snapshots: DataFrame | None = None
) -> DataFrame:
    """Return snapshots that are 'new' or 'changed' since the `previous_run` containing the tender.

    `previous_snapshots` holds each tender's latest snapshot from already processed runs, if any.
    """
    history = snapshots.withColumn("is_pending", F.lit(True))
    if previous_snapshots is not None:
        history = union_by_name([history, previous_snapshots])
    tender_window = Window.partitionBy(*TENDER_KEY).orderBy("run_id")
    return (
        history.withColumn(
            "before", F.lag(F.struct("run_id", "digest")).over(tender_window)
        )
        .filter("is_pending AND NOT before.digest <=> digest")
        .selectExpr(
            *snapshots.columns,
            "if(before IS NULL, 'new', 'changed') AS change",
            "before.run_id AS previous_run",
        )
    )


def detect_deletions(tender_ids: DataFrame, runs: DataFrame) -> DataFrame:
    """Find tenders absent from at least `DELETE_AFTER_MISSED_RUNS` complete runs since last seen.

    The deletion run is computed once per run, then joined to each tender on `last_seen_run`.
    """
    latest_first_window = Window.partitionBy("portal").orderBy(F.desc("run_id"))
    later_runs_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    deleted_run_expr = (
        f"lag(if(is_complete, run_id, NULL), {DELETE_AFTER_MISSED_RUNS}) IGNORE NULLS"
    )
    deletion_runs = runs.select(
        "portal",
        *aliased_columns(
            last_seen_run="run_id",
            deleted_run=F.expr(deleted_run_expr).over(latest_first_window),
            missed_complete_runs=F.count_if("is_complete").over(later_runs_window),
        ),
    ).filter("deleted_run IS NOT NULL")
    last_seen = tender_ids.groupBy(*TENDER_KEY).agg(
        *aliased_columns(last_seen_run="max(run_id)")
    )
    return lookup(
        last_seen, deletion_runs, ["portal", "last_seen_run"], "inner"
    ).select(*last_seen.columns, "deleted_run", "missed_complete_runs")


def compute_version_changes(
    changes: DataFrame, deletions: DataFrame, current_versions: DataFrame | None = None
) -> DataFrame:
    """Return the rows to upsert into the versioned tender table.

    `changes` comes from `detect_content_changes` and `deletions` from `detect_deletions`.
    `current_versions` holds the stored current version of each tender, if any are stored yet.
    """
    versions = changes.selectExpr(
        *TENDER_KEY,
        "run_id AS valid_from_run",
        *_ATTRIBUTES,
        "CAST(NULL AS INT) AS stored_no",
        "CAST(NULL AS BOOLEAN) AS was_deleted",
    )
    if current_versions is not None:
        stored = current_versions.selectExpr(
            "*", "version_no AS stored_no", "is_deleted AS was_deleted"
        )
        versions = versions.union(stored.select(*versions.columns))
    tender_window = Window.partitionBy(*TENDER_KEY).orderBy("valid_from_run")
    first_version_no = F.coalesce(F.first("stored_no").over(tender_window), F.lit(1))
    return (
        versions.join(deletions.select(*TENDER_KEY, "deleted_run"), TENDER_KEY, "left")
        .select(
            *TENDER_KEY,
            *aliased_columns(
                version_no=first_version_no + F.row_number().over(tender_window) - 1
            ),
            "valid_from_run",
            *aliased_columns(valid_to_run=F.lead("valid_from_run").over(tender_window)),
            *_ATTRIBUTES,
            "was_deleted",
            "deleted_run",
        )
        .selectExpr(
            "*",
            "valid_to_run IS NULL AS is_current",
            "is_current AND deleted_run IS NOT NULL AS is_deleted",
        )
        .filter("NOT (is_current AND is_deleted <=> was_deleted)")
        .drop("was_deleted", "deleted_run")
    )
