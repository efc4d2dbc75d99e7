"""Load tenders, contracts and lots from the landed responses of the sourcing portals.

Each load is idempotent and publishes all its tables atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.operators.common.joins import KeySet, lookup, unseen
from spendloom.operators.common.rows import keep_last
from spendloom.operators.sourcing import contracts, lots, tenders
from spendloom.operators.sourcing.pages import (
    PAGE_KEY,
    RUN_KEY,
    broken_pages,
    parse_pages,
)
from spendloom.operators.sourcing.tenders import TENDER_KEY
from spendloom.plans.merges import append_new_rows, upsert_by_precedence
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease, Release, Warehouse


def _get_pending_pages(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, KeySet]:
    """Return the pages to process and the portals that must be replayed from their first run.

    Normally only pages of new runs are pending. A late-arriving page (one that lands after its run
    or a later one was applied) can change every subsequent version, so its portal is replayed.
    """
    last_applied_runs = runs.groupBy("portal").agg(
        *aliased_columns(applied="max(run_id)")
    )
    pages = lookup(pages.filter("endpoint = 'tenders'"), last_applied_runs, ["portal"])
    runs_with_late_pages = (
        pages.filter("run_id <= applied")
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(landed=F.count_distinct(*PAGE_KEY)))
        .join(runs, RUN_KEY, "left")
        .filter("landed > ifnull(page_rows, 0)")
    )
    replay_portals = KeySet(runs_with_late_pages, ["portal"])
    new_pages = replay_portals.drop(pages).filter("applied IS NULL OR run_id > applied")
    return new_pages.union(replay_portals.keep(pages)).drop("applied"), replay_portals


def load_tenders(warehouse: Warehouse, pages: DataFrame) -> Release:
    """Apply each portal's new runs in order, given all pages landed so far.

    Maintains `tender_versions`, `tender_runs` (run completeness), `lot_reloads` (new and changed
    tenders) and `broken_pages`. The only state kept from earlier listings is the latest snapshot
    of each tender, so old payloads are not read again.
    """
    with warehouse.draft() as draft:
        current_versions = stale_versions = previous_snapshots = None
        if "tender_runs" in draft:
            pages, replay_portals = _get_pending_pages(pages, draft["tender_runs"])
            current_versions = replay_portals.drop(draft["tender_versions"]).filter(
                "is_current"
            )
            stale_versions = replay_portals.keep(draft["tender_versions"])
            previous_snapshots = replay_portals.drop(draft["last_sightings"])
        parsed = materialize(parse_pages(pages, "tenders"))
        append_new_rows(draft, "broken_pages", broken_pages(parsed), PAGE_KEY)
        snapshots = materialize(tenders.extract_tender_snapshots(parsed))
        draft.upsert(
            "tender_runs", tenders.check_run_completeness(parsed, snapshots), RUN_KEY
        )
        draft.upsert(
            "last_sightings", keep_last(snapshots, TENDER_KEY, ["run_id"]), TENDER_KEY
        )

        changes = materialize(
            tenders.detect_content_changes(snapshots, previous_snapshots)
        )
        append_new_rows(
            draft, "lot_reloads", changes.select(*TENDER_KEY, "run_id", "change")
        )
        deletions = tenders.detect_deletions(
            draft["last_sightings"], draft["tender_runs"]
        )
        versions = tenders.compute_version_changes(changes, deletions, current_versions)
        draft.upsert(
            "tender_versions", versions, tenders.VERSION_KEY, scope=stale_versions
        )
        return draft.publish()


def _filter_unprocessed(
    draft: DraftRelease, responses: DataFrame, key: list[str]
) -> DataFrame:
    """Return the unprocessed responses and record their keys in `applied_responses`.

    Only keys are compared, so old payloads are not parsed.
    """
    response_keys = responses.select(*key)
    if "applied_responses" not in draft:
        draft.replace("applied_responses", response_keys.distinct())
        return responses
    new_keys = KeySet(unseen(response_keys, draft["applied_responses"], key), key)
    draft.append("applied_responses", new_keys.rows)
    return new_keys.keep(responses)


def load_contracts(warehouse: Warehouse, pages: DataFrame) -> Release:
    """Upsert `contracts` and `contract_prices`. A newer record replaces the entire contract."""
    with warehouse.draft() as draft:
        new_pages = _filter_unprocessed(
            draft, pages.filter("endpoint = 'contracts'"), PAGE_KEY
        )
        parsed = materialize(parse_pages(new_pages, "contracts"))
        append_new_rows(draft, "broken_pages", broken_pages(parsed), PAGE_KEY)
        append_new_rows(draft, "broken_records", contracts.broken_records(parsed))
        records = contracts.extract_contract_records(parsed)
        changes = upsert_by_precedence(
            draft, "contracts", records, contracts.CONTRACT_DEDUP_RULE
        )
        draft.upsert(
            "contract_prices",
            contracts.explode_price_entries(changes.after),
            contracts.PRICE_ENTRY_KEY,
            scope=contracts.explode_price_entries(changes.before),
        )
        return draft.publish()


def load_lots(warehouse: Warehouse, responses: DataFrame) -> Release:
    """Upsert `tender_lots` and track tenders whose latest fetch failed in `failed_tenders`."""
    with warehouse.draft() as draft:
        new_responses = _filter_unprocessed(draft, responses, lots.ATTEMPT_KEY)
        parsed = materialize(lots.parse_responses(new_responses))
        upsert_by_precedence(
            draft, "tender_lots", lots.explode_lots(parsed), lots.LOT_DEDUP_RULE
        )
        attempts = lots.get_attempt_outcomes(parsed)
        fetch_changes = upsert_by_precedence(
            draft, "last_fetches", attempts, lots.FETCH_DEDUP_RULE
        )
        failed_fetches = fetch_changes.after.filter("NOT succeeded").drop("succeeded")
        draft.upsert(
            "failed_tenders", failed_fetches, ["tender_id"], scope=fetch_changes.after
        )
        return draft.publish()
