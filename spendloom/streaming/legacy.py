"""Support for the legacy topic until all warehouses have migrated to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import Period, local_date
from spendloom.operators.common.joins import KeySet, lookup
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.receipts import with_local_date, with_running_qty
from spendloom.plans.merges import replace_affected_rows, read_or_empty
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease, Release
from spendloom.streaming import intake
from spendloom.streaming.events import (
    ARRIVAL_ORDER,
    CREATED,
    CURRENT_TOPIC,
    EVENT_KEY,
    EVENT_VALUES,
    LEGACY_TOPIC,
)

OUTCOME_TABLES = {
    "applied": "applied_receipts",
    "held": "held_events",
    "parked": "parked_events",
}


def ingest_legacy_events(
    draft: DraftRelease, batch: DataFrame, lines: DataFrame
) -> None:
    """Deduplicate and store legacy events, then classify each as applied, held or parked.

    The legacy format has no unit of measure. An event is held once its line's running total exceeds
    the plausible limit for the ordered quantity, and parked while its line is unknown. A late event
    changes the running total of subsequent events, so every line affected by the batch is
    reclassified, along with all parked events.
    """
    merge_result = intake.deduplicate(draft, batch, by=LINE_KEY)
    parked_events = read_or_empty(draft, OUTCOME_TABLES["parked"], merge_result.after)
    reclassify_events(
        draft,
        KeySet(
            union_by_name([merge_result.before, merge_result.after, parked_events]),
            LINE_KEY,
        ),
        lines,
    )


def reclassify_events(
    draft: DraftRelease, affected_keys: KeySet, lines: DataFrame
) -> None:
    """Reclassify all stored events of the affected lines as applied, held or parked."""
    ordered_quantities = affected_keys.keep(lines).selectExpr(
        *LINE_KEY, "qty AS qty_ordered"
    )
    outcome_expr = (
        "if(qty_ordered IS NULL, 'parked', if(is_over_limit, 'held', 'applied'))"
    )
    classified_events = materialize(
        lookup(affected_keys.keep(draft["events"]), ordered_quantities, LINE_KEY)
        .transform(with_running_qty, ["received_at_utc", *ARRIVAL_ORDER])
        .transform(with_local_date)
        .withColumn("outcome", F.expr(outcome_expr))
    )
    for outcome, table in OUTCOME_TABLES.items():
        outcome_events = classified_events.filter(f"outcome = '{outcome}'")
        replace_affected_rows(
            draft, table, outcome_events, [*LINE_KEY, *EVENT_KEY], affected_keys
        )


def read_event_outcomes(release: Release) -> DataFrame:
    """Read all events stored by `ingest_legacy_events`, each with its `outcome`."""
    return union_by_name(release[table] for table in OUTCOME_TABLES.values())


def compute_topic_agreement(events: DataFrame, period: Period) -> DataFrame:
    """Reconcile the legacy and current topics for each event id first seen in the period."""
    values_struct = f"struct({', '.join(EVENT_VALUES)})"
    outcome_expr = """CASE WHEN v2 IS NULL THEN 'v1_only' WHEN v1 IS NULL THEN 'v2_only'
                      WHEN v1 = v2 THEN 'same' ELSE 'differs' END"""
    return (
        events.filter("event_id IS NOT NULL")
        .filter(f"topic = '{LEGACY_TOPIC}' OR event_type = '{CREATED}'")
        .groupBy("event_id")
        .agg(
            *aliased_columns(
                first_seen_on=local_date("min(arrived_at)"),
                v1=f"max({values_struct}) FILTER (WHERE topic = '{LEGACY_TOPIC}')",
                v2=f"max({values_struct}) FILTER (WHERE topic = '{CURRENT_TOPIC}')",
            )
        )
        .filter(period.contains("first_seen_on"))
        .select(
            "event_id",
            "first_seen_on",
            *aliased_columns(
                outcome=outcome_expr, v1_qty="v1.qty_received", v2_qty="v2.qty_received"
            ),
        )
    )


def update_topic_agreement(
    draft: DraftRelease, batch: DataFrame, period: Period
) -> None:
    """Update `topic_agreement` for a dual-write period, however late either copy arrives."""
    events_with_id = intake.deduplicate(draft, batch).after.filter(
        "event_id IS NOT NULL"
    )
    matching_events = KeySet(events_with_id, ["identity"]).keep(draft["events"])
    draft.upsert(
        "topic_agreement",
        compute_topic_agreement(matching_events, period),
        ["event_id"],
        scope=events_with_id,
    )
