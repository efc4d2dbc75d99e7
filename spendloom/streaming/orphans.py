"""Handle receipts that arrive before their order line, since orders are only loaded nightly.

The stream unions two sources: receipt events, and announcement files listing the lines of each
order load. Either source triggers a micro-batch, so an order load releases its parked receipts even
while the receipt topic is idle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import local_time
from spendloom.operators.common.joins import KeySet, lookup
from spendloom.operators.common.rows import DedupRule, union_by_name
from spendloom.operators.model.lines import LINE_KEY
from spendloom.plans.merges import upsert_by_precedence
from spendloom.sources.announcements import stream_announcements
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease
from spendloom.streaming import intake
from spendloom.streaming.events import EVENT_KEY

PARKED_TABLE = "parked_events"
PASSED_TABLE = "passed_events"

_KNOWN_LINES_TABLE = "known_lines"
_FIRST_LOAD_PRECEDENCE = DedupRule(LINE_KEY, ["loaded_at"], last_wins=False)
_LINE_EVENT_KEY = [*LINE_KEY, *EVENT_KEY]


def build_event_and_load_stream(
    messages: DataFrame, announcements_path: str
) -> DataFrame:
    """Union deduplicated events and announced order lines into the `park_and_release` input."""
    announced_lines = stream_announcements(messages.sparkSession, announcements_path)
    return union_by_name(
        [intake.first_arrivals(messages), intake.tagged(announced_lines, "line")]
    )


def park_and_release(draft: DraftRelease, batch: DataFrame) -> None:
    """Route each event to `passed_events` once its line is known, or to `parked_events` until then.

    An event that arrived before its order load stays in `parked_events` as 'released', with the
    load date. Only the parked events of the announced lines are read, and the result is the same
    whichever source is ahead.
    """
    loaded_lines = upsert_by_precedence(
        draft, _KNOWN_LINES_TABLE, intake.of_kind(batch, "line"), _FIRST_LOAD_PRECEDENCE
    ).after
    merge_result = intake.deduplicate(draft, batch)
    pending_events = merge_result.after
    if PARKED_TABLE in draft:
        parked_events = (
            KeySet(loaded_lines, LINE_KEY)
            .keep(draft[PARKED_TABLE])
            .join(pending_events, EVENT_KEY, "left_anti")
        )
        pending_events = pending_events.unionByName(
            parked_events.select(*pending_events.columns)
        )
    enriched_events = materialize(
        lookup(
            pending_events,
            KeySet(pending_events, LINE_KEY).keep(draft[_KNOWN_LINES_TABLE]),
            LINE_KEY,
        )
    )
    is_loaded_on_arrival = (F.col("loaded_at") <= local_time("arrived_at")).eqNullSafe(
        True
    )
    outcome_columns = aliased_columns(
        outcome="if(loaded_at IS NULL, 'parked', 'released')",
        released_on="CAST(loaded_at AS DATE)",
    )
    upsert_scope = union_by_name([merge_result.before, enriched_events])
    draft.upsert(
        PASSED_TABLE,
        enriched_events.filter("loaded_at IS NOT NULL").select(*pending_events.columns),
        _LINE_EVENT_KEY,
        upsert_scope,
    )
    draft.upsert(
        PARKED_TABLE,
        enriched_events.filter(~is_loaded_on_arrival).select(
            *pending_events.columns, *outcome_columns
        ),
        _LINE_EVENT_KEY,
        upsert_scope,
    )
