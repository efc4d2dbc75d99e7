"""Incremental updates of the OTIF mart from the receipt stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import ONE_DAY, Period
from spendloom.operators.common.joins import KeySet, lookup, with_match_flag
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.delivery.otif import (
    LINE_INPUT_COLUMNS,
    STRICT_OTIF_RULE,
    OtifRule,
    compute_line_otif,
)
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.receipts import RECEIPT_KEY, get_effective_receipts
from spendloom.plans.merges import replace_affected_rows, sync_table
from spendloom.plans.refresh import update_mart
from spendloom.plans.star_schema import (
    get_release_otif_rule,
    build_release_metadata,
    write_mart,
)
from spendloom.sources.warehouse import DraftRelease, Release, Warehouse
from spendloom.streaming import intake

_LINES_TABLE = "order_lines"
_EXPORT_TABLE = "exported_receipts"
_STATE_TABLE = "receipt_state"


def load_orders(
    warehouse: Warehouse,
    lines: DataFrame,
    exported_receipts: DataFrame,
    as_of: date,
    rule: OtifRule = STRICT_OTIF_RULE,
) -> Release:
    """Load priced order lines into the mart and set its as-of date. The stream must be stopped.

    The first call bootstraps the mart from the one-off `exported_receipts`. Later calls, after each
    order load, recompute only the lines that changed or are affected by the new as-of date. If the
    OTIF rule has changed, all lines are recomputed.
    """
    lines = lines.select(*LINE_INPUT_COLUMNS)
    with warehouse.draft() as draft:
        if _LINES_TABLE in draft:
            start_date, end_date = sorted(
                [date.fromisoformat(draft.position["as_of"]), as_of]
            )
            affected_period = Period(start_date + ONE_DAY, end_date)
            receipts = union_by_name(
                draft[name] for name in (_EXPORT_TABLE, _STATE_TABLE) if name in draft
            )
            affected_dfs = [
                sync_table(draft, _LINES_TABLE, lines, LINE_KEY),
                draft[_LINES_TABLE].filter(
                    affected_period.contains("planned_delivery_date")
                ),
                receipts.filter(affected_period.contains("received_date_msk")),
            ]
            if rule != get_release_otif_rule(draft):
                affected_dfs.append(draft[_LINES_TABLE])
            _recompute_lines(
                draft, KeySet(union_by_name(affected_dfs), LINE_KEY), as_of, rule
            )
        else:
            draft.upsert(_LINES_TABLE, lines, LINE_KEY)
            draft.upsert(
                _EXPORT_TABLE,
                exported_receipts.selectExpr("*", "false AS is_live"),
                RECEIPT_KEY,
            )
            write_mart(
                draft,
                compute_line_otif(
                    draft[_LINES_TABLE], draft[_EXPORT_TABLE], as_of, rule
                ),
            )
        return draft.publish(**build_release_metadata(as_of, rule))


def apply_receipts(draft: DraftRelease, batch: DataFrame) -> None:
    """Apply a micro-batch of deduplicated receipt events to the mart.

    A live receipt supersedes its exported copy. Both its current order line and its previous
    one, whether from the stream or the export, are recomputed.
    """
    merge_result = intake.track_receipts(draft, batch)
    exported_receipts = merge_result.scope.keep(draft[_EXPORT_TABLE])
    flagged_receipts = with_match_flag(
        exported_receipts.drop("is_live"), merge_result.after, ["receipt_id"], "is_live"
    )
    draft.upsert(_EXPORT_TABLE, flagged_receipts, RECEIPT_KEY)
    affected_keys = KeySet(
        union_by_name([merge_result.before, merge_result.after, exported_receipts]),
        LINE_KEY,
    )
    _recompute_lines(
        draft,
        affected_keys,
        date.fromisoformat(draft.position["as_of"]),
        get_release_otif_rule(draft),
    )


def _recompute_lines(
    draft: DraftRelease, affected_keys: KeySet, as_of: date, rule: OtifRule
) -> None:
    """Recompute the affected lines and store unmatched live receipts in `parked_receipts`."""
    lines = affected_keys.keep(draft[_LINES_TABLE])
    receipts = (
        affected_keys.keep(draft[_EXPORT_TABLE]).filter("NOT is_live").drop("is_live")
    )
    if _STATE_TABLE in draft:
        live_receipts = affected_keys.keep(draft[_STATE_TABLE])
        receipts = get_effective_receipts(receipts, live_receipts)
        unmatched_receipts = lookup(live_receipts, lines, LINE_KEY, "left_anti")
        replace_affected_rows(
            draft, "parked_receipts", unmatched_receipts, RECEIPT_KEY, affected_keys
        )
    update_mart(
        draft, compute_line_otif(lines, receipts, as_of, rule), as_of, affected_keys
    )
