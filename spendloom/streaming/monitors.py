"""Metrics that require the current event format, updated incrementally per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import month_of
from spendloom.functions.decimals import rounded_ratio, safe_ratio
from spendloom.operators.common.joins import KeySet, lookup
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.receipts import with_local_date
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.plans.merges import MergeResult, replace_affected_rows, read_or_empty
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease
from spendloom.streaming import intake

_RATE_KEY = [MASTER_ID_COL, "month"]
_QUANTITY_COLUMNS = ["qty_received", "qty_rejected", "qty_accepted_in_partials"]


def _join_active_receipts_to_lines(
    receipt_state: DataFrame, lines: DataFrame
) -> DataFrame:
    """Inner-join non-cancelled receipts to their order lines."""
    active_receipts = receipt_state.filter("NOT is_cancelled")
    return lookup(
        active_receipts,
        KeySet(active_receipts, LINE_KEY).keep(lines),
        LINE_KEY,
        "inner",
    )


def _get_receipts_as_change(draft: DraftRelease, affected_keys: KeySet) -> MergeResult:
    """Wrap the receipts of the affected lines in a `MergeResult` so they are reprocessed."""
    receipt_state = materialize(affected_keys.keep(draft["receipt_state"]))
    return MergeResult(
        receipt_state, receipt_state, KeySet(receipt_state, ["receipt_id"])
    )


def _compute_contributions(receipt_state: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each receipt's contribution to the totals for its master supplier and month."""
    return with_local_date(
        _join_active_receipts_to_lines(
            receipt_state, lines.select(*LINE_KEY, MASTER_ID_COL)
        )
    ).select(
        "receipt_id",
        MASTER_ID_COL,
        month_of("received_date_msk"),
        "qty_received",
        "qty_rejected",
        *aliased_columns(
            receipts="1L",
            qty_accepted_in_partials="if(quality_status = 'partially_rejected', qty_accepted, 0)",
        ),
    )


def _aggregate_reject_rates(contributions: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"CAST(sum({name}) AS DECIMAL(28, 4))" for name in _QUANTITY_COLUMNS
    }
    return (
        contributions.groupBy(*_RATE_KEY)
        .agg(*aliased_columns(receipts="sum(receipts)", **sum_exprs))
        .filter("receipts > 0")
        .withColumn("reject_rate", safe_ratio("qty_rejected", "qty_received"))
    )


def update_reject_rates(
    draft: DraftRelease, batch: DataFrame, lines: DataFrame
) -> None:
    """Incrementally update `reject_rates` per master supplier and month.

    Rates are exact because events split partial rejects into accepted and rejected quantities.
    Each receipt's contribution is stored. A correction retracts it and adds the new one, so a
    large supplier's month never has to be re-aggregated from its receipts.
    """
    _upsert_reject_rates(draft, intake.track_receipts(draft, batch), lines)


def refresh_reject_rates_for_lines(
    draft: DraftRelease, affected_keys: KeySet, lines: DataFrame
) -> None:
    """Refresh reject rates for lines that were added, deleted or changed master supplier."""
    _upsert_reject_rates(draft, _get_receipts_as_change(draft, affected_keys), lines)


def _upsert_reject_rates(
    draft: DraftRelease, receipt_changes: MergeResult, lines: DataFrame
) -> None:
    new_contributions = materialize(
        _compute_contributions(receipt_changes.after, lines)
    )
    merge_result = replace_affected_rows(
        draft, "contributions", new_contributions, ["receipt_id"], receipt_changes.scope
    )
    retractions = merge_result.before.withColumns(
        {c: -F.col(c) for c in ("receipts", *_QUANTITY_COLUMNS)}
    )
    affected_groups = merge_result.touched(_RATE_KEY)
    existing_totals = affected_groups.keep(
        read_or_empty(draft, "reject_rates", like=new_contributions)
    )
    rates = _aggregate_reject_rates(
        union_by_name([existing_totals, retractions, new_contributions])
    )
    draft.upsert("reject_rates", rates, _RATE_KEY, scope=affected_groups.rows)


def find_line_mismatches(
    receipt_state: DataFrame, lines: DataFrame, units: DataFrame
) -> DataFrame:
    """Find receipts whose item or unit differs from their line's, with the quantity converted."""

    def get_unit_factors(prefix: str) -> DataFrame:
        factors = units.select("uom_code", "base_uom", "factor_to_base")
        return factors.toDF(f"{prefix}_uom", f"{prefix}_base", f"{prefix}_factor")

    order_lines = lines.selectExpr(
        *LINE_KEY, "item_id AS ordered_item_id", "uom_code AS ordered_uom"
    )
    converted_qty = rounded_ratio(
        "qty_received * received_factor", "ordered_factor", 28, 4
    )
    return (
        _join_active_receipts_to_lines(receipt_state, order_lines)
        .withColumnsRenamed({"item_id": "received_item_id", "uom_code": "received_uom"})
        .join(get_unit_factors("ordered"), "ordered_uom", "left")
        .join(get_unit_factors("received"), "received_uom", "left")
        .select(
            "receipt_id",
            *LINE_KEY,
            "ordered_item_id",
            "received_item_id",
            "ordered_uom",
            "received_uom",
            *aliased_columns(
                item_differs="received_item_id != ordered_item_id",
                unit_differs="received_uom != ordered_uom",
                qty_in_line_unit=F.when(
                    F.expr("received_base = ordered_base"), converted_qty
                ),
            ),
        )
        .filter("item_differs OR unit_differs")
    )


def update_line_mismatches(
    draft: DraftRelease, batch: DataFrame, lines: DataFrame, units: DataFrame
) -> None:
    """Update `line_mismatches`, deleting rows whose mismatch a correction has resolved."""
    _upsert_line_mismatches(draft, intake.track_receipts(draft, batch), lines, units)


def refresh_mismatches_for_lines(
    draft: DraftRelease, affected_keys: KeySet, lines: DataFrame, units: DataFrame
) -> None:
    """Refresh mismatches for lines that were added, updated or deleted."""
    _upsert_line_mismatches(
        draft, _get_receipts_as_change(draft, affected_keys), lines, units
    )


def _upsert_line_mismatches(
    draft: DraftRelease,
    receipt_changes: MergeResult,
    lines: DataFrame,
    units: DataFrame,
) -> None:
    mismatches = find_line_mismatches(receipt_changes.after, lines, units)
    draft.upsert(
        "line_mismatches", mismatches, ["receipt_id"], scope=receipt_changes.before
    )
