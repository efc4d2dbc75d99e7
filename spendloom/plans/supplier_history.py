"""Maintain the SCD Type 2 supplier history from nightly snapshots of the supplier directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.operators.model import suppliers
from spendloom.plans.merges import append_new_rows
from spendloom.sources.warehouse import Release, Warehouse

SUPPLIER_HISTORY_TABLE = "supplier_history"


def merge_snapshots(
    warehouse: Warehouse, cards: DataFrame, snapshots: DataFrame
) -> Release:
    """Merge one or more nightly snapshots into `supplier_history`.

    The first run seeds the table from the typed supplier cards. Invalid snapshot rows are
    quarantined in `unusable_snapshot_rows`.
    """
    valid_rows, invalid_rows = suppliers.split_snapshots(snapshots)
    with warehouse.draft() as draft:
        if SUPPLIER_HISTORY_TABLE not in draft:
            draft.replace(SUPPLIER_HISTORY_TABLE, suppliers.filter_valid_cards(cards))
        append_new_rows(draft, "unusable_snapshot_rows", invalid_rows)
        draft.upsert(
            SUPPLIER_HISTORY_TABLE,
            suppliers.compute_scd2_changes(draft[SUPPLIER_HISTORY_TABLE], valid_rows),
            suppliers.SUPPLIER_CARD_KEY,
        )
        return draft.publish()
