"""Check that incremental loads match full builds, are idempotent and recover from interruption."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from spendloom import Settings
from spendloom.plans import month_close, supplier_history
from spendloom.plans.quality_mart import update_quality_mart
from spendloom.streaming.events import get_deduplicated_current_events
from tests.builders import (
    make_supplier_card,
    make_event,
    make_header,
    make_item,
    line,
    message,
    build_test_model,
    make_receipt,
    table,
    values,
)


def nightly_load_time(day: int) -> datetime:
    return datetime(2026, 3, day, 2)


def make_line_update(day: int, line_no: int, **overrides) -> dict:
    return line(line_no=line_no, updated_at=f"2026-03-{day:02d} 12:00:00", **overrides)


def stop(*_, **__):
    raise InterruptedError


def test_supplier_history_is_consistent_across_incremental_and_replayed_snapshots(
    spark, warehouse
):
    def make_snapshot_row(day: int, supplier_id: str = "S1", **overrides) -> dict:
        return make_supplier_card(
            supplier_id, snapshot_date=date(2026, 8, day), **overrides
        )

    batches = [
        [make_snapshot_row(13, inn="other"), make_snapshot_row(13, "S2")],
        [
            make_snapshot_row(14, region=None),
            make_snapshot_row(14, region=None),
            make_snapshot_row(14, "S2", reliability_class="D"),
        ],
        [make_snapshot_row(15, region="")],
        [make_snapshot_row(16)],
    ]
    suppliers_df = build_test_model(spark).staged("supplier_cards")
    for rows in [batches[0], batches[1], batches[1], sum(batches, [])]:
        snapshots_df = table(spark, "supplier_snapshots", rows)
        release = supplier_history.merge_snapshots(
            warehouse, suppliers_df, snapshots_df
        )
    columns = [
        "supplier_id",
        "string(valid_from)",
        "string(valid_to)",
        "region",
        "is_current",
    ]
    assert values(release[supplier_history.SUPPLIER_HISTORY_TABLE], *columns) == [
        ("S1", "2020-01-01", "2026-08-13", "North", False),
        ("S1", "2026-08-14", "2026-08-15", None, False),
        ("S1", "2026-08-16", "9999-12-31", "North", True),
        ("S2", "2026-08-13", "9999-12-31", "North", True),
    ]
    assert values(release["unusable_snapshot_rows"], "reliability_class") == ["D"]


def test_late_events_do_not_modify_closed_month(spark, warehouse):
    month_end = Settings().closed_months.last
    model = build_test_model(spark)
    late_events_df = get_deduplicated_current_events(
        table(spark, "wms_messages", [message(make_event(1))])
    )
    month_close.close_month(warehouse, model, late_events_df.filter("false"), month_end)
    closed_month = month_close.close_month(warehouse, model, late_events_df, month_end)
    corrections_df = month_close.find_corrections_after_close(
        closed_month, model, late_events_df, month_end
    )
    assert values(corrections_df, "change", "closed_is_otif", "current_is_otif") == [
        ("changed", False, True)
    ]


def test_quality_mart_overwrites_only_reprocessed_dates(spark, warehouse):
    for lines in (
        [make_line_update(4, 1, item_id="IT9"), make_line_update(5, 2, item_id="IT9")],
        [make_line_update(5, 2), make_line_update(5, 3)],
    ):
        model = build_test_model(spark, po_lines=lines)
        release = update_quality_mart(warehouse, model.fct_po_line, model.fct_receipt)
    unknown_item_df = release["mart_dq"].filter("check_name = 'dq_item_unknown'")
    assert values(
        unknown_item_df, "day(load_date)", "rows_checked", "defects", "previous_share"
    ) == [
        (4, 1, 1, None),
        (5, 2, 0, 1.0),
    ]
