"""Check that an incremental run over existing output matches a full run after any input change."""

from __future__ import annotations
from dataclasses import replace
from datetime import date

import pytest

from spendloom import Settings, Warehouse
from spendloom.cli import main
from spendloom.queries.output import NIGHTLY_MODEL_JOB
from tests.builders import (
    add_parquet_file,
    make_supplier_card,
    make_event,
    make_header,
    make_legacy_message,
    line,
    message,
    make_receipt,
    values,
    write_input_tables,
)

YESTERDAY = Settings(as_of=date(2026, 8, 11))
TODAY = Settings()


@pytest.fixture(scope="module")
def days(tmp_path_factory) -> tuple[str, str]:
    """Write two days of inputs and return their paths. No changed row has a recent timestamp."""
    base_dir = tmp_path_factory.mktemp("days")
    filler_lines = [line(line_no=n, price="1000") for n in range(10, 200)]
    unchanged, corrected, deleted, reassigned, orphan = (
        make_receipt(line_no=n) for n in (1, 2, 3, 10, 5)
    )
    messages = [
        message(make_event(1, uom_code="PACK12")),
        message(make_event(2, receipt_id="RC-B", line_no=5, item_id="IT2")),
        message(make_event(3, receipt_id="RC-C", order_id="PO2")),
        make_legacy_message(line=5),
        make_legacy_message(qty=140),
    ]
    shared_tables = {
        "wms_messages": messages,
        "supplier_cards": [make_supplier_card(), make_supplier_card("S2")],
    }
    first_day_dir = write_input_tables(
        base_dir / "first",
        po_headers=[make_header(), make_header("PO2")],
        po_lines=[
            *filler_lines,
            *(line(line_no=n) for n in (1, 2, 3, 4, "x")),
            line("PO2"),
        ],
        receipts=[
            unchanged,
            corrected,
            deleted,
            reassigned,
            orphan,
            make_receipt(None),
        ],
        **shared_tables,
    )
    second_day_dir = write_input_tables(
        base_dir / "second",
        po_headers=[make_header(), make_header("PO2", supplier_id="S2")],
        po_lines=[
            *filler_lines,
            *(line(line_no=n) for n in (1, 2, 3, 4, 5)),
            line(qty="90", uom_code="PACK12", updated_at="2026-03-04 10:00:00"),
            line("PO2"),
        ],
        receipts=[
            unchanged,
            corrected | {"quality_status": "rejected"},
            reassigned | {"line_no": "11"},
            orphan,
            make_receipt(line_no=4),
            make_receipt(line_no="y"),
        ],
        **shared_tables,
    )
    return first_day_dir, second_day_dir


def test_live_receipt_is_published_to_fact_after_its_line_is_loaded(spark, tmp_path):
    def run_live(now: str):
        assert (
            main(
                ["live", *io_args, "--now", now, "--settings", f"{tmp_path}/rule.toml"]
            )
            == 0
        )
        return Warehouse(spark, str(tmp_path / "out" / NIGHTLY_MODEL_JOB)).current()

    (tmp_path / "rule.toml").write_text("[otif_rule]\ntolerance_days = 1\n")
    late_line = line(line_no=2, updated_at="2026-07-02 15:00:00")
    input_dir = write_input_tables(
        tmp_path / "in",
        po_lines=[line(), late_line],
        receipts=[make_receipt(receipt_id="RC-A")],
    )
    io_args = ["--input", input_dir, "--output", str(tmp_path / "out")]
    one_day_late_message = message(
        make_event(1, line_no=2, occurred_at="2026-03-11T09:00:00Z")
    )
    add_parquet_file(tmp_path / "in", "wms_messages", [one_day_late_message])
    release = run_live("2026-07-02 12:00")
    assert values(release["parked_receipts"], "receipt_id") == ["RC-A"]
    assert values(release["mart_otif_line"], "is_otif", "as_of_date") == [
        (False, date(2026, 7, 1))
    ]

    release = run_live("2026-07-03 02:00")
    assert values(release["fct_receipt"], "receipt_id", "line_no") == [("RC-A", 2)]
    assert release["parked_receipts"].isEmpty()
    otif_rows = values(
        release["mart_otif_line"], "line_no", "is_otif", "day(as_of_date)"
    )
    assert otif_rows == [(1, False, 2), (2, True, 2)]
