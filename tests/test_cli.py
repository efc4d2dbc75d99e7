"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from spendloom import Warehouse
from spendloom.cli import QUERIES, main
from tests.builders import (
    add_parquet_file,
    make_event,
    make_extracts,
    line,
    message,
    values,
)


def read_exported_rows(export_dir: str) -> list[list[str]]:
    """Return the header of a CSV export followed by its data rows, in part file order."""
    parts = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *(row for part in parts for row in part[1:])]


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    for name, rows in make_extracts().items():
        add_parquet_file(tmp_path / "in", name, rows)
    return ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]


def test_refresh_fails_when_quality_gate_fails(spark, tmp_path, folders, capsys):
    assert main(["refresh", *folders, "--run-at", "2026-03-20 02:00"]) == 0
    unknown_uom_line = line(line_no=2, uom_code="BOX", updated_at="2026-03-20 12:00:00")
    add_parquet_file(tmp_path / "in", "po_lines", [unknown_uom_line])
    assert main(["refresh", *folders, "--run-at", "2026-03-21 02:00"]) == 1
    assert "Failed turnover: 0.5" in capsys.readouterr().err
    assert main(["report", *folders[2:], "--now", "2026-03-21 07:00"]) == 0
    assert (
        "orders is stale: the newest data is of 2026-03-03 11:00:00"
        in capsys.readouterr().err
    )


def test_load_lines_writes_tables_to_output_dir(spark, tmp_path, folders):
    assert main(["load-lines", *folders, "--run-at", "2026-03-03T23:00Z"]) == 0
    release = Warehouse(spark, str(tmp_path / "out" / "order_lines")).current()
    assert values(release["current_lines"], "order_id", "day(loaded_on)") == [
        ("PO1", 4)
    ]


def test_park_forwards_only_events_for_loaded_lines(spark, tmp_path, folders):
    add_parquet_file(
        tmp_path / "in",
        "wms_messages",
        [message(make_event(1)), message(make_event(2, line_no=2))],
    )
    assert main(["load-lines", *folders, "--run-at", "2026-07-01 02:00"]) == 0
    assert main(["park", *folders]) == 0
    release = Warehouse(spark, str(tmp_path / "out" / "parked_events")).current()
    assert [
        values(release[n], "line_no") for n in ("passed_events", "parked_events")
    ] == [[1], [2]]


def test_stream_applies_pending_messages_to_mart(spark, tmp_path, folders):
    add_parquet_file(tmp_path / "in", "wms_messages", [message(make_event(1))])
    assert main(["stream", *folders]) == 0
    release = Warehouse(spark, str(tmp_path / "out" / "live_otif_mart")).current()
    assert values(release["mart_otif_line"], "is_otif") == [True]


@pytest.mark.parametrize(
    "as_of, days_overdue", [("2026-03-15", ["5"]), ("2026-03-10", [])]
)
def test_run_exports_query_result_with_header(folders, capsys, as_of, days_overdue):
    assert main(["run", "overdue_lines", *folders, "--as-of", as_of]) == 0
    header, *rows = read_exported_rows(capsys.readouterr().out.strip())
    assert [row[header.index("days_overdue")] for row in rows] == days_overdue


def test_settings_file_overrides_defaults(tmp_path, folders, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "as_of = 2026-04-02\nmin_deliveries = 1\nsuspect_currencies = []\n"
    )
    assert main(["run", "otif_report", *folders, "--settings", str(settings_path)]) == 0
    header, *rows = read_exported_rows(capsys.readouterr().out.strip())
    months = [row[header.index("month")] for row in rows]
    assert (months[0], months[-1]) == ("2025-10", "2026-03")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
