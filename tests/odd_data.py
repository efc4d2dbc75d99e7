"""Generate a copy of the sample data with synthetic data quality issues for testing.

The copy has nulls in every nullable column, duplicate rows, and hot keys: a third of a table's
rows share one item, supplier or tax ID, and many rows share one order line.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendloom.sources.schemas import SCHEMAS
from tests.builders import add_parquet_file

_NON_NULL_COLUMNS = {
    "po_headers": {"order_id"},
    "po_lines": {"order_id"},
    "receipts": {"receipt_id"},
    "supplier_cards": {"supplier_id", "valid_from"},
    "item_cards": {"item_id"},
    "uom": {"uom_code", "uom_name", "base_uom", "factor_to_base"},
    "fx_rates": {"rate_date", "currency"},
    "supplier_snapshots": {"supplier_id", "snapshot_date"},
    "wms_messages": {"topic", "partition_no", "offset_no", "arrived_at"},
    "srm_pages": {"run_id", "portal", "endpoint", "pass_no", "page_no", "fetched_at"},
    "srm_lot_responses": {
        "tender_id",
        "run_id",
        "attempt_no",
        "fetched_at",
        "http_status",
    },
    "finance_docs": {"doc_id", "doc_type", "posted_on", "amount"},
    "price_list_sheets": {"sheet_id", "received_on"},
    "price_list_cells": {"sheet_id", "row_no", "column_no"},
}
_TABLES_WITHOUT_DUPLICATES = set(
    "po_headers supplier_cards item_cards uom fx_rates price_list_sheets".split()
)


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Inject data quality issues into each source table and write it as two Parquet files."""
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    # Rows that share a key must stay identical, so deduplicate now and add duplicates back below.
    rows_by_table = {
        name: list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for name, table in tables.items()
    }

    due_line = next(
        r
        for r in rows_by_table["po_lines"]
        if "2026-05" in (r["planned_delivery_date"] or "")
    )
    hot_line_key = {"order_id": due_line["order_id"], "line_no": due_line["line_no"]}
    hot_keys = [
        (
            "po_lines",
            {"item_id": due_line["item_id"], "uom_code": due_line["uom_code"]},
            1 / 3,
        ),
        ("po_lines", hot_line_key, 1 / 10),
        ("receipts", hot_line_key, 1 / 5),
        (
            "po_headers",
            {"supplier_id": rows_by_table["supplier_cards"][0]["supplier_id"]},
            1 / 3,
        ),
        ("supplier_snapshots", {"inn": "0000000000"}, 1 / 3),
    ]
    for name, key, fraction in hot_keys:
        for row in rng.sample(
            rows_by_table[name], int(fraction * len(rows_by_table[name]))
        ):
            row.update(key)

    for name, table in tables.items():
        for row in rows_by_table[name]:
            for column in row:
                if column not in _NON_NULL_COLUMNS[name] and rng.random() < 0.02:
                    row[column] = None
        if name not in _TABLES_WITHOUT_DUPLICATES:
            rows_by_table[name] += rng.choices(
                rows_by_table[name][:20], k=len(rows_by_table[name]) // 3
            )
        rng.shuffle(rows_by_table[name])
        for file_rows in (rows_by_table[name][::2], rows_by_table[name][1::2]):
            add_parquet_file(
                target_dir, name, pa.Table.from_pylist(file_rows, table.schema)
            )
