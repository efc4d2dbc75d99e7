"""Tests that a fixed incremental load reads about as much data when the synthetic history grows 10x."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from spendloom.operators.common.joins import KeySet
from spendloom.session import MAX_LISTED_KEYS
from spendloom.sources.layout import LOOKUP_WRITE_OPTIONS
from spendloom.streaming.events import CORRECTED
from tests.builders import (
    add_parquet_file,
    make_event,
    line,
    message,
    make_receipt,
    values,
    write_input_tables,
)
from tests.metrics import measured

SHORT, LONG = 10_000, 100_000
OLD_RECEIPT_NUMBER = 4321
PAGE_ROW_LIMIT = LOOKUP_WRITE_OPTIONS["parquet.page.row.count.limit"]


def add_message_history(folder: Path, num_messages: int) -> None:
    events = (
        make_event(n, receipt_id=f"RC{n:06d}", order_id=f"PO{n:06d}")
        for n in range(num_messages)
    )
    add_parquet_file(folder, "wms_messages", [message(payload) for payload in events])


def make_old_receipt_correction() -> dict:
    overrides = {
        "event_type": CORRECTED,
        "receipt_version": 2,
        "order_id": f"PO{OLD_RECEIPT_NUMBER:06d}",
    }
    return message(
        make_event(10**9, qty=7, receipt_id=f"RC{OLD_RECEIPT_NUMBER:06d}", **overrides),
        minute=10**5,
    )


def write_orders(folder: Path, num_orders: int) -> str:
    order_ids = [f"PO{n:06d}" for n in range(num_orders)]
    receipts = [
        make_receipt(order_id, receipt_id=f"RC{order_id[2:]}") for order_id in order_ids
    ]
    return write_input_tables(
        folder, po_lines=[line(order_id) for order_id in order_ids], receipts=receipts
    )


def corrupt_files_preserving_metadata(folder: Path) -> None:
    """Zero out each Parquet part file, preserving its size and timestamps, so that reading it fails."""
    for file in folder.glob("*/part-*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_key_filter_skips_most_history_with_few_old_and_many_recent_keys(
    spark, warehouse
):
    keys_df = spark.range(LONG).selectExpr("format_string('K%06d', id) AS key", "id")
    with warehouse.draft() as draft:
        draft.upsert("history", keys_df.repartition(2), ["key"])
        history_df = draft.publish()["history"]
    target_ids = [7, OLD_RECEIPT_NUMBER, *range(LONG - 3 * MAX_LISTED_KEYS, LONG)]
    batch_keys = KeySet(keys_df.filter(keys_df.id.isin(target_ids)), ["key"])
    with measured(spark) as metrics:
        assert values(batch_keys.keep(history_df), "id") == target_ids
    assert metrics.records_read < LONG / 10
    file, *_ = Path(warehouse.folder.path).glob("tables/history/*/*.parquet")
    assert pq.read_table(file)["key"].to_pylist() == sorted(
        pq.read_table(file)["key"].to_pylist()
    )
