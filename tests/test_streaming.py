"""Tests for the streaming jobs, covering multiple micro-batches, out-of-order events and restarts.

The payloads are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from spendloom.streaming import events, orphans
from spendloom.streaming.events import CORRECTED
from tests.builders import (
    add_parquet_file,
    make_event,
    make_legacy_message,
    line,
    message,
    make_receipt,
    table,
    values,
)


def make_correction_message(version: int, **overrides) -> dict:
    return message(
        make_event(
            version, receipt_version=version, **{"event_type": CORRECTED} | overrides
        )
    )


def test_validation_errors_list_every_invalid_field(spark):
    cases = [
        (make_event(1, note={"line_no": 0}, reject_reason=None), ""),
        (make_event(1, qty=0.3, qty_accepted=0.1, qty_rejected=0.2), ""),
        (make_event(1, qty_rejected=1), "qty_sum"),
        (make_event(1, qty_received="100"), "qty_received"),
        (
            make_event(1, qty_received=True, qty_rejected=-1),
            "qty_received,qty_rejected",
        ),
        (make_event(1, qty=1.00001), "qty_accepted,qty_received"),
        (make_event(1, qty=10**14), "qty_accepted,qty_received"),
        (make_event(1, line_no=1.5, receipt_version=2**31), "line_no,receipt_version"),
        (make_event(1, schema_version="2", uom_code=12), "schema_version,uom_code"),
        (
            make_event(1, order_id="PO1\n", warehouse_code="wh-01"),
            "order_id,warehouse_code",
        ),
        (make_event(1, occurred_at="2026-02-30T09:00:00Z"), "occurred_at"),
        (make_event(1, produced_at="2026-03-08T12:00:00+03:00"), "produced_at"),
        (
            make_event(1, event_type="receipt-created", item_id=None),
            "event_type,item_id",
        ),
        (json.dumps(make_event(1)) + "}", "json"),
        (json.dumps([make_event(1)]), "json"),
        (None, "json"),
    ]
    parsed_df = events.parse_current_messages(
        table(spark, "wms_messages", [message(p) for p, _ in cases])
    )
    assert [e for _, e in values(parsed_df, "offset_no", "errors")] == [
        e for _, e in cases
    ]
