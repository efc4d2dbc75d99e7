"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

# Columns of the seven purchasing system extracts, in file order. All are strings.
EXTRACT_COLUMNS = {
    "po_headers": "order_id supplier_id order_dttm_msk currency delivery_city order_type".split(),
    "po_lines": (
        "order_id line_no item_id qty price plan_price uom_code planned_delivery_date status "
        "updated_at"
    ).split(),
    "receipts": (
        "receipt_id order_id line_no received_at_utc qty_received quality_status warehouse_code"
    ).split(),
    "supplier_cards": (
        "supplier_id inn supplier_name region reliability_class valid_from valid_to is_current"
    ).split(),
    "item_cards": "item_id item_name category category_reported uom_code".split(),
    "uom": "uom_code uom_name base_uom factor_to_base".split(),
    "fx_rates": "rate_date currency rate_to_rub".split(),
}

# Feeds that arrive already typed.
FEED_SCHEMAS = {
    "supplier_snapshots": (
        "supplier_id STRING, snapshot_date DATE, inn STRING, supplier_name STRING, "
        "region STRING, reliability_class STRING"
    ),
    "wms_messages": (
        "topic STRING, partition_no INT, offset_no BIGINT, arrived_at TIMESTAMP_LTZ, "
        "message_key STRING, payload STRING"
    ),
    "srm_pages": (
        "run_id BIGINT, portal STRING, endpoint STRING, pass_no INT, page_no INT, "
        "fetched_at TIMESTAMP_LTZ, total_count BIGINT, payload STRING"
    ),
    "srm_lot_responses": (
        "tender_id STRING, run_id BIGINT, attempt_no INT, fetched_at TIMESTAMP_LTZ, "
        "http_status INT, payload STRING"
    ),
    "finance_docs": (
        "doc_id BIGINT, doc_type STRING, order_id STRING, line_no INT, posted_on DATE, "
        "amount DECIMAL(18, 2)"
    ),
    "price_list_sheets": "sheet_id BIGINT, supplier_id STRING, received_on DATE",
    "price_list_cells": "sheet_id BIGINT, row_no INT, column_no INT, text STRING",
}

SCHEMAS = {
    name: ", ".join(f"{column} STRING" for column in columns)
    for name, columns in EXTRACT_COLUMNS.items()
} | FEED_SCHEMAS
