"""Builders for small test input tables. All names, codes and tax ids are fictional.

Each row builder defaults to a valid row, so a test overrides only the fields it cares about.
"""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom import Model, Settings
from spendloom.sources.schemas import EXTRACT_COLUMNS, SCHEMAS
from spendloom.streaming.events import CREATED, CURRENT_TOPIC, LEGACY_TOPIC

START_TIME = datetime(2026, 7, 2, 9, tzinfo=UTC)

_id_counter = count(1)


def make_header(order_id="PO1", **values) -> dict:
    return {
        "order_id": order_id,
        "supplier_id": "S1",
        "order_dttm_msk": "2026-03-03 10:00:00",
        "currency": "RUB",
        "delivery_city": "North",
        "order_type": "Плановая",
    } | values


def line(order_id="PO1", line_no="1", **values) -> dict:
    return {
        "order_id": order_id,
        "line_no": str(line_no),
        "item_id": "IT1",
        "qty": "100",
        "price": "10",
        "plan_price": "10",
        "uom_code": "PCS",
        "planned_delivery_date": "2026-03-10",
        "status": "active",
        "updated_at": "2026-03-03 11:00:00",
    } | values


def make_receipt(order_id="PO1", line_no="1", **values) -> dict:
    return {
        "receipt_id": f"RC{next(_id_counter):06d}",
        "order_id": order_id,
        "line_no": str(line_no),
        "received_at_utc": "2026-03-08T09:00:00Z",
        "qty_received": "100",
        "quality_status": "accepted",
        "warehouse_code": "WH-01",
    } | values


def make_supplier_card(supplier_id="S1", **values) -> dict:
    return {
        "supplier_id": supplier_id,
        "inn": f"tax-{supplier_id}",
        "supplier_name": f"Supplier {supplier_id}",
        "region": "North",
        "reliability_class": "A",
        "valid_from": "2020-01-01",
        "valid_to": "9999-12-31",
        "is_current": "1",
    } | values


def make_item(item_id="IT1", **values) -> dict:
    return {
        "item_id": item_id,
        "item_name": f"Item {item_id}",
        "category": "Tools",
        "category_reported": "Tools",
        "uom_code": "PCS",
    } | values


def make_fx_rate(rate_date: str, rate_to_rub: str | None, currency="USD") -> dict:
    return {"rate_date": rate_date, "currency": currency, "rate_to_rub": rate_to_rub}


UOM_ROWS = [
    {
        "uom_code": code,
        "uom_name": code.lower(),
        "base_uom": base,
        "factor_to_base": factor,
    }
    for code, base, factor in [
        ("PCS", "PCS", "1"),
        ("PACK12", "PCS", "12"),
        ("KG", "KG", "1"),
        ("TON", "KG", "1000"),
    ]
]


def message(payload: dict | str | None, topic=CURRENT_TOPIC, minute=0) -> dict:
    """Build a message with a unique offset that arrives `minute` minutes after `START_TIME`."""
    return {
        "topic": topic,
        "partition_no": 0,
        "offset_no": next(_id_counter),
        "arrived_at": START_TIME + timedelta(minutes=minute),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_event(event_no: int, qty=100, **values) -> dict:
    """Build a current-format payload whose `event_id` is derived from `event_no`."""
    return {
        "event_id": str(uuid.UUID(int=event_no)),
        "event_type": CREATED,
        "schema_version": 2,
        "occurred_at": "2026-03-08T09:00:00Z",
        "produced_at": "2026-03-08T09:00:01.5Z",
        "receipt_id": "RC-A",
        "receipt_version": 1,
        "warehouse_code": "WH-01",
        "order_id": "PO1",
        "line_no": 1,
        "item_id": "IT1",
        "uom_code": "PCS",
        "qty_received": qty,
        "qty_accepted": qty,
        "qty_rejected": 0,
        "quality_status": "accepted",
    } | values


def make_legacy_message(minute=0, **values) -> dict:
    payload = {
        "ts": "2026-03-08T09:00:00Z",
        "order": "PO1",
        "line": 1,
        "qty": 100,
        "status": "accepted",
        "warehouse": "WH-01",
    }
    return message(payload | values, LEGACY_TOPIC, minute)


def make_tender_page(run_id: int, records: list | str | None, **values) -> dict:
    """Build a page of tenders whose `total_count` defaults to its number of records."""
    return {
        "run_id": run_id,
        "portal": "portal",
        "endpoint": "tenders",
        "pass_no": 1,
        "page_no": 1,
        "fetched_at": START_TIME + timedelta(days=run_id),
        "total_count": len(records) if isinstance(records, list) else None,
        "payload": json.dumps(records) if isinstance(records, list) else records,
    } | values


def make_price_list_cells(sheet_id: int, rows: list[list[str | None]]) -> list[dict]:
    """Flatten the rows of a price list into one record per cell."""
    return [
        {"sheet_id": sheet_id, "row_no": row_no, "column_no": column_no, "text": text}
        for row_no, row in enumerate(rows, start=1)
        for column_no, text in enumerate(row, start=1)
    ]


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(column_names, row)) for row in rows]), schema
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def add_parquet_file(folder: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Atomically add a Parquet file to the named input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(SCHEMAS[name], rows)
    )
    pq.write_table(arrow_table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"part-{next(_id_counter):06d}.parquet"
    )


def make_extracts(**tables: list[dict]) -> dict[str, list[dict]]:
    """Build rows for all seven extracts, with valid headers, suppliers and items by default."""
    lines = tables.get("po_lines", [line()])
    headers = tables.get(
        "po_headers",
        [make_header(order_id) for order_id in {row["order_id"] for row in lines}],
    )
    defaults = {
        "po_lines": lines,
        "po_headers": headers,
        "supplier_cards": [
            make_supplier_card(supplier_id)
            for supplier_id in {row["supplier_id"] for row in headers}
        ],
        "item_cards": [make_item()],
        "uom": UOM_ROWS,
    }
    return {name: [] for name in EXTRACT_COLUMNS} | defaults | tables


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the `make_extracts` tables, plus any others given, to an input folder."""
    for name, rows in make_extracts(**tables).items():
        add_parquet_file(folder, name, rows)
    return str(folder)


def build_test_model(
    spark: SparkSession, settings: Settings = Settings(), **tables: list[dict]
) -> Model:
    """Build a `Model` from the `make_extracts` tables."""
    rows_by_table = make_extracts(**tables)
    return Model(
        {name: table(spark, name, rows_by_table[name]) for name in rows_by_table},
        settings,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or expressions as sorted tuples, or as scalars for a single column."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
