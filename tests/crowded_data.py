"""Generate synthetic test tables with low-cardinality random values.

Low cardinality makes ties, overlapping ranges and period-boundary values common, whereas they
are rare in the sample data. Some values are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from spendloom.streaming.events import CANCELLED, CORRECTED, CREATED
from tests import builders as make

_DAYS = """2023-12-31 2024-01-01 2025-01-01 2025-07-31 2025-08-01 2025-12-31 2026-01-31 2026-02-01
           2026-03-31 2026-04-01 2026-04-15 2026-05-31 2026-06-30 2026-07-01 2026-07-31 2026-08-01
           2026-08-05 2026-08-06 2026-08-11 2026-08-12 2026-08-13 2026-08-19 2026-08-20""".split()
_CLOCKS = [
    "00:00:00",
    "02:00:00",
    "02:00:01",
    "20:59:59",
    "21:00:00",
    "23:00:00",
    "23:59:59",
]
_QUANTITIES = ["0.1", "0.7", "0.8", "1", "1.0", "1.5", "2", "3"]
_PRICES = ["0", "8.5", "10", "10.00", "11", "11.5", "20", "0.005"]
_STATUSES = ["accepted"] * 4 + ["partially_rejected", "rejected"]
_UNITS = ["PCS", "PCS", "PACK12", "KG"]
_CODES = [f"S{n}" for n in range(12)]
_ITEMS = [f"IT{n}" for n in range(5)]
_TAX_IDS = [f"0{n}" for n in range(25)] + [None, ""]
_ORDERS = [f"PO{n}" for n in range(900)]


class _RandomSampler(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.03 else default

    def moment(self, separator: str = " ") -> str:
        return f"{self.choice(_DAYS)}{separator}{self.choice(_CLOCKS)}"

    def number(self, choices: list[str]) -> str | None:
        return self.mostly(self.choice(choices), None, "", "1,5")


def _generate_extracts(rng: _RandomSampler) -> dict[str, list[dict]]:
    choice = rng.choice
    headers = [
        make.make_header(
            order_id,
            supplier_id=rng.mostly(choice(_CODES), None, "S99"),
            order_dttm_msk=rng.mostly(rng.moment(), None, "2026-02-30 10:00:00"),
            currency=rng.mostly(choice(["RUB"] * 5 + ["USD", "CNY"]), None, "rub"),
            delivery_city=choice(["North", "South", None]),
            order_type=choice(["Плановая", "Срочная", "Аварийная", "срочная", None]),
        )
        for order_id in _ORDERS[10:]
    ]
    lines = [
        make.line(
            choice(_ORDERS),
            rng.mostly(choice("123"), "01", "x", ""),
            item_id=rng.mostly(choice(_ITEMS), None, "it0"),
            qty=rng.number(_QUANTITIES),
            price=rng.number(_PRICES),
            plan_price=rng.number(_PRICES),
            uom_code=rng.mostly(choice(_UNITS), None, "BOX"),
            planned_delivery_date=rng.mostly(
                choice(_DAYS), None, "2026-02-30", "9999-12-31"
            ),
            status=rng.mostly(choice(["active"] * 6 + ["cancelled"]), "Active"),
            updated_at=rng.mostly(rng.moment(), None, "2026-08-06"),
        )
        for _ in range(5000)
    ]
    receipts = [
        make.make_receipt(
            choice(_ORDERS),
            rng.mostly(choice("123"), "02", ""),
            received_at_utc=rng.moment("T")
            + rng.mostly(choice(["Z", "+03:00", "-11:30"]), ""),
            qty_received=rng.number(_QUANTITIES),
            quality_status=rng.mostly(choice(_STATUSES), None, "ok"),
        )
        for _ in range(5000)
    ]
    supplier_cards = [
        make.make_supplier_card(
            supplier_id,
            inn=choice(_TAX_IDS),
            supplier_name=rng.mostly(f"{supplier_id} since {valid_from}", ""),
            reliability_class=rng.mostly(choice("AB"), "D"),
            valid_from=valid_from,
            valid_to=choice([choice(_DAYS), "9999-12-31"]),
            is_current=choice("01"),
        )
        for supplier_id in _CODES
        for valid_from in rng.sample(_DAYS, 4)
    ]
    items = [
        make.make_item(
            item_id,
            category=choice("XY"),
            category_reported="X",
            uom_code=choice(_UNITS),
        )
        for item_id in _ITEMS[1:]
    ]
    fx_rates = [
        make.make_fx_rate(day, choice(["0", None, "1.15", "2", "0.333333"]), currency)
        for currency in ("USD", "CNY", "RUB")
        for day in rng.sample(_DAYS, 12)
    ]
    return make.make_extracts(
        po_headers=headers,
        po_lines=lines + lines[:200],
        receipts=receipts + receipts[:200],
        supplier_cards=supplier_cards,
        item_cards=[*items, make.make_item("it0", uom_code="BOX")],
        fx_rates=fx_rates,
    )


def _generate_message(rng: _RandomSampler) -> dict:
    choice = rng.choice
    order_id = choice(_ORDERS[:40])
    line_no = choice([1, 2, 4])
    qty = choice([0.5, 1, 1.5])
    occurred_at = f"{rng.moment('T')}Z"
    event_no = rng.randrange(300)
    payload = make.make_event(
        event_no,
        qty,
        event_type=choice([CREATED, CORRECTED, CANCELLED]),
        receipt_id=f"RC{rng.randrange(60)}",
        receipt_version=choice([1, 2, 3]),
        order_id=order_id,
        line_no=line_no,
        occurred_at=occurred_at,
        uom_code=choice(_UNITS),
        quality_status=choice(_STATUSES),
    )
    event_id = choice([payload["event_id"], "", None])
    legacy_message = make.make_legacy_message(
        event_id=event_id, order=order_id, line=line_no, qty=qty
    )
    arrived_at = datetime.fromisoformat(rng.moment()).replace(tzinfo=UTC)
    return choice([make.message(payload), legacy_message]) | {
        "arrived_at": arrived_at,
        "partition_no": choice([0, 1]),
    }


def _generate_tender_pages(rng: _RandomSampler) -> list[dict]:
    choice = rng.choice

    def make_tender() -> dict:
        tender_id = choice([*"ABCDEFGHIJKL", None])
        return {"id": tender_id, "status": choice("xxy"), "relevance": rng.random()}

    def make_contract() -> dict:
        return {
            "id": f"C{rng.randrange(40)}",
            "supplierId": choice(_CODES),
            "currency": "RUB",
            "validFrom": choice(_DAYS[:6]),
            "validTo": choice([None, choice(_DAYS)]),
            "updatedAt": choice(
                ["2026-05-01T10:00:00Z", "2026-05-01T13:00:00+03:00", None]
            ),
            "prices": [
                {
                    "itemId": choice(_ITEMS),
                    "uom": choice(_UNITS),
                    "price": choice([0, 10, 11, None]),
                }
                for _ in range(rng.randrange(8))
            ],
        }

    positions = [
        {"pass_no": pass_no, "page_no": page_no}
        for pass_no in (1, 2)
        for page_no in (1, 2)
    ]
    return [
        page
        for run_id in range(1, 25)
        for position in positions
        for page in (
            make.make_tender_page(
                run_id,
                [make_tender(), make_tender()],
                portal=f"p{run_id % 2}",
                total_count=6,
                **position,
            ),
            make.make_tender_page(
                run_id + 100,
                rng.mostly([make_contract()], "["),
                endpoint="contracts",
                **position,
            ),
        )
    ]


def _generate_lot_response(
    rng: _RandomSampler, tender_no: int, run_id: int, attempt_no: int
) -> dict:
    choice = rng.choice
    lots = [
        {
            "lotId": choice(["L1", "L2", None]),
            "itemId": choice(_ITEMS),
            "winnerInn": choice(_TAX_IDS),
            "orderId": choice([None, *_ORDERS[:30]]),
        }
        for _ in range(rng.randrange(4))
    ]
    return {
        "tender_id": f"T{tender_no}",
        "run_id": run_id,
        "attempt_no": attempt_no,
        "fetched_at": make.START_TIME + timedelta(seconds=30 * rng.randrange(4)),
        "http_status": choice([200, 200, 401, 429, 500]),
        "payload": rng.mostly(json.dumps(lots), None, "{}"),
    }


def _generate_price_lists(rng: _RandomSampler) -> tuple[list[dict], list[dict]]:
    sheets, cells = [], []
    for sheet_id in range(40):
        supplier_id = rng.mostly(rng.choice(_CODES), None)
        received_on = date(2025, 1, 1 + sheet_id % 2)
        sheets.append(
            {
                "sheet_id": sheet_id,
                "supplier_id": supplier_id,
                "received_on": received_on,
            }
        )
        rows = [["Product", "Unit", "Price", "Currency", "Valid from", "Valid to"]]
        for _ in range(8):
            column_choices = [
                _ITEMS,
                _UNITS,
                _PRICES,
                ["RUB", "RUB", "USD", "EUR"],
                _DAYS[:12],
                [None, *_DAYS],
            ]
            item_id, *other_values = map(rng.choice, column_choices)
            rows.append([f"Item {item_id}", *other_values])
        cells += make.make_price_list_cells(sheet_id, rows)
    return sheets, cells


def write_dense_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to `output_dir` as Parquet."""
    rng = _RandomSampler(seed)
    choice = rng.choice
    tables = _generate_extracts(rng)
    for i, receipt in enumerate(tables["receipts"][:40]):
        receipt["receipt_id"] = f"RC{i}"
    tables["wms_messages"] = [_generate_message(rng) for _ in range(900)]
    tables["srm_pages"] = _generate_tender_pages(rng)
    tables["srm_lot_responses"] = [
        _generate_lot_response(rng, tender_no, run_id, attempt_no)
        for tender_no in range(60)
        for run_id in (1, 2)
        for attempt_no in (1, 2)
    ]
    tables["supplier_snapshots"] = [
        make.make_supplier_card(
            supplier_id,
            snapshot_date=date(2026, 8, day),
            inn=rng.mostly(None, *_TAX_IDS),
            region=choice(["North", "North", "", None]),
            reliability_class=choice("AAAAD"),
        )
        for supplier_id in [*_CODES, "S99"]
        for day in rng.sample(range(13, 20), 5)
    ]
    tables["finance_docs"] = [
        {
            "doc_id": doc_id,
            "doc_type": choice(["invoice", "payment", "Invoice"]),
            "order_id": choice([None, *_ORDERS[:200]]),
            "line_no": choice([1, 2, 4, None]),
            "posted_on": date(2025, 6, 1),
            "amount": choice([10, 20, -10]),
        }
        for doc_id in range(900)
    ]
    tables["price_list_sheets"], tables["price_list_cells"] = _generate_price_lists(rng)
    for name, rows in tables.items():
        make.add_parquet_file(output_dir, name, rows)
