"""Example-based tests for the dimension and fact tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from spendloom.functions.dates import Period
from spendloom.operators.model import lines
from spendloom.operators.model.items import STUB_CATEGORY
from tests.builders import (
    make_supplier_card,
    make_header,
    make_item,
    line,
    build_test_model,
    make_fx_rate,
    make_receipt,
    values,
)


def test_master_supplier_is_oldest_supplier_id_per_tax_id(spark):
    model = build_test_model(
        spark,
        supplier_cards=[
            make_supplier_card(
                "S1", inn="007", valid_from="2023-01-01", reliability_class="C"
            ),
            make_supplier_card("S2", inn="007"),
            make_supplier_card("S3", inn="007"),
            make_supplier_card("S4", inn="7"),
            make_supplier_card("S5", inn=""),
            make_supplier_card("S6", inn=None),
            make_supplier_card(
                "S7", inn="007", valid_from="2019-01-01", reliability_class="a"
            ),
        ],
    )
    assert values(
        model.map_supplier_master, "supplier_id", "master_supplier_id", "match_rule"
    ) == [
        ("S1", "S2", "inn"),
        ("S2", "S2", "self"),
        ("S3", "S2", "inn"),
        ("S4", "S4", "self"),
        ("S5", "S5", "self"),
        ("S6", "S6", "self"),
    ]
    assert set(values(model.dim_supplier, "reliability_class")) == {"A"}


def test_line_joins_supplier_version_effective_on_order_date(spark):
    order_dates = {"PO1": "2024-08-21", "PO2": "2024-08-22", "PO3": "2024-01-05"}
    model = build_test_model(
        spark,
        po_lines=[line(order_id) for order_id in order_dates],
        po_headers=[
            make_header(order_id, order_dttm_msk=f"{day} 23:59:59")
            for order_id, day in order_dates.items()
        ],
        supplier_cards=[
            make_supplier_card(
                valid_from="2024-02-01", valid_to="2024-08-21", reliability_class="C"
            ),
            make_supplier_card(valid_from="2024-08-22"),
        ],
    )
    joined_df = model.fct_po_line.join(model.dim_supplier, "supplier_sk", "left")
    assert values(
        joined_df, "order_id", "reliability_class", "dq_supplier_scd_gap"
    ) == [
        ("PO1", "C", False),
        ("PO2", "A", False),
        ("PO3", None, True),
    ]


def test_forward_fills_last_valid_fx_rate(spark):
    fx_rates = [
        make_fx_rate("2023-12-29", "90"),
        make_fx_rate("2024-01-02", "0"),
        make_fx_rate("2024-01-03", "91.5"),
        make_fx_rate("2024-01-03", "99", "EUR"),
        make_fx_rate("2024-01-01", "2", "RUB"),
    ]
    daily_rates_df = build_test_model(spark, fx_rates=fx_rates).fx_rate_daily.filter(
        "rate_date <= '2024-01-03'"
    )
    assert values(
        daily_rates_df,
        "currency",
        "day(rate_date)",
        "rate_to_rub",
        "day(source_rate_date)",
    ) == [
        ("EUR", 3, 99, 3),
        *(("RUB", day, 1, day) for day in (1, 2, 3)),
        ("USD", 1, 90, 29),
        ("USD", 2, 90, 29),
        ("USD", 3, Decimal("91.5"), 3),
    ]


def test_line_versions_are_deduplicated_after_casting_and_exclude_invalid_rows(spark):
    model = build_test_model(
        spark,
        po_lines=[
            line(qty="7.5"),
            line(qty="7.5000", line_no="01"),
            line(qty="8", updated_at="2026-03-04 00:00:00", plan_price=None),
            line(qty="8", updated_at="2026-03-04 00:00:00"),
            line(qty="0", updated_at="2026-03-05 00:00:00"),
        ],
    )
    assert values(model.latest_lines, "qty", "plan_price", "version_cnt") == [
        (8, 10, 3)
    ]
    history_df = lines.build_version_history(model.valid_line_rows)
    assert values(history_df, "version_no", "changed_fields") == [
        (1, None),
        (2, "qty,plan_price"),
        (3, "plan_price"),
    ]
    as_of_df = lines.get_lines_as_of(model.valid_line_rows, datetime(2026, 3, 3, 11))
    assert values(as_of_df, "qty", "version_cnt", "edited_later") == [
        (Decimal("7.5"), 1, True)
    ]


def test_period_filter_does_not_return_superseded_versions(spark):
    postponed_line = line(
        planned_delivery_date="2026-09-01", updated_at="2026-03-09 00:00:00"
    )
    march = Period(date(2026, 3, 1), date(2026, 3, 31))
    model = build_test_model(spark, po_lines=[line(), postponed_line]).planned_in(march)
    assert values(model.lines, "planned_delivery_date") == [date(2026, 9, 1)]


def test_base_unit_conversion_requires_item_with_matching_base_unit(spark):
    model = build_test_model(
        spark,
        po_headers=[make_header(currency="USD")],
        fx_rates=[make_fx_rate("2026-02-27", "80.5")],
        item_cards=[make_item(uom_code="KG")],
        po_lines=[
            line(line_no=1, uom_code="TON", qty="1.5", price="7"),
            line(line_no=2, uom_code="PCS"),
            line(line_no=3, item_id="it1"),
        ],
    )
    columns = ["line_no", "amount_rub", "qty_base", "price_per_base_rub"]
    assert values(
        model.fct_po_line, *columns, "dq_uom_incompatible", "dq_item_unknown"
    ) == [
        (1, Decimal("845.25"), 1500, Decimal("0.5635"), False, False),
        (2, 80500, None, None, True, False),
        (3, 80500, None, None, True, True),
    ]
    assert values(model.dim_item, "item_id", "category") == [
        ("IT1", "Tools"),
        ("it1", STUB_CATEGORY),
    ]


def test_decimal_overflow_yields_null_instead_of_failing(spark):
    huge_value = "9" * 14
    model = build_test_model(
        spark, po_lines=[line(qty=huge_value, price=huge_value, uom_code="PACK12")]
    )
    assert values(model.fct_po_line, "amount_rub", "qty_base") == [(None, None)]


def test_fact_rejects_report_first_rejection_reason(spark):
    model = build_test_model(
        spark,
        po_lines=[
            line(),
            line(status="Active"),
            line("PO2", uom_code="BOX"),
            line("PO3", uom_code="BOX"),
            line(line_no=2, item_id="IT2", uom_code="BOX"),
            line("PO4", uom_code="BOX"),
            line("PO4", line_no=2),
        ],
        po_headers=[
            make_header(),
            make_header("PO3", supplier_id="S9"),
            make_header("PO4", currency="rub"),
        ],
        supplier_cards=[make_supplier_card()],
        item_cards=[make_item(), make_item("IT2", category="")],
        receipts=[make_receipt(), make_receipt(qty_received="-1"), make_receipt("PO2")],
    )
    assert values(model.fact_rejects, "order_id", "line_no", "reason") == [
        ("PO1", 1, "invalid_line_row"),
        ("PO1", 1, "invalid_receipt"),
        ("PO1", 2, "unusable_item"),
        ("PO2", 1, "no_header"),
        ("PO2", 1, "no_line"),
        ("PO3", 1, "unknown_supplier"),
        ("PO4", 1, "unknown_unit"),
        ("PO4", 2, "no_rate"),
    ]


def test_receipt_before_order_flag_uses_moscow_time(spark):
    timestamps = [
        "2026-03-03T06:59:59Z",
        "2026-03-03T07:00:00Z",
        "2026-03-04T02:00:00+05:00",
    ]
    model = build_test_model(
        spark, receipts=[make_receipt(received_at_utc=ts) for ts in timestamps]
    )
    assert values(model.fct_receipt, "day(received_date_msk)", "dq_before_order") == [
        (3, False),
        (3, True),
        (4, False),
    ]


def test_overriding_unknown_table_raises(spark):
    with pytest.raises(ValueError, match="dim_colour"):
        build_test_model(spark).using(dim_colour=spark.range(1))
