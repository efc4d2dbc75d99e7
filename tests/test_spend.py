"""Example-based tests for prices and turnover, and error bounds for the approximate queries."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from spendloom import Settings
from spendloom.plans import reports
from spendloom.queries import quality, spend
from spendloom.queries.expected import build_expected_sql
from tests.builders import (
    add_parquet_file,
    make_supplier_card,
    make_header,
    line,
    build_test_model,
    values,
    write_input_tables,
)
from tests.comparison import create_duckdb_connection


def build_market_model(spark, purchases: list[dict], **tables):
    """Build a model with one single-line order per purchase, from suppliers S0, S1 and so on."""
    supplier_ids = [f"S{n}" for n in range(len(purchases))]
    return build_test_model(
        spark,
        po_headers=[
            make_header(sid, supplier_id=sid, order_dttm_msk="2026-05-05 10:00:00")
            for sid in supplier_ids
        ],
        po_lines=[
            line(sid, **purchase) for sid, purchase in zip(supplier_ids, purchases)
        ],
        **tables,
    )


def test_price_is_compared_with_median_of_other_suppliers(spark):
    model = build_market_model(
        spark, [{"price": price} for price in ("1.63", "33.28", "33.29")]
    )
    cheapest = reports.price_anomalies(model).first()
    assert cheapest.supplier_id == "S0"
    assert cheapest.median_others_rub_per_base == Decimal("33.29")
    assert (cheapest.deviation_pct, cheapest.money_effect_rub) == (
        Decimal("-95.1"),
        -3166,
    )


@pytest.mark.parametrize("price, listed", [("115", []), ("115.01", ["S0"]), ("85", [])])
def test_anomaly_threshold_is_exclusive_with_repeating_decimal_unit_prices(
    spark, price, listed
):
    purchases = [
        {"price": p, "uom_code": "PACK12"} for p in (price, "100", "100", "100")
    ]
    assert (
        values(
            reports.price_anomalies(build_market_model(spark, purchases)), "supplier_id"
        )
        == listed
    )


def test_comparison_across_pack_sizes_is_opt_in(spark):
    model = build_market_model(
        spark, [{"price": "240", "uom_code": "PACK12"}, {}, {}, {}]
    )
    assert reports.price_anomalies(model).isEmpty()
    anomalies_df = reports.price_anomalies(model, across_packs=True)
    assert values(anomalies_df, "supplier_id", "purchase_uom", "deviation_pct") == [
        ("S0", "PCS", 100)
    ]


def test_core_suppliers_end_at_eighty_percent_cumulative_share(spark):
    cards = [
        make_supplier_card("S0"),
        make_supplier_card("S1"),
        make_supplier_card("S2", is_current="0"),
        make_supplier_card("S3"),
    ]
    model = build_market_model(
        spark, [{"price": price} for price in "7111"], supplier_cards=cards
    )
    columns = ["rank_in_category", "cum_share_pct", "in_core_80", "suppliers_total"]
    assert values(reports.build_spend_concentration_report(model), *columns) == [
        (1, 70, True, 3),
        (2, 80, True, 3),
        (4, 100, False, 3),
    ]


def test_gap_causes_reconcile_ordered_and_received_turnover(spark, tiny_data):
    rows = spend.turnover_gap_causes(spark, tiny_data).collect()
    assert rows
    for _, *ordered_and_causes, received in rows:
        assert abs(sum(ordered_and_causes) - received) <= Decimal("0.04")


def test_approximate_peer_medians_are_exact_or_within_rank_error(spark, any_data):
    quarterly_prices_sql = f"""
        SELECT date_trunc('quarter', month)::DATE, item_id, uom_code, master_supplier_id,
               sum(amount_rub) / sum(qty_base)
        FROM ({build_expected_sql("price_mart")}) GROUP BY ALL"""
    prices_by_market = defaultdict(dict)
    with create_duckdb_connection(any_data) as connection:
        for *market_key, supplier_id, price in connection.sql(
            quarterly_prices_sql
        ).fetchall():
            prices_by_market[tuple(market_key)][supplier_id] = price

    rows = spend.peer_median_approx(spark, any_data).collect()
    assert len(rows) == sum(
        len(prices) for prices in prices_by_market.values() if len(prices) >= 3
    )
    for row in rows:
        prices = prices_by_market[row.quarter, row.item_id, row.uom_code]
        n = len(prices)
        sorted_prices = sorted(prices.values())
        assert row.other_suppliers == n - 1
        assert row.price == pytest.approx(prices[row.master_supplier_id])
        if n < 5:
            peer_prices = [
                p
                for supplier_id, p in prices.items()
                if supplier_id != row.master_supplier_id
            ]
            assert row.median_others == pytest.approx(statistics.median(peer_prices))
        else:
            low = sorted_prices[math.floor(0.49 * n) - 1]
            high = sorted_prices[math.ceil(0.51 * n)]
            assert low * (1 - 1e-12) <= row.median_others <= high * (1 + 1e-12)


def test_approximate_quartiles_are_within_rank_error(spark, any_data):
    sorted_prices_sql = f"""
        SELECT uom_code, list(price ORDER BY price)
        FROM ({build_expected_sql("ordered_prices")}) SEMI JOIN uom USING (uom_code)
        WHERE currency = 'RUB' GROUP BY 1"""
    with create_duckdb_connection(any_data) as connection:
        prices_by_uom = dict(connection.sql(sorted_prices_sql).fetchall())
    rows = quality.price_quartiles(spark, any_data).collect()
    assert {row.uom_code: row.row_count for row in rows} == {
        u: len(p) for u, p in prices_by_uom.items()
    }
    for uom_code, n, *quartiles in rows:
        for q, actual in zip((0.25, 0.5, 0.75), quartiles):
            low = prices_by_uom[uom_code][max(math.floor((q - 0.001) * n) - 1, 0)]
            high = prices_by_uom[uom_code][min(math.ceil((q + 0.001) * n), n - 1)]
            assert low <= float(actual) <= high


def test_peer_median_includes_huge_amounts_and_threshold_is_configurable(
    spark, tmp_path
):
    supplier_ids = ["S1", "S2", "S3"]
    lines = [line(sid, qty="1", price="1000") for sid in supplier_ids[1:]]
    lines.append(line("S1", qty="90000000000000", uom_code="PACK12", price="11000"))
    headers = [
        make_header(sid, supplier_id=sid, order_dttm_msk="2026-05-05 09:00:00")
        for sid in supplier_ids
    ]
    input_dir = write_input_tables(tmp_path, po_lines=lines, po_headers=headers)
    low_threshold_settings = Settings(anomaly_threshold=0.04)
    anomalies_df = spend.base_unit_anomalies(spark, input_dir, low_threshold_settings)
    assert values(
        anomalies_df, "supplier_id", "purchase_amount_rub", "money_effect_rub"
    ) == [
        ("S1", 99 * 10**16, -9 * 10**16),
        ("S2", 1000, 42),
        ("S3", 1000, 42),
    ]
    add_parquet_file(tmp_path, "po_lines", [line("S1", 2, qty="1", price="1100")])
    for settings, expected_overpriced_count in (
        (Settings(), 0),
        (low_threshold_settings, 1),
    ):
        positions_df = spend.supplier_price_position(spark, input_dir, settings)
        assert sum(values(positions_df, "dear_prices")) == expected_overpriced_count
