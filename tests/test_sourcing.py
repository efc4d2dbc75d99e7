"""Tests for tenders, contracts, lots and price lists. All payloads and worksheets are synthetic."""

from __future__ import annotations

import json
import zipfile
from datetime import date, timedelta

import pytest

from spendloom.operators.sourcing import lots
from spendloom.plans import sourcing_loads
from spendloom.queries import sourcing
from spendloom.queries.expected import build_expected_sql
from spendloom.sources.parquet import read_table
from tests.builders import START_TIME, make_item, make_tender_page, table, values
from tests.comparison import assert_matches_sql, create_duckdb_connection


def make_lot_response(
    tender_id: str, run_id: int, offset_seconds: int, status: int = 200, payload="[]"
) -> dict:
    return {
        "tender_id": tender_id,
        "run_id": run_id,
        "attempt_no": offset_seconds,
        "fetched_at": START_TIME + timedelta(days=run_id, seconds=offset_seconds),
        "http_status": status,
        "payload": payload if isinstance(payload, str) else json.dumps(payload),
    }


def test_incremental_tender_load_matches_full_load(spark, small_data, warehouse):
    pages_df = read_table(spark, small_data, "srm_pages")
    for cutoff_date in ("2026-08-07", "2026-08-10", "2026-08-10", "2026-09-01"):
        fetched_df = pages_df.where(f"fetched_at < '{cutoff_date} 12:00'")
        release = sourcing_loads.load_tenders(warehouse, fetched_df)
    assert_matches_sql(
        release["tender_versions"], build_expected_sql("tender_versions"), small_data
    )
    assert_matches_sql(
        release["tender_runs"], build_expected_sql("listing_completeness"), small_data
    )
    assert release["lot_reloads"].count() == release["tender_versions"].count()


def test_tender_missing_from_two_complete_listings_is_soft_deleted_until_it_reappears(
    spark, warehouse
):
    def load(*pages: dict):
        release = sourcing_loads.load_tenders(
            warehouse, table(spark, "srm_pages", list(pages))
        )
        return values(release["tender_versions"], "version_no", "is_deleted")

    truncated_page = make_tender_page(3, '[{"id": "T1"}, {"id', total_count=2)
    assert load(
        make_tender_page(1, [{"id": "T1", "relevance": 1}]),
        make_tender_page(2, []),
        truncated_page,
    ) == [(1, False)]
    assert load(make_tender_page(4, [])) == [(1, True)]
    assert load(make_tender_page(5, [{"relevance": 2, "id": "T1"}])) == [(1, False)]
    assert values(warehouse.current()["broken_pages"], "run_id") == [3]


def test_late_arriving_page_of_processed_run_is_loaded(spark, warehouse):
    initial_pages = [
        make_tender_page(1, [{"id": "T1", "status": "a"}]),
        make_tender_page(2, [{"id": "T1", "status": "b"}]),
    ]
    late_page = make_tender_page(
        1, [{"id": "T1", "status": "b"}, {"id": "T2"}], page_no=2
    )
    for pages in (initial_pages, [*initial_pages, late_page]):
        release = sourcing_loads.load_tenders(
            warehouse, table(spark, "srm_pages", pages)
        )
    columns = ["tender_id", "version_no", "status", "is_current"]
    assert values(release["tender_versions"], *columns) == [
        ("T1", 1, "b", True),
        ("T2", 1, None, True),
    ]


def test_newer_contract_replaces_all_prices_and_stale_contract_is_ignored(
    spark, warehouse
):
    def load(run_id: int, updated_day: int, *prices):
        contract = {"id": "C1", "updatedAt": f"2026-05-0{updated_day}T10:00:00Z"}
        records = [
            contract | {"prices": [{"price": price} for price in prices]},
            {"id": "C2"},
        ]
        pages_df = table(
            spark,
            "srm_pages",
            [make_tender_page(run_id, records, endpoint="contracts")],
        )
        release = sourcing_loads.load_contracts(warehouse, pages_df)
        return values(release["contract_prices"], "entry_no", "price", "year(valid_to)")

    assert load(1, 2, 10, None) == [(1, 10, 9999), (2, None, 9999)]
    assert load(2, 3, 30) == load(2, 3, 30) == load(3, 1, 5, 6, 7) == [(1, 30, 9999)]
    assert values(warehouse.current()["broken_records"], "run_id") == [1, 2, 3]


def test_failed_fetch_preserves_lots_and_is_cleared_by_successful_retry(
    spark, warehouse
):
    def load(*responses: dict):
        responses_df = table(spark, "srm_lot_responses", list(responses))
        release = sourcing_loads.load_lots(warehouse, responses_df)
        stored_lots = values(release["tender_lots"], "lot_id", "winner_inn")
        return stored_lots, values(release["failed_tenders"], "error")

    initial = make_lot_response(
        "T1", 1, 1, payload=[{"lotId": "L1", "winnerInn": "007"}, {"lotId": "L2"}, {}]
    )
    failures = [
        make_lot_response("T1", 2, 1, payload='[{"lotId'),
        make_lot_response("T1", 2, 2, 503),
    ]
    assert load(initial, *failures) == ([("L1", "007"), ("L2", None)], ["HTTP 503"])
    retry = make_lot_response("T1", 3, 1, payload=[{"lotId": "L1"}])
    assert load(retry) == load(initial, *failures) == ([("L1", None), ("L2", None)], [])


def test_peak_request_rate_uses_sliding_sixty_second_window(spark):
    responses = [
        make_lot_response("T1", 1, offset_seconds)
        for offset_seconds in (0, 50, 59, 60, 70, 110)
    ]
    parsed_df = lots.parse_responses(table(spark, "srm_lot_responses", responses * 2))
    assert values(
        lots.compute_run_metrics(parsed_df), "requests", "peak_per_minute"
    ) == [(6, 4)]


def test_item_matches_agree_with_held_out_item_ids(spark, small_data):
    truth_sql = rf"""SELECT contract_id, entry_no, item_id,
                        NOT contains(item_name, regexp_extract(description, '\d{{5}}')) other_code
                 FROM ({build_expected_sql("contract_prices")})
                 JOIN (FROM item_cards WHERE item_name != '') USING (item_id)"""
    with create_duckdb_connection(small_data) as connection:
        truth_pdf = connection.sql(truth_sql).df()
    matches_pdf = sourcing.price_list_item_match(spark, small_data).toPandas()
    labeled_pdf = matches_pdf.merge(truth_pdf)
    is_correct = labeled_pdf.matched_item_id == labeled_pdf.item_id
    assert len(labeled_pdf) >= 50
    assert is_correct.mean() >= 0.95
    assert labeled_pdf.needs_review[labeled_pdf.other_code].all()
    assert labeled_pdf.needs_review[~labeled_pdf.other_code].mean() <= 0.05
    assert is_correct[~labeled_pdf.needs_review].mean() >= 0.99
    assert matches_pdf.confidence.between(0, 1).all()


def test_processed_responses_are_not_reparsed(spark, warehouse):
    def load(*responses: dict):
        return sourcing_loads.load_lots(
            warehouse, table(spark, "srm_lot_responses", list(responses))
        )

    load(make_lot_response("T1", 1, 1, payload='[{"lotId": "old"}]'))
    # Change the payload of run 1; the new value only appears if the load reparses that response.
    release = load(
        *(
            make_lot_response("T1", run_id, 1, payload=f'[{{"lotId": "{run_id}"}}]')
            for run_id in (1, 2)
        )
    )
    assert values(release["tender_lots"], "lot_id") == ["2", "old"]


@pytest.fixture
def workbooks(tmp_path):
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    shared_strings_xml = (
        "<si><t>Product</t></si><si><r><t>Price, </t></r><r><t>EUR</t></r></si>"
    )
    rows_xml = """
        <row><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>
        <row><c r="A12" t="inlineStr"><is><t>item it1</t></is></c><c r="B12"/>
             <c r="AB12"><f>3*1.5</f><v>4.5</v></c></row>"""
    folder = tmp_path / "mail"
    folder.mkdir()
    with zipfile.ZipFile(folder / "list.xlsx", "w") as workbook:
        workbook.writestr(
            "xl/sharedStrings.xml", f"<sst {namespace}>{shared_strings_xml}</sst>"
        )
        sheet_xml = (
            f"<worksheet {namespace}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        workbook.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    (folder / "cut.xlsx").write_bytes(b"PK")
    return str(folder)
