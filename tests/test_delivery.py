"""Test OTIF on hand-written cases, and the statistical and ML reports on the sample data."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest

from spendloom import Settings, open_model
from spendloom.operators.delivery.otif import OtifRule, compute_line_otif
from spendloom.operators.delivery.scorecard import SCORE_COMPONENTS
from spendloom.operators.quality.audits import find_float_drift
from spendloom.plans import delivery_risk, reports
from spendloom.queries import delivery
from spendloom.queries.expected import build_expected_sql
from tests.builders import make_header, line, build_test_model, make_receipt, values
from tests.comparison import create_duckdb_connection

FLAGS = ["is_delivered", "is_on_time", "is_in_full", "is_otif"]

# Each case orders 100 units due on 10 March. Values are the receipts, as (quantity, UTC time in
# March, optional status), and the flags expected to be true.
CASES = {
    "early": ([("100", "08T09:00")], FLAGS),
    "last second of the day": ([("100", "10T20:59")], FLAGS),
    "next day in Moscow": ([("100", "10T21:00")], ["is_delivered", "is_in_full"]),
    "in two parts": ([("60", "05T09:00"), ("40", "09T09:00")], FLAGS),
    "second part late": (
        [("60", "05T09:00"), ("40", "15T09:00")],
        ["is_delivered", "is_in_full"],
    ),
    "partly rejected": ([("100", "05T09:00", "partially_rejected")], FLAGS[:2]),
    "rejected": ([("100", "05T09:00", "rejected")], FLAGS[:2]),
    "too much": ([("120", "05T09:00")], FLAGS),
    "a hair short": ([("99.9999", "05T09:00")], FLAGS[:2]),
    "short as floats": (
        [("0.1", "05T09:00"), ("66.6", "06T09:00"), ("33.3", "07T09:00")],
        FLAGS,
    ),
    "nothing": ([], []),
    "late surplus": (
        [("100", "08T09:00"), ("20", "15T09:00")],
        ["is_delivered", "is_in_full", "is_otif"],
    ),
    "before the order": ([("100", "01T09:00")], FLAGS),
}


def _make_receipt_at(
    order_id: str, qty: str, day_and_time: str, status: str = "accepted"
) -> dict:
    received_at = f"2026-03-{day_and_time}:59Z"
    return make_receipt(
        order_id, qty_received=qty, received_at_utc=received_at, quality_status=status
    )


@pytest.fixture(scope="module")
def cases(spark):
    receipts = [
        _make_receipt_at(name, *spec)
        for name, (specs, _) in CASES.items()
        for spec in specs
    ]
    return build_test_model(
        spark, po_lines=[line(name) for name in CASES], receipts=receipts
    )


@pytest.fixture(scope="module")
def judged(cases):
    return {row.order_id: row for row in cases.mart_otif_line.collect()}


@pytest.mark.parametrize("name", CASES)
def test_otif_flags(judged, name):
    assert {flag: judged[name][flag] for flag in FLAGS} == {
        f: f in CASES[name][1] for f in FLAGS
    }


def test_quantities_and_dates(judged):
    columns = ["qty_accepted_on_time", "qty_received_total", "first_receipt_date"]
    assert [judged["second part late"][c] for c in columns] == [
        60,
        100,
        date(2026, 3, 5),
    ]
    assert [judged["nothing"][c] for c in columns] == [0, 0, None]


@pytest.mark.parametrize(
    "rule, gained",
    [
        (OtifRule(tolerance_days=1), {"next day in Moscow"}),
        (OtifRule(tolerance_days=5), {"next day in Moscow", "second part late"}),
        (OtifRule(count_partial=True), {"partly rejected"}),
    ],
)
def test_relaxed_rule_only_adds_otif_lines(cases, judged, rule, gained):
    mart_df = compute_line_otif(cases.lines, cases.receipts, cases.settings.as_of, rule)
    strict_otif_ids = {name for name, row in judged.items() if row.is_otif}
    assert set(values(mart_df.where("is_otif"), "order_id")) == strict_otif_ids | gained


def test_quantities_are_summed_exactly_and_audit_reports_float_drift(spark):
    receipts = [make_receipt(qty_received="53.7"), make_receipt(qty_received="97.82")]
    model = build_test_model(spark, po_lines=[line(qty="151.52")], receipts=receipts)
    assert values(model.mart_otif_line, "is_otif") == [True]
    drift_df = find_float_drift(model.lines, model.receipts)
    assert values(drift_df, "shortfall") == [151.52 - (53.7 + 97.82)]


def test_mart_includes_only_due_lines_and_receipts_up_to_as_of_date(spark):
    duplicate_receipt = make_receipt(line_no=4)
    model = build_test_model(
        spark,
        Settings(as_of=date(2026, 3, 12)),
        po_lines=[
            line(line_no=1, status="cancelled"),
            line(line_no=2, planned_delivery_date="2026-03-13"),
            line(line_no=3),
            line(line_no=4),
        ],
        receipts=[
            make_receipt(line_no=3, received_at_utc="2026-04-01T09:00:00Z"),
            duplicate_receipt,
            duplicate_receipt,
        ],
    )
    assert values(model.mart_otif_line, "line_no", "qty_received_total") == [
        (3, 0),
        (4, 100),
    ]


def test_otif_report_ranks_ties_equally_and_includes_empty_months(spark):
    # Per supplier: (lines due in February, lines due in April, total lines delivered).
    suppliers = {
        "S1": (10, 10, 10),
        "S2": (20, 20, 20),
        "S3": (40, 40, 23),
        "S4": (10, 9, 19),
    }
    lines = []
    receipts = []
    early_timestamp = "2026-02-01T09:00:00Z"
    for supplier_id, (
        february_count,
        april_count,
        delivered_count,
    ) in suppliers.items():
        planned_dates = ["2026-02-20"] * february_count + ["2026-04-20"] * april_count
        lines += [
            line(supplier_id, n, planned_delivery_date=day)
            for n, day in enumerate(planned_dates)
        ]
        receipts += [
            make_receipt(supplier_id, n, received_at_utc=early_timestamp)
            for n in range(delivered_count)
        ]
    headers = [
        make_header(supplier_id, supplier_id=supplier_id) for supplier_id in suppliers
    ]
    model = build_test_model(
        spark, po_lines=lines, receipts=receipts, po_headers=headers
    )
    report = reports.otif_report(model).collect()
    assert [
        (r.master_supplier_id, r.rank_in_class, r.otif_period_pct) for r in report[::6]
    ] == [
        ("S1", 1, 50),
        ("S2", 1, 50),
        ("S3", 3, Decimal("28.8")),
    ]
    assert [r.otif_month_pct for r in report[:6]] == [100, None, 0, None, None, None]
    assert {r.mom_delta_pp for r in report} == {None}


@pytest.fixture(scope="module")
def ranked(any_data):
    with create_duckdb_connection(any_data) as connection:
        return connection.sql(build_expected_sql("otif_supplier_rank")).df()


def test_scorecard_is_monotonic_and_reports_class_change_reasons(spark, any_data):
    rows = delivery.supplier_scorecard(spark, any_data).collect()

    def signed_metrics(row) -> list[float]:
        return [
            row[name] if name == "otif_rate" else -row[name]
            for name in SCORE_COMPONENTS
        ]

    july_rows = [
        row for row in rows if row.month == date(2026, 7, 1) and None not in row[:7]
    ]
    assert {row.computed_class for row in july_rows} == {"A", "B", "C"}
    for a, b in permutations(july_rows, 2):
        if signed_metrics(a) != signed_metrics(b) and all(
            x >= y for x, y in zip(signed_metrics(a), signed_metrics(b))
        ):
            assert a.score > b.score
        if a.score >= b.score:
            assert a.computed_class <= b.computed_class

    by_supplier_month = {
        (r.master_supplier_id, r.month.year * 12 + r.month.month): r for r in rows
    }
    for (supplier_id, month), row in by_supplier_month.items():
        class_changed = (
            by_supplier_month.get((supplier_id, month - 1), row).computed_class
            != row.computed_class
        )
        assert row.change_reason in (SCORE_COMPONENTS if class_changed else [None])


def roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_trains_on_history_without_holdout_leakage(spark, warehouse):
    # For the same supplier, 75% of emergency lines and 25% of planned lines miss OTIF.
    order_time = {"order_dttm_msk": "2025-03-03 10:00:00"}
    headers = [
        make_header("rush", order_type="Аварийная", **order_time),
        make_header("calm", **order_time),
        make_header("odd", supplier_id="unseen", order_type=None, delivery_city=None),
    ]
    training_keys = [(order_id, n) for order_id in ("rush", "calm") for n in range(40)]
    lines = [
        line(order_id, n, planned_delivery_date="2025-03-10")
        for order_id, n in training_keys
    ]
    lines += [line("rush", 99), line("calm", 99), line("odd", 99, item_id="unseen")]
    training_receipts = [
        make_receipt(order_id, n, received_at_utc="2025-03-08T09:00:00Z")
        for order_id, n in training_keys
        if (n % 4 == 0) == (order_id == "rush")
    ]

    def score_holdout(receipts: list[dict]) -> dict[str, float]:
        model = build_test_model(
            spark, po_headers=headers, po_lines=lines, receipts=receipts
        )
        release = delivery_risk.run_backtest(
            warehouse, model, model.settings.delivery_period
        )
        return dict(values(release["held_out_scores"], "order_id", "risk"))

    risk_by_order = score_holdout(training_receipts)
    assert (risk_by_order["rush"], risk_by_order["calm"]) == pytest.approx(
        (0.75, 0.25), abs=0.05
    )
    assert 0.1 < risk_by_order["odd"] < 0.9
    assert score_holdout(
        [*training_receipts, make_receipt("rush", 99)]
    ) == pytest.approx(risk_by_order)


def test_open_line_risk_scores_are_calibrated(spark, small_data, warehouse):
    release = delivery_risk.score_open_lines(warehouse, open_model(spark, small_data))
    scores = release["open_line_risk"].toPandas()
    assert scores.planned_delivery_date.min() > date(2026, 8, 12)
    assert scores.risk.between(0, 1).all()
    assert abs(scores.risk.mean() - delivery_risk.load_model(release).miss_share) <= 0.1
    assert scores.risk.corr(scores.baseline_risk) > 0.4
    assert scores.groupby("master_supplier_id").risk.nunique().max() > 1


@pytest.mark.parametrize("history, risk", [([], None), ([line(line_no=9)], 1.0)])
def test_risk_with_empty_or_single_class_history(spark, warehouse, history, risk):
    upcoming_lines = [
        line(line_no=n, planned_delivery_date="2026-09-01") for n in (1, 2, 3)
    ]
    receipts = [
        make_receipt(line_no=2),
        make_receipt(line_no=3, received_at_utc="2026-08-20T09:00:00Z"),
    ]
    model = build_test_model(
        spark, po_lines=upcoming_lines + history, receipts=receipts
    )
    scored_df = delivery_risk.score_open_lines(warehouse, model)["open_line_risk"]
    assert values(scored_df, "line_no", "baseline_risk", "risk") == [
        (1, risk, risk),
        (3, risk, risk),
    ]
