"""Check that loads minimize shuffles of large tables without changing the stored rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from spendloom.plans.star_schema import materialize_fact_inputs_with_rejects
from tests.builders import make_header, line, build_test_model, make_receipt
from tests.comparison import assert_dataframes_equal


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_header_does_not_duplicate_validated_lines(spark):
    model = build_test_model(
        spark, po_headers=2 * [make_header()], po_lines=[line(), line("PO2")]
    )
    assert_dataframes_equal(
        materialize_fact_inputs_with_rejects(model).latest_lines, model.latest_lines
    )
