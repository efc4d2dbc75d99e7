"""Check that a full build avoids unnecessary shuffles and storage use."""

from __future__ import annotations

import re
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spendloom.operators.common import joins
from spendloom.plans import nightly_checks, star_schema
from spendloom.plans.model import Model, open_model
from spendloom.session import releasing_shuffles
from spendloom.sources.csv_files import read_extract
from spendloom.sources.layout import Layout
from tests.builders import (
    make_price_list_cells,
    make_item,
    line,
    build_test_model,
    make_receipt,
    table,
    write_input_tables,
)

_LATER_TIMESTAMP = "2026-08-01 10:00:00"


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_shuffles(df) -> int:
    return _get_executed_plan(df).count("Exchange hashpartitioning")


def _track_shuffles_by_table(monkeypatch) -> dict[str, int]:
    """Patch ``Layout.write`` to record each written table's shuffle count in the returned dict."""
    shuffle_counts, original_write = {}, Layout.write

    def tracking_write(layout, df, path):
        shuffle_counts[Path(path).parent.name] = _count_shuffles(df)
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", tracking_write)
    return shuffle_counts


def _list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_shuffle_files_are_removed_after_action_completes(spark, warehouse):
    existing_files = _list_shuffle_files(spark)
    with releasing_shuffles(spark):
        counts_df = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
        stored_df = warehouse.store("counts", counts_df)
        assert (
            sorted(stored_df.collect())
            == sorted(counts_df.collect())
            == [(n, 100) for n in range(10)]
        )
    deadline = time.monotonic() + 20
    while _list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not _list_shuffle_files(spark) - existing_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, warehouse, set_conf
):
    def write_and_get_codec() -> str:
        [path] = warehouse.store("numbers", spark.range(0, 5, 1, 1)).inputFiles()
        return pq.read_metadata(path).row_group(0).column(0).compression

    assert write_and_get_codec() == "ZSTD"
    set_conf({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codec() == "SNAPPY"


def test_version_deduplication_shuffles_once_unless_order_is_skewed(spark, monkeypatch):
    update = {"qty": "7", "updated_at": _LATER_TIMESTAMP}
    versions = [line(), line(**update, plan_price="9"), line(**update, plan_price=None)]
    rows = 2 * [*versions, line(qty="0"), line(line_no="x"), line(None)]
    default_df = build_test_model(spark, po_lines=rows).screened_lines
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 10)
    skewed_df = build_test_model(spark, po_lines=rows).screened_lines
    assert [_count_shuffles(default_df), _count_shuffles(skewed_df)] == [1, 2]
    assert default_df.dtypes == skewed_df.dtypes
    assert sorted(default_df.collect(), key=str) == sorted(skewed_df.collect(), key=str)
    valid_df = default_df.filter("is_valid").select("qty", "plan_price", "version_cnt")
    assert valid_df.collect() == [(7, 9, 3)]


def test_large_key_set_prefilters_table_before_shuffle(spark, monkeypatch, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 256)
    df = spark.range(20_000).selectExpr(
        "id", "'PO' || id AS a", "nullif(int(id % 3), 0) AS b"
    )
    key_set = joins.KeySet(df.filter("id % 20 = 0"), ["a", "b"])
    expected = [n for n in range(0, 20_000, 20) if n % 3]
    plan = _get_executed_plan(key_set.keep(df))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    for input_df in (df, df.withColumn("b", F.col("b").cast("long"))):
        assert (
            sorted(row.id for row in key_set.keep(key_set.keep(input_df)).collect())
            == expected
        )


def test_reading_upserted_table_avoids_sort_merge_join(spark, warehouse, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    warehouse.store("numbers", spark.range(4).withColumn("value", F.lit("old")))
    with warehouse.draft() as draft:
        draft.upsert(
            "numbers", spark.range(3, 5).withColumn("value", F.lit("new")), ["id"]
        )
        merged_df = draft.publish()["numbers"]
    assert "SortMergeJoin" not in _get_executed_plan(merged_df)
    assert sorted(merged_df.collect()) == list(
        enumerate(["old", "old", "old", "new", "new"])
    )


def _build_delivered_orders_model(spark, input_dir):
    order_ids = [f"PO{number}" for number in range(20)]
    tables = {
        "po_lines": [line(o) for o in order_ids],
        "receipts": [make_receipt(o) for o in order_ids],
    }
    return open_model(spark, write_input_tables(input_dir, **tables))


def test_mart_is_written_from_bucketed_facts_without_shuffle(
    spark, tmp_path, warehouse, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(star_schema, "MIN_BUCKET_BYTES", 1)
    shuffle_counts = _track_shuffles_by_table(monkeypatch)
    model = _build_delivered_orders_model(spark, tmp_path / "data")
    mart_rows = star_schema.build_star_schema(warehouse, model)[
        "mart_otif_line"
    ].collect()
    assert shuffle_counts["mart_otif_line"] == 0
    assert len(mart_rows) == 20 and sorted(mart_rows) == sorted(
        model.mart_otif_line.collect()
    )


def test_line_fact_broadcasts_item_units_despite_long_item_names(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    items = [make_item(f"IT{number}", item_name=1000 * "x") for number in range(200)]
    fact_df = open_model(
        spark, write_input_tables(tmp_path, item_cards=items)
    ).fct_po_line
    assert not re.search(
        r"SortMergeJoin \[item_id.*LeftOuter", _get_executed_plan(fact_df)
    )
    assert fact_df.select("item_id", "dq_item_unknown").collect() == [("IT1", False)]


@pytest.fixture
def many_orders(monkeypatch):
    """Force a sort-merge join, as if the order headers were too large to broadcast."""
    monkeypatch.setattr(
        Model, "order_lookup", property(lambda model: model.orders.hint("merge"))
    )


def test_header_join_reuses_partitioning_from_version_deduplication(spark, many_orders):
    fact_df = build_test_model(
        spark, po_lines=[line(), line(qty="7", updated_at=_LATER_TIMESTAMP)]
    ).fct_po_line
    assert _get_executed_plan(fact_df).count("Exchange hashpartitioning(order_id") == 2
    assert fact_df.select("qty", "version_cnt").collect() == [(7, 2)]


def test_first_quality_check_skips_key_filter_on_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        joins.KeySet, "keep", lambda *_: pytest.fail("History was narrowed")
    )
    lines = [line(status="cancelled"), line("PO2", status="cancelled")]
    model = build_test_model(spark, po_lines=lines, receipts=[make_receipt()])
    metrics_df = nightly_checks.check_new_rows(warehouse, model, datetime(2026, 8, 2))[
        "check_figures"
    ]
    assert metrics_df.filter("check_id = 'D10'")[
        ["rows_checked", "defects"]
    ].collect() == [(1, 1)]
