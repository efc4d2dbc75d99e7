"""Tests for the physical plan properties that keep the jobs fast on large datasets."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from spendloom import Settings, open_model
from spendloom.operators.common import joins
from spendloom.operators.common.joins import (
    broadcast_if_small,
    lookup,
    join_effective_version,
)
from spendloom.plans import star_schema
from spendloom.plans.star_schema import (
    StoredModel,
    materialize_fact_inputs_with_rejects,
)
from spendloom.queries import delivery, model, quality, sourcing, spend
from spendloom.sources.layout import LOOKUP_WRITE_OPTIONS
from spendloom.sources.scratch import materialize_with_count
from tests.builders import (
    make_header,
    line,
    make_tender_page,
    make_receipt,
    values,
    write_input_tables,
)
from tests.comparison import assert_dataframes_equal
from tests.metrics import measured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
TINY_SPLITS_UNLESS_BUCKETED_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        model.line_fact,
        model.receipt_fact,
        delivery.otif_by_class,
        delivery.otif_history_restate,
        spend.turnover_bridge,
        quality.order_defects,
        quality.join_fanout_check,
        quality.source_freshness,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_have_only_equi_joins_and_no_python_udfs(
    spark, tiny_data, set_conf, query
):
    set_conf(NO_BROADCAST_CONF)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_executed_plan(query(spark, tiny_data))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_for_hot_key(spark, set_conf, how):
    set_conf(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    skewed_df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id) AS k", "md5(string(id)) AS v"
    )
    joined_df = lookup(
        skewed_df.repartition(8), skewed_df.groupBy("k").count(), ["k"], how
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_effective_version_join_repartitions_by_key_and_month(spark):
    days_df = spark.range(900).selectExpr(
        "id DIV 900 AS k", "date_add('2024-01-01', int(id)) AS day"
    )
    versions_df = days_df.selectExpr(
        "k", "day AS valid_from", "date_add(day, 40) AS valid_to"
    )
    joined_df = join_effective_version(
        days_df, versions_df, ["k"], "day", Settings().calendar, n="count(*)"
    )
    assert sorted(row.n for row in joined_df.collect()) == [*range(1, 41), *[41] * 860]
    repartition_pattern = (
        r"hashpartitioning\(k#\w+, _month#\w+, 8\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, get_executed_plan(joined_df))


def test_line_fact_uses_skew_join_for_large_order(spark, set_conf, tmp_path):
    set_conf(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    lines = [
        line(f"PO{n % 900 if n % 3 else 0}", n, qty=str(n)) for n in range(1, 18_001)
    ]
    fact_df = model.line_fact(spark, write_input_tables(tmp_path, po_lines=lines))
    assert sorted(row.amount_rub for row in fact_df.collect()) == list(
        range(10, 180_001, 10)
    )
    assert re.search(r"Join\(skew=true\) \[order_id#", get_executed_plan(fact_df))


def test_contract_price_check_repartitions_by_item_and_month(spark, set_conf, tmp_path):
    set_conf(NO_BROADCAST_CONF)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(360)]
    contracts = [
        {
            "id": f"C{n}",
            "supplierId": "S1",
            "currency": "RUB",
            "validFrom": str(day),
            "validTo": str(day + timedelta(60)),
            "updatedAt": "2025-01-01T09:00:00Z",
            "prices": [
                {"itemId": "IT1", "description": "Bolt", "uom": "PCS", "price": n + 1}
            ],
        }
        for n, day in enumerate(days)
    ]
    input_dir = write_input_tables(
        tmp_path,
        po_headers=[
            make_header(f"PO{n}", order_dttm_msk=f"{d} 10:00:00")
            for n, d in enumerate(days)
        ],
        po_lines=[
            line(f"PO{n // 3}", n, item_id=f"X{n}" if n % 3 else "IT1")
            for n in range(1080)
        ],
        srm_pages=[make_tender_page(1, contracts, endpoint="contracts")],
    )
    result_df = sourcing.contract_price_check(spark, input_dir)
    price_by_order = {row.order_id: row.contract_price for row in result_df.collect()}
    assert price_by_order == {f"PO{n}": n + 1 for n in range(360)}
    repartition_pattern = (
        r"hashpartitioning\([^)]*item_id#[^)]*_month#\w+, 8\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, get_executed_plan(result_df))


def test_broadcast_if_small_uses_actual_dataframe_size(spark, monkeypatch, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    keys_df = spark.range(1000)
    for width, is_broadcast in ((10, True), (500, False)):
        lookup_df = broadcast_if_small(
            keys_df.selectExpr("id", f"repeat('x', {width}) AS text"), keys_df
        )
        assert (
            "Broadcast" in get_executed_plan(keys_df.join(lookup_df, "id"))
        ) == is_broadcast


def test_latest_lines_needs_one_shuffle_without_version_count(spark, tiny_data):
    latest_df = open_model(spark, tiny_data).latest_lines
    assert get_executed_plan(latest_df.drop("version_cnt")).count("Exchange") == 1
    assert "partial_max" in get_executed_plan(latest_df)


def test_string_columns_are_parsed_once(spark, tiny_data):
    assert (
        get_executed_plan(open_model(spark, tiny_data).valid_line_rows).count(
            "RLIKE(qty"
        )
        == 1
    )


def test_materialized_fact_inputs_and_rejects_do_not_rescan_sources(
    spark, crowded_data
):
    lazy_model = open_model(spark, crowded_data)
    materialized_model = materialize_fact_inputs_with_rejects(lazy_model)
    for name in ("latest_lines", "receipts", "fact_rejects"):
        actual_df = getattr(materialized_model, name)
        expected_df = getattr(lazy_model, name)
        assert not re.search(
            r"(po_lines|receipts)\.parquet", " ".join(actual_df.inputFiles())
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert (
            values(actual_df, *actual_df.columns)
            == values(expected_df, *actual_df.columns)
            != []
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_data, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(spend.turnover_ordered(spark, tiny_data))
    assert "GreaterThanOrEqual(order_dttm_msk,2025-08-01)" in plan
    assert "delivery_city" not in plan
    assert "receipts" not in plan


def test_bucketed_lines_and_receipts_join_without_shuffle(
    spark, tiny_data, warehouse, set_conf, monkeypatch
):
    monkeypatch.setattr(star_schema, "MIN_BUCKET_BYTES", 1)
    source_model = open_model(spark, tiny_data)
    star_schema.build_star_schema(warehouse, source_model)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    set_conf(NO_BROADCAST_CONF)
    stored_model = StoredModel(warehouse.current())
    stored_model = stored_model.using(lines=stored_model.fct_po_line)
    otif_df = stored_model.judged(stored_model.settings.as_of)
    assert "Exchange" not in get_executed_plan(
        otif_df
    ) and "SelectedBucketsCount: 8" in get_executed_plan(otif_df)
    assert_dataframes_equal(otif_df, source_model.mart_otif_line)


@pytest.mark.parametrize("hot_receipts", [0, 2000])
def test_skewed_receipts_are_read_by_multiple_tasks(
    spark, tmp_path, warehouse, set_conf, monkeypatch, hot_receipts
):
    monkeypatch.setattr(star_schema, "MIN_BUCKET_BYTES", 1)
    monkeypatch.setitem(LOOKUP_WRITE_OPTIONS, "parquet.block.row.count.limit", 256)
    order_ids = [f"PO{n}" for n in range(4000)]
    indexed_order_ids = enumerate(order_ids + order_ids[:1] * hot_receipts)
    receipts = [
        make_receipt(order_id, receipt_id=f"RC{n}") for n, order_id in indexed_order_ids
    ]
    input_dir = write_input_tables(
        tmp_path / "in", po_lines=list(map(line, order_ids)), receipts=receipts
    )
    source_model = open_model(spark, input_dir)
    set_conf(TINY_PARTITIONS_CONF)
    stored_model = StoredModel(star_schema.build_star_schema(warehouse, source_model))
    set_conf(NO_BROADCAST_CONF | TINY_SPLITS_UNLESS_BUCKETED_CONF)
    otif_df = stored_model.using(lines=stored_model.fct_po_line).judged(
        stored_model.settings.as_of
    )
    partition_ids_df = stored_model.fct_receipt.where("order_id = 'PO0'").selectExpr(
        "spark_partition_id()"
    )
    assert (partition_ids_df.distinct().count() > 1) == bool(hot_receipts)
    assert ("Exchange" in get_executed_plan(otif_df)) == bool(hot_receipts)
    assert_dataframes_equal(otif_df, source_model.mart_otif_line)


def test_quality_report_limits_jobs_and_input_scans(spark, small_data):
    raw_tables = open_model(spark, small_data).raw
    row_count = sum(
        raw_tables[name].count() for name in ("po_lines", "po_headers", "receipts")
    )
    with measured(spark) as metrics:
        quality.quality_report(spark, small_data).collect()
    assert metrics.jobs < 45 and metrics.records_read < 3.5 * row_count


@pytest.mark.parametrize(
    ("condition", "expected"), [("id < 70", 70), ("id < 0", 0), ("false", 0)]
)
def test_materialize_with_count_returns_row_count(spark, condition, expected):
    materialized_df, row_count = materialize_with_count(
        spark.range(100).where(condition).groupBy("id").count()
    )
    assert row_count == materialized_df.count() == expected
