"""The source data quality report and staging constraint checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import (
    Expression,
    column,
    aliased_columns,
    named_struct,
    total,
)
from spendloom.functions.decimals import safe_ratio
from spendloom.operators.common.ordered import compute_exact_median
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.model.lines import LINE_DOMAIN_CHECK as LINE_DOMAIN
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.receipts import RECEIPT_DOMAIN_CHECK as RECEIPT_DOMAIN
from spendloom.operators.model.suppliers import SUPPLIER_CARD_KEY, IS_KNOWN_CLASS
from spendloom.operators.quality import profiles, rollups, worklists
from spendloom.operators.quality.constraints import Constraints, table_violations
from spendloom.plans.model import Model
from spendloom.session import run_concurrently
from spendloom.sources.scratch import materialize, temporary_folder

# Constraints that the model's tables require the staged rows to satisfy.
STAGING_CONSTRAINTS = {
    "po_headers": Constraints(
        optional=["delivery_city"], parents={"supplier_cards": ["supplier_id"]}
    ),
    "po_lines": Constraints(
        optional=["plan_price"],
        key=LINE_KEY,
        domain=LINE_DOMAIN,
        parents={"po_headers": ["order_id"], "uom": ["uom_code"]},
    ),
    "receipts": Constraints(
        key=["receipt_id"], domain=RECEIPT_DOMAIN, parents={"po_lines": LINE_KEY}
    ),
    "supplier_cards": Constraints(
        optional=["region"],
        key=SUPPLIER_CARD_KEY,
        domain=f"{IS_KNOWN_CLASS} AND valid_from <= valid_to",
        versioned_by="supplier_id",
    ),
    "item_cards": Constraints(
        optional=["category_reported", "uom_code"], parents={"uom": ["uom_code"]}
    ),
    "uom": Constraints(domain="factor_to_base > 0"),
    "fx_rates": Constraints(domain="rate_to_rub > 0"),
}


def _run_and_union_checks(
    model: Model, checks: list[Callable[[], DataFrame]]
) -> DataFrame:
    """Plan and run independent checks as concurrent Spark jobs and union their results."""

    def run_check(check: Callable[[], DataFrame]) -> DataFrame:
        return materialize(check())

    return union_by_name(
        run_concurrently(model.spark, *(partial(run_check, check) for check in checks))
    )


def count_staging_violations(model: Model) -> DataFrame:
    """Count the staged rows that violate each constraint of each table."""
    tables = {name: model.staged(name) for name in STAGING_CONSTRAINTS}
    checks = [
        partial(table_violations, tables, *entry)
        for entry in STAGING_CONSTRAINTS.items()
    ]
    return _run_and_union_checks(model, checks)


def duplicate_suppliers(model: Model) -> DataFrame:
    """Find supplier codes that share a tax ID."""
    return worklists.duplicate_suppliers(
        model.raw["supplier_cards"], model.staged("po_headers")
    )


def repeated_lines(model: Model) -> DataFrame:
    """Find order lines with duplicate rows or multiple versions."""
    distinct_df = worklists.distinct_rows(model.raw["po_lines"])
    return worklists.repeated_lines(distinct_df, model.staged("receipts"))


def unknown_items(model: Model) -> DataFrame:
    """Find ordered items without an item card."""
    return worklists.unknown_items(model.staged("po_lines"), model.staged("item_cards"))


def category_mismatches(model: Model) -> DataFrame:
    """Find items with two conflicting categories."""
    return worklists.category_mismatches(model.staged("item_cards"))


def order_defects(model: Model) -> DataFrame:
    """Find orders missing lines, an exchange rate quote or a valid supplier card."""
    table_names = ("po_headers", "po_lines", "fx_rates", "supplier_cards")
    return worklists.order_defects(*map(model.staged, table_names))


def receipt_defects(model: Model) -> DataFrame:
    """Find receipts that conflict with their order or lack an accepted/rejected quantity split."""
    receipts_df = model.staged("receipts")
    headers_df = model.staged("po_headers")
    return worklists.receipt_defects(
        receipts_df, model.latest_lines, headers_df, model.settings.as_of
    )


def timezone_shifts(model: Model) -> DataFrame:
    """Profile receipts whose date depends on the time zone."""
    return profiles.timezone_shifts(model.staged("receipts"), model.staged("po_lines"))


def get_line_rows_with_currency(model: Model) -> DataFrame:
    """Return all staged line rows with their order's currency."""
    return profiles.with_currency(model.staged("po_lines"), model.staged("po_headers"))


def currency_ratios(model: Model) -> DataFrame:
    """Compute the ratios of converted foreign-currency prices to rouble prices."""
    prices_df = profiles.with_rouble_prices(
        *map(model.staged, ("po_lines", "po_headers", "fx_rates"))
    )
    return profiles.currency_ratios(prices_df, prices_df)


def unit_profile(model: Model) -> DataFrame:
    """Profile the usage of each unit of measure."""
    reference_dfs = map(model.staged, ("item_cards", "uom"))
    return profiles.unit_profile(get_line_rows_with_currency(model), *reference_dfs)


def price_dispersion(model: Model) -> DataFrame:
    """Measure price variation within items and overall."""
    return profiles.price_dispersion(get_line_rows_with_currency(model))


def _aggregate_metrics(
    df: DataFrame, metrics: dict[str, Expression], **extra_aggs: Expression
) -> DataFrame:
    """Aggregate `df` into one report row per metric.

    Each key of `metrics` is a check ID, optionally followed by a space and a metric name, which
    defaults to 'n'. `extra_aggs` are added as columns to every row.
    """
    metric_structs = []
    for label, agg_expr in metrics.items():
        check_id, _, metric = label.partition(" ")
        metric_structs.append(
            named_struct(
                check_id=f"'{check_id}'",
                metric=f"'{metric or 'n'}'",
                value=column(agg_expr).cast("double"),
            )
        )
    summary_df = df.agg(
        F.array(*metric_structs).alias("figures"), *aliased_columns(**extra_aggs)
    )
    return summary_df.select(F.inline("figures"), *extra_aggs)


def _compute_order_metrics(model: Model) -> DataFrame:
    """Compute the quality metrics for line versions, receipts and orders."""
    headers_df = model.staged("po_headers")
    as_of = model.settings.as_of
    reference_dfs = map(model.staged, ("fx_rates", "supplier_cards"))
    orders_df = worklists.with_order_conditions(headers_df, *reference_dfs)
    raw_lines_df = model.raw["po_lines"]
    receipts_df = model.staged("receipts")
    rollup_df = rollups.order_rollup(
        raw_lines_df, receipts_df, headers_df, orders_df, as_of
    )
    metrics = {
        "D2": total("extra_copies"),
        "D3": total("edited_lines"),
        "D3b": total("first_qty_received"),
        "D5 shifted": total("shifted"),
        "D5 flipped": total("flipped"),
        "D6": total("lacks_quote", where="has_lines"),
        "D10": total("on_cancelled_line"),
        "D11": total("before_order"),
        "D13": total("lacks_card", where="has_lines"),
        "D14": total("partly_rejected"),
        "D15 lines": total("future_versions"),
        "D15 receipts": total("after_as_of"),
        "D17": total("headers", where="NOT has_lines"),
        "D17 total": total("headers"),
    }
    summary_df = _aggregate_metrics(rollup_df, metrics, latest_update="max(updated_at)")
    return summary_df.withColumn(
        "latest_update", F.expr("if(metric = 'lines', latest_update, NULL)")
    )


def _compute_reference_data_metrics(model: Model) -> DataFrame:
    """Compute the quality metrics that depend only on supplier and item cards."""
    agg_exprs = aliased_columns(is_shared="min(supplier_id) < max(supplier_id)")
    tax_ids_df = (
        model.staged("supplier_cards")
        .filter("inn IS NOT NULL")
        .groupBy("inn")
        .agg(*agg_exprs)
    )
    supplier_metrics_df = _aggregate_metrics(tax_ids_df, {"D1": "count_if(is_shared)"})
    return supplier_metrics_df.union(
        _aggregate_metrics(category_mismatches(model), {"D12": "count(*)"})
    )


def _compute_item_metrics(cube: DataFrame) -> DataFrame:
    is_item = "grain = 'item' AND item_id IS NOT NULL"
    is_unknown = f"{is_item} AND NOT has_card"
    is_grand_total = "grain = 'all'"
    fractional_ratio = safe_ratio(
        total("fractional_pieces", is_grand_total), total("piece_rows", is_grand_total)
    )
    has_enough_prices = f"{is_item} AND prices >= {profiles.MIN_PRICES}"
    metrics = {
        "D4 items": f"count_if({is_unknown})",
        "D4 rows": total("raw_rows", is_unknown),
        "D8": "count(conflict)",
        "D8b pct": 100 * fractional_ratio,
        "D16 cv_within_item": f"avg(cv) FILTER (WHERE {has_enough_prices})",
        "D16 cv_overall": f"max(cv) FILTER (WHERE {is_grand_total})",
    }
    return _aggregate_metrics(cube.filter("part = 'totals'"), metrics)


def _compute_price_metrics(model: Model) -> DataFrame:
    """Compute the quality metrics for items, units and prices.

    The cube is written to partitioned Parquet so each check reads only the partitions it needs.
    """
    staged_dfs = map(
        model.staged, ("po_lines", "po_headers", "fx_rates", "item_cards", "uom")
    )
    partition_expr = (
        "if(grain = 'price', if(converted IS NULL, 'roubles', 'converted'), 'totals')"
    )
    cube = rollups.price_cube(*staged_dfs).withColumn("part", F.expr(partition_expr))
    with temporary_folder(model.spark, "price-cube") as temp_dir:
        cube.write.parquet(temp_dir, partitionBy="part")
        cube = model.spark.read.schema(cube.schema).parquet(temp_dir)
        totals = (
            cube.filter("part = 'totals' AND grain = 'all'")
            .select("raw_rows")
            .collect()
        )
        row_count = sum(row.raw_rows for row in totals)
        roubles_df, converted_df = (
            cube.filter(F.col("part") == part) for part in ("roubles", "converted")
        )

        def compute_currency_metrics() -> DataFrame:
            ratios_df = profiles.currency_ratios(
                roubles_df, converted_df, "raw_rows", row_count
            )
            return ratios_df.select(
                *aliased_columns(
                    check_id="'D7'", metric="currency", value="median_ratio"
                )
            )

        def compute_unit_metrics() -> DataFrame:
            prices_df = roubles_df.filter("uom_code IS NOT NULL")
            medians_df = compute_exact_median(
                prices_df, ["uom_code"], "price", "raw_rows", row_count
            )
            return model.dim_uom.join(medians_df, "uom_code", "left").select(
                *aliased_columns(
                    check_id="'D9'", metric="uom_code", value="double(median)"
                )
            )

        return _run_and_union_checks(
            model,
            [
                compute_currency_metrics,
                compute_unit_metrics,
                partial(_compute_item_metrics, cube),
            ],
        )


def build_quality_report(model: Model) -> DataFrame:
    """Build the report of all nineteen quality checks, with one row per `check_id` and `metric`.

    Lines are scanned twice, once to compare raw strings and once for prices. Receipts are scanned
    once.
    """
    count_checks = [
        partial(check, model)
        for check in (_compute_order_metrics, _compute_reference_data_metrics)
    ]
    metric_dfs = run_concurrently(
        model.spark,
        partial(_run_and_union_checks, model, count_checks),
        partial(_compute_price_metrics, model),
    )
    check_number = F.expr("int(regexp_substr(check_id, '[0-9]+'))")
    return (
        union_by_name(metric_dfs)
        .coalesce(1)
        .sortWithinPartitions(check_number, "check_id", "metric")
    )
