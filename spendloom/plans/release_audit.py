"""Weekly line-level reconciliation of a published release against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import month_of
from spendloom.functions.decimals import money_total, round_decimal
from spendloom.operators.common.compare import diff_by_key
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY, VERSION_ORDER
from spendloom.operators.quality.audits import TURNOVER_TOLERANCE
from spendloom.plans.model import Model
from spendloom.sources.scratch import materialize_as_parquet, temporary_folder
from spendloom.sources.warehouse import Release, Warehouse

_COMPARED_COLUMNS = [*VERSION_ORDER, "version_cnt", "amount_rub"]


def audit_release(
    warehouse: Warehouse, release: Release, source_model: Model
) -> Release:
    """Reconcile the stored line fact with one recomputed from the source, over the full history.

    The audited release is not modified. Results are written to a separate warehouse:
    `differing_lines` labels each mismatch as 'lost', 'extra' or 'stale', and `monthly_totals` holds
    the totals of both sides and flags differences that exceed the tolerance.
    """
    columns = [*LINE_KEY, *_COMPARED_COLUMNS, "order_date"]
    stored_df = release["fct_po_line"].select(*columns)
    source_model = source_model.using(latest_lines=source_model.counted_lines)
    with temporary_folder(
        warehouse.spark, "audit"
    ) as temp_dir, warehouse.draft() as draft:
        source_df = materialize_as_parquet(
            source_model.lines.select(*columns), temp_dir
        )
        draft.replace("differing_lines", _find_mismatched_lines(stored_df, source_df))
        draft.replace("monthly_totals", _compare_monthly_totals(stored_df, source_df))
        return draft.publish(audited_release=release.number)


def _find_mismatched_lines(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    def build_active_amount_sql(side: str) -> str:
        return f"if({side}.status <=> 'active', {side}.amount_rub, 0)"

    match_condition = " AND ".join(
        f"old.{col_name} <=> new.{col_name}" for col_name in _COMPARED_COLUMNS
    )
    return (
        diff_by_key(stored_df, source_df, LINE_KEY)
        .filter(f"NOT ({match_condition})")
        .select(
            *LINE_KEY,
            month_of("coalesce(new.order_date, old.order_date)"),
            *aliased_columns(
                finding="decode(difference, 'only_new', 'lost', 'only_old', 'extra', 'stale')",
                source_amount_rub=round_decimal(build_active_amount_sql("new"), 20, 2),
                stored_amount_rub=round_decimal(build_active_amount_sql("old"), 20, 2),
            ),
        )
    )


def _compare_monthly_totals(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return (
        stored_df.withColumn("is_stored", F.lit(True))
        .union(source_df.withColumn("is_stored", F.lit(False)))
        .groupBy(month_of("order_date"))
        .agg(
            *aliased_columns(
                source_lines="count_if(NOT is_stored)",
                stored_lines="count_if(is_stored)",
                source_rub=money_total(
                    "amount_rub", where=f"{IS_ACTIVE} AND NOT is_stored"
                ),
                stored_rub=money_total(
                    "amount_rub", where=f"{IS_ACTIVE} AND is_stored"
                ),
            )
        )
        .withColumn(
            "has_gap", ~F.expr(TURNOVER_TOLERANCE.holds("source_rub", "stored_rub"))
        )
    )
