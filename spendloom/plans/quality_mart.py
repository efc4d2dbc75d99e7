"""The persisted data quality mart of daily defect counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.operators.quality.audits import count_daily_defects, compute_defect_trend
from spendloom.sources.layout import build_monthly_layout
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Release, Warehouse


def update_quality_mart(
    warehouse: Warehouse, line_fact_df: DataFrame, receipt_fact_df: DataFrame
) -> Release:
    """Upsert daily defect counts into `mart_dq` by load date, from facts for some or all dates.

    Rerunning a date replaces its rows and preserves the other dates. The mart has only six rows
    per day, so the trend is recomputed in full.
    """
    defects_df = count_daily_defects(line_fact_df, receipt_fact_df)
    with warehouse.draft() as draft:
        if "mart_dq" in draft:
            defects_df = materialize(defects_df)
            other_dates_df = draft["mart_dq"].join(defects_df, "load_date", "left_anti")
            defects_df = defects_df.union(other_dates_df.select(*defects_df.columns))
        draft.replace(
            "mart_dq",
            compute_defect_trend(defects_df),
            build_monthly_layout("load_date"),
        )
        return draft.publish()
