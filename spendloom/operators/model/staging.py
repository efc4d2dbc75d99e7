"""Parse all-string extracts into typed columns. Unparseable values become null; rows are kept."""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import parsing
from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import ONE_DAY, Period
from spendloom.operators.common.rows import create_df_from_array, union_by_name

# Source format of each typed column in the extracts. Unlisted columns remain strings.
COLUMN_FORMATS = {
    "line_no": parsing.WHOLE_NUMBER,
    "qty": parsing.QUANTITY,
    "price": parsing.QUANTITY,
    "plan_price": parsing.QUANTITY,
    "qty_received": parsing.QUANTITY,
    "factor_to_base": parsing.QUANTITY,
    "rate_to_rub": parsing.RATE,
    "planned_delivery_date": parsing.DATE,
    "valid_from": parsing.DATE,
    "valid_to": parsing.DATE,
    "rate_date": parsing.DATE,
    "order_dttm_msk": parsing.LOCAL_TIME,
    "updated_at": parsing.LOCAL_TIME,
    "received_at_utc": parsing.INSTANT,
}


def _null_if_empty(name: str) -> str:
    return f"if({name} = '', NULL, {name})"


def parse_column(name: str) -> Column:
    """Parse a raw column into its typed value. Strings are never trimmed or case-folded."""
    if name in COLUMN_FORMATS:
        return COLUMN_FORMATS[name].read(name)
    return F.expr(
        "is_current <=> '1'" if name == "is_current" else _null_if_empty(name)
    )


def parse_columns(raw: DataFrame) -> DataFrame:
    """Parse every string column of an extract; other columns pass through unchanged."""
    parsed_cols = [
        parse_column(name) if dtype == "string" else name for name, dtype in raw.dtypes
    ]
    return raw.select(*parsed_cols).toDF(*raw.columns)


def nullify_empty_strings(raw: DataFrame) -> DataFrame:
    """Replace empty strings with null, leaving all other values unchanged."""
    return raw.selectExpr(
        *(
            f"{_null_if_empty(name)} AS {name}" if dtype == "string" else name
            for name, dtype in raw.dtypes
        )
    )


def raw_period_predicate(name: str, period: Period) -> Column:
    """Build a predicate for raw date or timestamp strings within a period.

    Parseable values sort chronologically as strings, so the range can be pushed down to the
    Parquet or database scan. Some unparseable strings may also match.
    """
    return F.expr(f"{name} >= '{period.first}' AND {name} < '{period.last + ONE_DAY}'")


def filter_updated_between(
    raw: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Keep raw rows with a parseable `updated_at` between `since` and `until`, inclusive."""
    in_range = f"updated_at BETWEEN '{since}' AND '{until}'"
    return raw.filter(in_range).filter(parse_column("updated_at").isNotNull())


def find_unparseable_rows(table_name: str, raw: DataFrame) -> DataFrame:
    """Return rows with unparseable values, with the failed column names and the original row."""
    typed_columns = [name for name in raw.columns if name in COLUMN_FORMATS]
    parse_failures = {
        name: F.expr(f"{name} != ''") & parse_column(name).isNull()
        for name in typed_columns
    }
    any_failed = reduce(operator.or_, parse_failures.values(), F.lit(False))
    failed_columns = F.array(
        *(F.when(failed, name) for name, failed in parse_failures.items())
    )
    map_entries = ", ".join(f"'{name}', {name}" for name in raw.columns)
    return raw.filter(any_failed).select(
        *aliased_columns(
            table_name=F.lit(table_name),
            unreadable_columns=F.array_compact(failed_columns.cast("array<string>")),
            original=f"map({map_entries})",
        )
    )


def count_unparseable_values(unparseable_rows: DataFrame) -> DataFrame:
    """Count the rows from `find_unparseable_rows` by table, column and raw value."""
    return (
        unparseable_rows.selectExpr(
            "table_name", "original", "explode(unreadable_columns) AS column_name"
        )
        .groupBy(
            "table_name",
            "column_name",
            *aliased_columns(raw_value="original[column_name]"),
        )
        .agg(*aliased_columns(row_count="count(*)"))
    )


def unpivot_text_cells(table_name: str, raw: DataFrame) -> DataFrame:
    """Unpivot an all-string table to one row per cell, as input for `profile_text_columns`.

    Each column also gets an uncounted placeholder row, so an empty table is still profiled.
    """
    cells = raw.unpivot([], raw.columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    placeholders = create_df_from_array(
        raw.sparkSession, "column_name", F.lit(raw.columns)
    )
    return union_by_name([cells, placeholders]).withColumn(
        "table_name", F.lit(table_name)
    )


def profile_text_columns(cells: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column to check for data loss."""
    return (
        cells.groupBy("table_name", "column_name", "value")
        .agg(*aliased_columns(rows="sum(rows)"))
        .groupBy("table_name", "column_name")
        .agg(
            *aliased_columns(
                row_count=total("rows"),
                null_count=total("rows", where="value IS NULL"),
                distinct_count="count(value)",
                char_count=total("rows * length(value)"),
            )
        )
    )
