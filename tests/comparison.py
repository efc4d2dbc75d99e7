"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.sources.schemas import SCHEMAS


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and allowing a small float tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, **extra_tables: DataFrame
) -> None:
    """Assert that `actual` matches a DuckDB query over the input tables and any `extra_tables`."""
    with create_duckdb_connection(data_dir) as connection:
        for name, df in extra_tables.items():
            connection.register(name, df.toArrow())
        assert_tables_equal(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())
