"""File-based notifications of loaded order lines, for streaming jobs that wait for those lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.session import configure_session

_SCHEMA = "order_id STRING, line_no INT, loaded_at TIMESTAMP_NTZ"


def write_announcements(lines: DataFrame, directory: str) -> None:
    """Append each line's key and `loaded_at` business time. Duplicates are harmless."""
    lines.select("order_id", "line_no", "loaded_at").write.mode("append").parquet(
        directory
    )


def stream_announcements(spark: SparkSession, directory: str) -> DataFrame:
    """Stream load notifications from a directory, which does not have to exist yet."""
    return (
        configure_session(spark)
        .readStream.schema(_SCHEMA)
        .parquet(f"{directory}/*.parquet")
    )
