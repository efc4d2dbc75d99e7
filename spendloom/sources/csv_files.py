"""Readers and writers for semicolon-separated extracts and comma-separated reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.common.rows import union_by_name
from spendloom.session import run_concurrently, configure_session
from spendloom.sources.csv_records import DEFECT_TYPE, irregular_lines, split_records
from spendloom.sources.schemas import EXTRACT_COLUMNS, SCHEMAS

MALFORMED, DEFECT = "malformed", "defect"

# Quotes in quoted fields are escaped by doubling, and there is no other escape character.
# Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXTRACT_CSV_OPTIONS = {**_CSV_OPTIONS, "sep": ";"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def find_irregular_files(
    spark: SparkSession, directory: str, names: Collection[str]
) -> dict[str, list[str]]:
    """Find each extract's files with lines that are not simple CSV records, in a single scan."""

    def select_irregular_paths(name: str) -> DataFrame:
        irregular_df = irregular_lines(
            _read_text_lines(spark, directory, name), len(EXTRACT_COLUMNS[name])
        )
        return irregular_df.select(F.lit(name).alias("extract"), "_metadata.file_path")

    file_rows = union_by_name(map(select_irregular_paths, names)).distinct().collect()
    return {
        name: [path for extract, path in file_rows if extract == name] for name in names
    }


def _read_text_lines(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return configure_session(spark).read.text(f"{directory}/{name}.csv", lineSep="\n")


def read_extract(
    spark: SparkSession,
    directory: str,
    name: str,
    irregular_paths: list[str] | None = None,
) -> DataFrame:
    """Read `<directory>/<name>.csv` (a file or directory) as string columns mapped by position.

    Bad values never fail the load, and values are unchanged except that empty strings become null.
    For a record with the wrong field count or a misplaced quote, `malformed` holds the raw text and
    `defect` holds the file, line number and reason; its other columns are undefined. Every line is
    therefore either loaded or reported.

    All files are splittable across tasks. Files with one simple record per line go directly to
    Spark's CSV reader; only the others need record boundary detection first. Pass these as
    `irregular_paths` if `find_irregular_files` has already identified them.
    """
    path = f"{directory}/{name}.csv"
    n_fields = len(EXTRACT_COLUMNS[name])
    lines = _read_text_lines(spark, directory, name)
    if irregular_paths is None:
        irregular_paths = find_irregular_files(spark, directory, [name])[name]
    is_irregular = F.col("_metadata.file_path").isin(irregular_paths)
    regular_df = (
        spark.read.options(**_EXTRACT_CSV_OPTIONS)
        .csv(path, SCHEMAS[name])
        .filter(~is_irregular)
    )
    null = F.lit(None)
    regular_df = regular_df.withColumns(
        {MALFORMED: null.cast("string"), DEFECT: null.cast(DEFECT_TYPE)}
    )
    if not irregular_paths:
        return regular_df
    fields = F.from_csv(
        "value", SCHEMAS[name], _EXTRACT_CSV_OPTIONS | {"lineSep": "\n"}
    )
    parsed_df = split_records(lines, irregular_paths, n_fields).withColumn(
        "fields", fields
    )
    return regular_df.union(
        parsed_df.selectExpr("fields.*", "if(defect IS NULL, NULL, value)", "defect")
    )


def write_extracts(
    spark: SparkSession, tables: Mapping[str, DataFrame], directory: str
) -> None:
    """Write the seven raw tables to a new directory in the format that `read_extract` expects."""

    def write_extract(name: str) -> None:
        tables[name].write.options(**_EXTRACT_CSV_OPTIONS).csv(
            f"{directory}/{name}.csv"
        )

    run_concurrently(spark, *(partial(write_extract, name) for name in EXTRACT_COLUMNS))


def write_report(report: DataFrame, path: str) -> None:
    """Export a report to a new directory. Part file names sort in row order."""
    report.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report as strings, taking column names from the header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)


def read_decisions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually edited CSV in report format, failing on a mismatched header or bad row."""
    reader = configure_session(spark).read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema, multiLine=True)
