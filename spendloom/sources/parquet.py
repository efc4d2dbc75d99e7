"""Readers for Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from spendloom.functions.columns import aliased_columns
from spendloom.session import configure_session
from spendloom.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.parquet` (a file or directory) with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{directory}/{name}.parquet")
    )


def get_file_metadata_columns() -> list[Column]:
    """Return columns for the source file's `path` and `version` (size and modification time)."""
    version = (
        "_metadata.file_size || '@' || unix_micros(_metadata.file_modification_time)"
    )
    return aliased_columns(path="_metadata.file_path", version=version)


class ParquetInputs(Mapping[str, DataFrame]):
    """Lazy mapping of names to input tables in a directory. Only accessed tables have to exist."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._folder, name)
        return self._opened[name]

    def list_files(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """List the `path` and `version` of each file in the given tables without opening any.

        Clears the DataFrame cache so that subsequent reads include every listed file.
        """
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listings = {
            name: reader.load(f"{self._folder}/{name}.parquet") for name in names
        }
        self._opened.clear()
        return {
            name: files.select(*get_file_metadata_columns())
            for name, files in listings.items()
        }

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
