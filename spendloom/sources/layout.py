"""Physical layout of Parquet tables, enabling data skipping and shuffle-free joins."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.files import Folder

PARTITION_COL = "part"

# Key lookups prune row groups by min/max statistics and Bloom filter, then pages by min/max.
LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 2**17,
    "parquet.page.row.count.limit": 1024,
}
# A scan probes hundreds of keys, so the false positive rate must be far below the default.
_BLOOM_FILTER_FPP = 1e-4
_MAX_BLOOM_FILTER_COLUMNS = 2
_CATALOG_LOCK = threading.Lock()
# Marker file for a write with a bucket too large for one task. Spark's scans ignore it.
_SKEW_MARKER = "_LOPSIDED"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SKEW_SETTING = "spark.sql.adaptive.skewJoin.skewedPartition"


@dataclass(frozen=True)
class Layout:
    """Partitioning, bucketing and sort order of a table.

    Attributes:
        partition_by: SQL expression that partitions the table into subdirectories.
        cluster_by: Sort columns within each file. The first two string columns get Bloom filters,
            so either can be used for lookups.
        buckets: Number of Spark buckets per partition, hashed on `cluster_by`. Identically bucketed
            tables are joined and grouped on those columns without a shuffle. However, each bucket
            is read by one task, so if a hot key skews a bucket, the table is read as plain Parquet
            files, which can be split across any number of tasks.
        unique: Whether `cluster_by` is a unique key. If so, buckets are not skewed, so each is
            written by one task, and identically bucketed input is not shuffled at all.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    buckets: int = 0
    unique: bool = False

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition for `write`, if the table is partitioned."""
        if not self.partition_by:
            return df
        distribution_cols = {PARTITION_COL: F.expr(self.partition_by)}
        if self.buckets and self.unique:
            return df.repartition(self.buckets, *self.cluster_by).withColumns(
                distribution_cols
            )
        if self.buckets:
            distribution_cols["_bucket"] = self._bucket()
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return (
            df.withColumns(distribution_cols)
            .hint("rebalance", *distribution_cols)
            .drop("_bucket")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame prepared by `dealt` to a new directory."""
        partition_cols = [PARTITION_COL] if self.partition_by else []
        if self.cluster_by and not self.buckets:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        writer = (
            df.write.format("parquet")
            .options(**self._options(df))
            .partitionBy(partition_cols)
        )
        writer = writer.option(
            "compression", df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
        )
        if self.buckets:
            writer = writer.bucketBy(self.buckets, *self.cluster_by).sortBy(
                *self.cluster_by
            )
            table_dir = Folder(df.sparkSession, path)
            writer.saveAsTable(
                _get_catalog_name(table_dir.absolute), path=table_dir.absolute
            )
            if self._is_lopsided(table_dir):
                table_dir.create_text(_SKEW_MARKER, "")
        else:
            writer.save(path)

    def read_buckets(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed table via the catalog, Spark's only source of bucketing metadata."""
        table_dir = Folder(spark, path)
        if table_dir.names(_SKEW_MARKER):
            return spark.read.schema(schema).parquet(path)
        location = table_dir.absolute
        bucket_cols = ", ".join(self.cluster_by)
        table_name = _get_catalog_name(location)
        escaped_location = location.replace("'", r"\'")
        with _CATALOG_LOCK:
            if not spark.catalog.tableExists(table_name):
                spark.sql(
                    f"""CREATE TABLE {table_name} ({schema}) USING parquet PARTITIONED BY ({PARTITION_COL})
                        CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS
                        LOCATION '{escaped_location}'"""
                )
                spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.cluster_by), F.lit(self.buckets))

    def _is_lopsided(self, table_dir: Folder) -> bool:
        """Return whether the largest bucket exceeds Spark's adaptive skew join thresholds."""
        spark = table_dir.spark
        total_bytes = table_dir.size("")
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        threshold_bytes = parse_bytes(
            spark.conf.get(f"{_SKEW_SETTING}ThresholdInBytes")
        )
        if total_bytes <= threshold_bytes:
            return False
        bucket_counts = (
            spark.table(_get_catalog_name(table_dir.absolute))
            .groupBy(self._bucket())
            .count()
        )
        max_rows, total_rows = (
            bucket_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        avg_other_rows = (total_rows - max_rows) / max(self.buckets - 1, 1)
        skew_factor = float(spark.conf.get(f"{_SKEW_SETTING}Factor"))
        return (
            total_bytes * max_rows > threshold_bytes * total_rows
            and max_rows > skew_factor * avg_other_rows
        )

    def _options(self, df: DataFrame) -> dict[str, object]:
        if not self.cluster_by:
            return {}
        options = LOOKUP_WRITE_OPTIONS | {
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.candidates.number": 9,
        }
        dtypes = dict(df.dtypes)
        for name in [c for c in self.cluster_by if dtypes[c] == "string"][
            :_MAX_BLOOM_FILTER_COLUMNS
        ]:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.fpp#{name}"] = _BLOOM_FILTER_FPP
        return options


def build_monthly_layout(
    date_col: str,
    cluster_by: Sequence[str] = (),
    buckets: int = 0,
    unique: bool = False,
) -> Layout:
    """Build a layout partitioned by the month of a date column."""
    return Layout(f"trunc({date_col}, 'MONTH')", cluster_by, buckets, unique)


def _get_catalog_name(location: str) -> str:
    return f"spendloom_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
