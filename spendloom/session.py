"""Spark session settings and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maximum number of keys pushed down to a scan as an IN list.
MAX_LISTED_KEYS = 128
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RUNTIME_DEFAULTS = {
    # A single order, item or supplier can account for a third of a table. Split skewed join
    # partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Spark estimates table size from compressed files and would broadcast millions of fact rows.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Parsing text is expensive, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables partitioned by month have too few directories to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Parquet checks IN list keys individually up to this limit, then uses their min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_LISTED_KEYS),
    # Streaming state never expires, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # JSON objects with duplicate keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run hundreds of short stages, so per-stage and per-call overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. `master` defaults to `spark-submit`'s."""
    builder = SparkSession.builder.appName("spendloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until garbage collection runs on the driver, so they accumulate during a
    long job. A value already set on the session is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
