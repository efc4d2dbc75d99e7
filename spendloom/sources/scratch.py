"""Intermediate results in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting: on a cluster, a temporary folder would not
    be visible to other machines and would vanish with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spendloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch path that is deleted on exit. Use `materialize` on results needed later."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without running an extra job."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `materialize`, but as Parquet, for large tables whose consumers each read a subset."""
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
