"""Helpers for publishing query output and loading the model used by reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.model import Model, open_model
from spendloom.plans.star_schema import StoredModel
from spendloom.settings import Settings
from spendloom.sources.layout import Layout
from spendloom.sources.scratch import new_scratch_path
from spendloom.sources.warehouse import Warehouse

NIGHTLY_MODEL_JOB = "nightly_model"
MAILED_PRICE_LISTS_JOB = "mailed_price_lists"


def get_job_warehouse(
    spark: SparkSession, settings: Settings, job_name: str
) -> Warehouse:
    """Return the job's warehouse under `output_dir`, or a new scratch one if that is not set."""
    path = (
        f"{settings.output_dir}/{job_name}"
        if settings.output_dir
        else new_scratch_path(spark, job_name)
    )
    return Warehouse(spark, path)


def publish_table(
    df: DataFrame, settings: Settings, name: str, layout: Layout = Layout()
) -> DataFrame:
    """Publish a standalone table, replacing its previous version, and return the stored table."""
    return get_job_warehouse(df.sparkSession, settings, name).store(name, df, layout)


def load_reporting_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Model:
    """Load the model published to the output directory by the nightly refresh, if there is one.

    Its raw tables are read as of the refresh's run time. If there is no release, the model is
    computed from the raw tables.
    """
    source_model = open_model(spark, data_dir, settings)
    if settings.output_dir:
        release = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB).current()
        if release.number:
            model_at_refresh = source_model.seen_at(
                datetime.fromisoformat(release.position["run_at"])
            )
            return StoredModel(release, settings, model_at_refresh.raw)
    return source_model
