"""Shared pytest fixtures: a session-scoped SparkSession and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from spendloom import Warehouse, build_session
from tests.crowded_data import write_dense_tables

# The tests run thousands of tiny stages, which don't benefit from large memory pages or full
# JIT optimization.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    pythonpath_conf = {"spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1])}
    session = build_session("local[*]", SMALL_DATA_SETTINGS | pythonpath_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def crowded_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("crowded")
    write_dense_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["small_data", "crowded_data"])
def any_data(request) -> str:
    """Run a test on both the sample data and synthetic data with ties, nulls and bad values."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark configs, and restore them after the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
