"""Shared fixtures for Spark sessions and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_market import write_market_tables
from tickloom.operators.lookup import BROADCAST_BYTES
from tickloom.operators.skew import SMALL_GROUP_ROWS
from tickloom.session import build_session
from tickloom.sources.sizes import SMALL_INPUT_BYTES


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many short queries, for which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale plans on small inputs, in a time zone with DST."""
    session = spark.newSession()
    for name, value in {
        SMALL_INPUT_BYTES: -1,
        SMALL_GROUP_ROWS: 20,
        BROADCAST_BYTES: 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session", params=["spark", "crowded_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the plans for uniform data and once with those for skewed data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("market")
    write_market_tables(folder)
    return str(folder)
