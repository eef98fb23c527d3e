"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tillwatch.runtime.session import build_session
from tillwatch.runtime.settings import BUCKET_BYTES, SLICE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On small inputs, rendering query plans and JIT compilation cost more than execution.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with DST to expose time-zone-dependent logic.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("tillwatch-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session that forces slicing and partitioning of small data and disables auto-broadcast."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS.key, 25)
    session.conf.set(BUCKET_BYTES.key, 3000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with enough fraudsters to train a model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, awkward_data.build_tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_data.write_tables(data_dir, {})
    return str(data_dir)
