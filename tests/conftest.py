from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from leadtime.session import build_session
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "leadtime-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Increase the code cache because one JVM compiles the query plans for the whole suite.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
