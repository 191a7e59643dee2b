"""Shared fixtures for the local Spark session and the sample data directory."""

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from lobbygraph.plans.limits import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from lobbygraph.session import build_session, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    return build_session("lobbygraph-tests", "local[*]", config)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_data_dir(request) -> str:
    """Parametrize over the sample tables and, if available, a variant with nulls, duplicate rows and duplicate keys."""
    directory = sample_folder(request.param)
    if request.param == "odd" and not os.path.isdir(directory):
        pytest.skip(f"there is no {directory}")
    return directory


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def tight_limits(configure) -> None:
    """Force small inputs through the large-input code paths: no broadcasts, salted joins and small chunks."""
    configure(
        {
            BROADCAST_ROWS_KEY: 0,
            TASK_ROWS_KEY: 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request) -> None:
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
