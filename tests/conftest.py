"""Shared fixtures for the Spark session and the test archives."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from corpus_topics.runtime import BROADCAST_LIMIT_SETTING
from tests.support.archives import build_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone far from UTC, so that tests fail if a date depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Shanghai")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def no_broadcast(spark):
    """Set the broadcast limit to zero, so that every lookup table and model exceeds it."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture(params=["broadcast", "join"])
def either_strategy(request):
    """Run a test once with the broadcast strategy and once with the join fallback."""
    if request.param == "join":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_archive(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_archive(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})
