"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from skytally.operators.skew import HOT_KEY_ROWS_SETTING
from skytally.session import build_session, session_settings
from tests import odd_tables
from tests.support import write_tables

# The sample week includes this zone's DST gap, which exposes any time zone dependence.
NON_UTC_TIMEZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": NON_UTC_TIMEZONE,
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd):
    return write_tables(tmp_path_factory.mktemp("odd"), files=3, **odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_busy_keys(spark):
    """Lower the hot-key threshold so that small tables also exercise skew handling."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        yield
