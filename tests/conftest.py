"""Shared fixtures for Spark sessions and test data directories."""

import logging
import os

import pytest

from tests import odd_marketplace
from tests.support import write_tables
from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch jobs that shift wall-clock timestamps.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    """Data directory with about 400 orders."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with about 4,000 orders, enough to train the models."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_marketplace.build_tables())


@pytest.fixture(scope="session")
def one_order_dir(tmp_path_factory):
    first_rows = {
        name: rows[:1] for name, rows in odd_marketplace.build_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("one_order"), first_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tillsight")
    return caplog
