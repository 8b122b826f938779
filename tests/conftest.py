"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.messy_data import generate_messy_tables
from tests.support import write_exports
from tillhouse.session import build_session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tillhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_exports() -> str:
    """Sample dataset of a few thousand orders with realistic data quality issues."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_exports() -> str:
    """Dataset ten times the sample size, for models and sketches that need more data."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_exports(tmp_path_factory) -> str:
    """Small dataset with a high rate of every kind of data quality issue."""
    return write_exports(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    """Dataset in which every table exists but is empty."""
    return write_exports(tmp_path_factory.mktemp("empty"), {})
