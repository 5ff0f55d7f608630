"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from caskline.session import build_session
from tests.rough_data import generate_dirty_tables
from tests.support import LARGE_DATA_SETTINGS, override_spark_conf, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so that small inputs are executed like large ones."""
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def tiny():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new input directory, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
