"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom.runtime.session import build_session
from clickloom.sources.tables import TABLE_SCHEMAS
from tests import awkward_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given() -> Path:
    """Return the directory containing the provided tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(given) -> str:
    return str(given / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name in TABLE_SCHEMAS:
        write_table(
            tables_dir / f"{name}.parquet", name, getattr(awkward_tables, name)()
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(tables_dir / f"{name}.parquet", name, [])
    return str(tables_dir)


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)
