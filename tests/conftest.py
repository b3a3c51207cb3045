import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with daylight saving, to expose any conversion of station time."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to a dataset with realistic size and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(params=["tables", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path to an output directory that doesn't exist yet."""
    return str(tmp_path / "output")
