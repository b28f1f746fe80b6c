"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import skyledger
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    package_root = str(Path(skyledger.__file__).parent.parent)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.executorEnv.PYTHONPATH", package_root)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> Path:
    """Write small edge-case input tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module", params=["samples", "odd"])
def data_dir(request, samples, odd_folder) -> str:
    """Return the input directory, parametrised over the sample and edge-case tables."""
    return str(samples / "sf0.01" if request.param == "samples" else odd_folder)
