"""Shared fixtures for the Spark session and the input data folders."""

import os
from pathlib import Path

import pytest

from cambist.session import build_session
from cambist.sources import scratch
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Far from UTC, with DST and a half-hour offset, to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # The remaining settings are tuned for thousands of jobs with only a few rows each.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
        ),
        "spark.default.parallelism": "3",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def shared(monkeypatch, tmp_path_factory) -> Path:
    """Isolate the shared folder per test so it can be checked for leftover intermediate tables."""
    folder = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(folder))
    return folder


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return awkward_tables.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        awkward_tables.append_parquet_file(folder, table_name, rows)
    return str(folder)
