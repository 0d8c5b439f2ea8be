import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tabulon.session import build_session
from tests import awkward
from tests.support import (
    LARGE_DATA_CONF,
    CapturedWrite,
    get_executed_plan,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time and a large UTC offset to expose time zone dependencies.
    session = build_session(
        "tabulon-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def writes(monkeypatch):
    """Capture every Parquet and text write made by the test, along with its physical plan."""
    captured_writes = []

    def patch_writer(file_format):
        original_write = getattr(DataFrameWriter, file_format)

        def capture_write(writer, path):
            captured_writes.append(
                CapturedWrite(file_format, path, get_executed_plan(writer._df))
            )
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, file_format, capture_write)

    patch_writer("parquet")
    patch_writer("text")
    return captured_writes


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
