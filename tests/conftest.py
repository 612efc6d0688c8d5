"""Shared fixtures for the Spark session and input directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from reelmart.session import build_session, temporary_settings
from tests import inputs, odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session far from UTC, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return inputs.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return inputs.write_tables(
        tmp_path_factory.mktemp("example"), **inputs.EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return inputs.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_input(tmp_path_factory):
    """Return a factory that writes tables to a new input directory; omitted tables are empty."""
    return lambda **tables: inputs.write_tables(
        tmp_path_factory.mktemp("input"), **tables
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def unreadable():
    """Return a context manager that temporarily corrupts a partition so reads and rewrites fail."""

    @contextmanager
    def corrupt_partition(directory: str, partition: int):
        files = Path(directory).rglob(f"table_partition={partition}/*.parquet")
        original_contents = {file: file.read_bytes() for file in files}
        assert original_contents
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
        for file, content in original_contents.items():
            file.write_bytes(content)

    return corrupt_partition
