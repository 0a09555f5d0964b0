"""Shared pytest fixtures for the Spark session and source tables."""

import os
from pathlib import Path

import pytest

from martwright.operators.skew import HOT_KEY_ROWS_OPTION
from martwright.session import create_session
from tests.awkward import generate_edge_case_tables
from tests.shop import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            # The tables are tiny, so large buffers and verbose query plans only add overhead.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.martwright.buckets": "2",
            "spark.martwright.filesPerBatch": "2",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # A non-UTC zone with daylight saving exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark):
    """Set session options for one test and restore them afterwards."""
    original_conf = spark.conf.getAll
    changed_options = set()

    def set_for_test(option: str, value: str) -> None:
        changed_options.add(option)
        spark.conf.set(option, value)

    yield set_for_test
    for option in changed_options:
        spark.conf.unset(option)
        if option in original_conf:
            spark.conf.set(option, original_conf[option])


@pytest.fixture(
    params=[1_000_000, 10, 1], ids=["no_hot_keys", "some_hot_keys", "all_keys_hot"]
)
def any_plan(request, set_option):
    """Vary the hot-key threshold to test the regular plan, the skew plan and a mix of both."""
    set_option(HOT_KEY_ROWS_OPTION, str(request.param))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that contains the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small source tables with many ties, gaps and malformed values."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
