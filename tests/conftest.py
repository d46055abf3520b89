from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from askline.session import BROADCAST_BYTES, TASK_ROWS, WHOLE_FILE_BYTES, build_session
from askline.sources.tables import Outputs

pytest.register_assert_rewrite("tests.comparison")

# Thresholds low enough that a few dozen rows exercise the large-table code paths.
_LOW_LIMIT_CONFIG = {
    TASK_ROWS: "25",
    BROADCAST_BYTES: "600",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    for name, value in _LOW_LIMIT_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name in _LOW_LIMIT_CONFIG:
        spark.conf.unset(name)


@pytest.fixture
def tiny_file_blocks(spark) -> Iterator[None]:
    """Lower the size thresholds so a file of a few kilobytes is treated as large and read in several splits."""
    limits = {WHOLE_FILE_BYTES: "1000", "spark.sql.files.maxPartitionBytes": "1500"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture(params=["fits one task", "spread over tasks"])
def either_size(request) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "spread over tasks":
        request.getfixturevalue("tight_limits")
