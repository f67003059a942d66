"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pulsemart.operators import skew
from pulsemart.session import build_session
from pulsemart.sinks.outbox import Outbox
from pulsemart.streaming.runtime import STATE_SETTINGS
from tests import odd_data
from tests.events import append_log_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "pulsemart tests",
        {
            # Allow one retry per task, since a cluster would also retry failed tasks.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            # On a local disk the default manager spawns several processes per file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            "spark.checkpoint.dir": f"{spark_dir}/shared",
            "spark.sql.warehouse.dir": f"{spark_dir}/warehouse",
            # Use an unusual UTC offset so every test also checks time zone independence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            **STATE_SETTINGS,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of small tables containing edge-case rows."""
    return odd_data.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def wrong_clocks(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the edge-case tables plus rows with clocks off by thousands of years."""
    data_dir = tmp_path_factory.mktemp("wrong_clocks")
    append_log_files(data_dir, odd_data.generate_clock_skew_rows())
    return odd_data.write_tables(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def outbox(tmp_path) -> Outbox:
    return Outbox(f"{tmp_path}/outbox", "test-chat")


@pytest.fixture(scope="class")
def crowded() -> Iterator[None]:
    """Force the large-table code paths by lowering the hot-key limits and disabling broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_PIECE", 6)
        patch.setattr(skew, "MAX_HOT_KEYS", 12)
        patch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
        yield
