from __future__ import annotations

import os
from pathlib import Path

import pytest

from jetloom.session import BROADCAST_BYTES, SINGLE_TASK_ROWS, build_session
from jetloom.sources.tables import read_table
from tests.awkward import write_edge_case_tables
from tests.builders import add_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a helper that writes rows to a landing table and reads it back as a DataFrame."""

    def write_and_read(name: str, rows: list[dict]):
        tables_dir = tmp_path_factory.mktemp("table")
        add_rows(tables_dir, name, rows[::-1])
        return read_table(spark, str(tables_dir), name)

    return write_and_read


@pytest.fixture
def limits(spark):
    """Override size thresholds for one test so that small inputs exercise the large-data code paths."""

    def set_limits(broadcast_bytes: int = -1, single_task_rows: int = 0) -> None:
        spark.conf.set(BROADCAST_BYTES, broadcast_bytes)
        spark.conf.set(SINGLE_TASK_ROWS, single_task_rows)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    yield set_limits
    spark.conf.unset(BROADCAST_BYTES)
    spark.conf.unset(SINGLE_TASK_ROWS)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
