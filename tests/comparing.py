"""Compare a query's result with that of a DuckDB statement over the same tables."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and values match. Only doubles outside lists are compared
    with a tolerance, because floating-point sums depend on summation order."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_list(field.type) or pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_column(
    name: str, actual: pa.Array, expected: pa.Array, exact=False
) -> None:
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(expected.value_lengths()), name
        _assert_same_column(name, actual.flatten(), expected.flatten(), exact=True)
        return
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        tolerance = 0 if exact or pa.types.is_float32(actual.type) else 1e-9
        np.testing.assert_allclose(
            actual, expected, tolerance, tolerance / 10, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def snapshot_folder(folder: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under a folder, to detect changes."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }
