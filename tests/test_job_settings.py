"""Tests that jobs processing full jet rows tune their settings and restore the session config."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from jetloom.operators.ordering import RowIndex
from jetloom.queries import publishing
from jetloom.session import limit_codegen_method_size
from tests.builders import make_small_archives, make_small_record, write_tables

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_release_limits_codegen_method_size_for_indexing_and_writes(
    spark, tmp_path, monkeypatch
):
    tables_dir = write_tables(
        tmp_path / "tables", **make_small_archives(), record_jets=make_small_record()
    )
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    observed_limits = []

    def spy_on(func):
        def wrapper(*args, **kwargs):
            observed_limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
            return func(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(RowIndex, "__init__", spy_on(RowIndex.__init__))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on(DataFrameWriter.parquet))
    assert (
        publishing.publish_next_release(spark, tables_dir, str(tmp_path)).count() == 42
    )

    assert observed_limits and max(observed_limits) <= 1500
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
    file = max(tmp_path.glob("cache/*/v*/rows/split=train/*.parquet"))
    column_chunks = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    (x_chunk,) = (
        chunk for chunk in column_chunks if chunk["path_in_schema"].startswith("x.")
    )
    assert not x_chunk["has_dictionary_page"]


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "1500"), ("8000", "1500"), ("900", "900")]
)
def test_failed_job_restores_session_codegen_limit(spark, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)
    with pytest.raises(InterruptedError), limit_codegen_method_size(session):
        with limit_codegen_method_size(session):
            assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == used
        assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == used
        raise InterruptedError
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == chosen
