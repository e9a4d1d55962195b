"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from jetloom import MissingDataError
from jetloom.queries.catalog import QUERIES
from jetloom.queries.sql import list_sql_queries, load_statement
from tests.comparing import assert_same_rows, get_query_plan, run_sql

QUERIES_REQUIRING_ROWS = {
    "fit_scales",
    "heldout_range_check",
    "load_cached_split",
    "prepare_features",
    "publish_next_release",
    "register_and_apply_scales",
    "reshard_record",
    "scan_split",
    "source_file_catalog",
    "stream_normalise",
}

pytestmark = pytest.mark.parametrize("name", list_sql_queries())


def check_query(spark, name: str, tables: str):
    result_df = QUERIES[name](spark, tables)
    assert_same_rows(result_df, run_sql(tables, load_statement(name)))
    return result_df


def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    check_query(spark, name, sample_tables)


def test_matches_sql_on_edge_cases_with_large_data_strategies(
    spark, awkward_tables, limits, name
):
    limits()
    plan = get_query_plan(check_query(spark, name, awkward_tables))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_matches_sql_or_raises_on_empty_tables(spark, empty_tables, name):
    if name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(MissingDataError):
            QUERIES[name](spark, empty_tables)
    else:
        check_query(spark, name, empty_tables)
