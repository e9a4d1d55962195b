from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from jetloom.operators import sketches
from jetloom.queries import studies
from jetloom.queries.sql import with_definitions
from jetloom.schema import FEATURES, PT, STANDARD_LAYOUT
from tests.comparing import collect_rows, run_sql

parametrize_all_tables = pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables", "empty_tables"]
)


def entries(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    values = values.flatten() if pa.types.is_list(values.type) else values
    return values.drop_null().to_numpy(zero_copy_only=False)


def assert_close_in_rank(rows: list[dict], values: np.ndarray) -> None:
    assert [row["estimate"] for row in rows] == sorted(row["estimate"] for row in rows)
    for row in rows:
        quantile = row["permille"] / 1000
        estimate = row["estimate"]
        assert (
            row["n_values"] == len(values) and values.min() <= estimate <= values.max()
        )
        assert np.sum(values < estimate) <= (quantile + 0.0005) * len(values) + 1
        assert np.sum(values <= estimate) >= (quantile - 0.0005) * len(values) - 1


@parametrize_all_tables
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    jets = run_sql(
        tables, with_definitions("SELECT * FROM sound WHERE split = 'train'")
    )
    rows = collect_rows(studies.approx_feature_quantiles(spark, tables), "permille")

    assert len(rows) == (7 * len(FEATURES) if len(jets) else 0)
    for feature in FEATURES:
        feature_rows = [row for row in rows if row["feature"] == feature]
        assert_close_in_rank(feature_rows, entries(jets[feature]))


@parametrize_all_tables
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    record = run_sql(tables, with_definitions("SELECT * FROM split_rows"))
    rows = studies.approx_column_cardinality(spark, tables).collect()

    assert sorted(row.column_name for row in rows) == sorted(
        STANDARD_LAYOUT.record_columns
    )
    for name, n_values, estimate in rows:
        values = entries(record[name])
        n_distinct = len(np.unique(values))
        assert (
            n_values == len(values) and abs(estimate - n_distinct) <= 0.05 * n_distinct
        ), name


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    array_expr = (
        f"transform(sequence(id * 100, id * 100 + 99), value -> float(value)) AS {PT}"
    )
    jets_df = spark.range(30_000, numPartitions=12).selectExpr(array_expr, "0 AS label")

    quantiles_df = sketches.estimate_feature_quantiles(
        jets_df, [1, 250, 500, 999], [PT]
    )
    assert_close_in_rank(collect_rows(quantiles_df, "permille"), np.arange(3_000_000))
    counts = dict(
        sketches.estimate_column_cardinality(jets_df).drop("n_values").collect()
    )
    assert counts == {PT: pytest.approx(3_000_000, rel=0.05), "label": 1}


def test_cardinality_normalises_nans_and_signed_zeros(spark):
    noncanonical_nan = np.uint32(0xFFC00001).view(np.float32)
    values = pa.array(np.float32([0.0, -0.0, np.nan, noncanonical_nan]))
    df = spark.createDataFrame(pa.table({"j_pt": values})).selectExpr(
        "*", f"array(j_pt) AS {PT}"
    )
    assert [row[1:] for row in sketches.estimate_column_cardinality(df).collect()] == [
        (4, 2),
        (4, 2),
    ]
