"""Edge-case tests for the array code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays

from jetloom.batches import to_list_column, to_ndarray
from jetloom.frames import create_local_df
from jetloom.operators.correlation import compute_pairwise_correlations
from jetloom.operators.ranking import compute_roc_auc
from tests.builders import INF, NAN


@settings(database=None, deadline=None)
@given(arrays(np.float32, array_shapes(max_dims=4, min_side=2)))
def test_arrays_round_trip_through_list_columns(values):
    column = to_list_column(values)

    np.testing.assert_equal(column.to_pylist(), values.tolist())
    np.testing.assert_equal(to_ndarray(column.slice(1)), values[1:])
    np.testing.assert_equal(to_ndarray(to_list_column(values.T)), values.T)


@pytest.mark.parametrize("tasks", [1, 5])
def test_correlations_are_exact_despite_offsets_and_outliers_in_dropped_rows(
    spark, limits, tasks
):
    limits()
    rng = np.random.default_rng(3)
    offset = 2.0**23 + rng.integers(0, 3, 40)
    small = rng.integers(0, 9, 40) / 2**40
    rows = [(*pair, 0.1) for pair in zip(offset.tolist(), small.tolist())]
    rows += [(3e38, None, None), (NAN, -3e38, INF), (None, None, 5.0)]
    df = create_local_df(
        spark, rows, "offset float, small float, flat float"
    ).repartition(tasks)

    result = compute_pairwise_correlations(df, ["offset", "small", "flat"]).collect()
    assert {row[:2]: row[2:] for row in result} == {
        ("offset", "small"): (
            40,
            pytest.approx(np.corrcoef(offset, small)[0, 1], rel=1e-7),
        ),
        ("offset", "flat"): (40, None),
        ("small", "flat"): (40, None),
    }


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    values = np.array([-0.0, 0.0, 0.0, 1, 1, 1, 2, -3, 2, 7])
    labels = np.array([0, 1, 0, 1, 1, 2, 0, 2, 2, 0])
    rows = [*zip(values.tolist(), labels.tolist()), (NAN, 0), (None, 3)]
    result = compute_roc_auc(
        create_local_df(spark, rows, "j_pt float, label tinyint"), ["j_pt"]
    )

    def get_expected_auc(label: int) -> float:
        return (
            np.sign(values[labels == label, None] - values[labels != label]).mean() + 1
        ) / 2

    assert {row.label: row.auc for row in result.collect()} == pytest.approx(
        {
            0: get_expected_auc(0),
            1: get_expected_auc(1),
            2: get_expected_auc(2),
            3: None,
            4: None,
        }
    )
