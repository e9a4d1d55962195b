"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

Each partition is reduced to centred moments using matrix products, and Spark merges them per pair.
This takes one pass, whereas ``corr`` would need a separate aggregate for each of 1,378 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jetloom.batches import Batches, map_batches, to_ndarray
from jetloom.frames import aggregate, create_local_df
from jetloom.functions import sql
from jetloom.operators.record import get_observable_columns

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")


def compute_pairwise_correlations(
    jets: DataFrame, observables: Sequence[str] = (), diagonal: bool = False
) -> DataFrame:
    """Return each pair's jet count and correlation, which is null if either column is constant.

    By default all observables are paired. With ``diagonal``, each is also paired with itself.
    """
    observables = observables or get_observable_columns(jets)
    stats_schema = ", ".join(
        f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in "ab"
    )
    partial_moments = map_batches(
        jets.selectExpr(f"{sql.columns(observables)} AS point"),
        _partition_moments,
        f"a bigint, b bigint, jets bigint, products double, {stats_schema}",
    )
    pair_window = "OVER (PARTITION BY a, b)"
    pooled_mean = (
        f"try_divide(sum(jets * mean_{{}}) {pair_window}, sum(jets) {pair_window})"
    )
    partial_moments = partial_moments.selectExpr(
        "*",
        *(f"mean_{side} - {pooled_mean.format(side)} AS shift_{side}" for side in "ab"),
    )
    moments = aggregate(
        partial_moments,
        ["a", "b"],
        "sum(jets) AS jets",
        "sum(products + jets * shift_a * shift_b) AS products",
        "sum(squares_a + jets * shift_a * shift_a) AS squares_a",
        "sum(squares_b + jets * shift_b * shift_b) AS squares_b",
        "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies",
    )
    make_pairs = combinations_with_replacement if diagonal else combinations
    pairs = create_local_df(
        jets.sparkSession,
        [(*first, *second) for first, second in make_pairs(enumerate(observables), 2)],
        "a bigint, observable_a string, b bigint, observable_b string",
    )
    correlation_expr = "greatest(-1, least(products / sqrt(squares_a * squares_b), 1))"
    return pairs.join(moments, ["a", "b"], "left").selectExpr(
        "observable_a",
        "observable_b",
        "coalesce(jets, 0) AS jets",
        f"if(varies, {correlation_expr}, NULL) AS correlation",
    )


class _Moments(NamedTuple):
    """Pairwise statistics, stored as square matrices.

    Entry ``[a, b]`` describes column ``a`` over the rows where both ``a`` and ``b`` are finite.
    """

    jets: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _complete_moments(points: np.ndarray) -> _Moments:
    """Compute moments for rows without missing values, using one matrix product for all pairs."""
    mean = points.mean(axis=0)
    centred = points - mean
    products = centred.T @ centred
    counts, mean, squares, low, high = (
        np.broadcast_to(stat, products.shape).T
        for stat in (len(points), mean, np.diag(products), points.min(0), points.max(0))
    )
    return _Moments(counts, mean, squares, products, low, high)


def _incomplete_moments(points: np.ndarray) -> _Moments:
    """Compute moments with pairwise deletion of missing values, so each pair has its own means."""
    is_finite = np.isfinite(points)
    column_moments = []
    for other_idx in range(points.shape[1]):
        mask = is_finite & is_finite[:, [other_idx]]
        counts = mask.sum(axis=0)
        values, other = (
            np.where(mask, side, 0) for side in (points, points[:, [other_idx]])
        )
        mean, other_mean = (
            side.sum(axis=0) / np.maximum(counts, 1) for side in (values, other)
        )
        centred = (values - mean) * mask
        column_moments.append(
            _Moments(
                counts,
                mean,
                squares=(centred**2).sum(axis=0),
                products=(centred * (other - other_mean)).sum(axis=0),
                low=points.min(axis=0, where=mask, initial=np.inf),
                high=points.max(axis=0, where=mask, initial=-np.inf),
            )
        )
    return _Moments(*map(np.column_stack, zip(*column_moments)))


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge centred moments (Chan, Golub and LeVeque, 1979); raw sums would lose precision."""
    counts = left.jets + right.jets
    weight = right.jets / np.maximum(counts, 1)
    delta = right.mean - left.mean
    return _Moments(
        counts,
        mean=left.mean + weight * delta,
        squares=left.squares + right.squares + left.jets * weight * delta * delta,
        products=left.products + right.products + left.jets * weight * delta * delta.T,
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
    )


def _batch_moments(batches: Batches) -> Iterator[_Moments]:
    for batch in batches:
        points = to_ndarray(batch["point"]).astype(np.float64)
        is_complete = np.isfinite(points).all(axis=1)
        if is_complete.any():
            yield _complete_moments(points[is_complete])
        if not is_complete.all():
            yield _incomplete_moments(points[~is_complete])


def _partition_moments(batches: Batches) -> Batches:
    partial_moments = _batch_moments(batches)
    if (first := next(partial_moments, None)) is None:
        return
    merged = reduce(_merge_moments, partial_moments, first)
    a, b = np.triu_indices(len(merged.jets))
    columns = {
        "a": a,
        "b": b,
        "jets": merged.jets[a, b],
        "products": merged.products[a, b],
    }
    for name in _PER_COLUMN_STATS:
        matrix = getattr(merged, name)
        columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.record_batch(columns)
