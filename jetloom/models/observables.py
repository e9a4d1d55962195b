"""Models fitted on standardised observables, using only jets whose observables are all finite."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.errors import JetDataError, MissingDataError
from jetloom.frames import aggregate, create_local_df
from jetloom.functions import sql
from jetloom.operators.correlation import compute_pairwise_correlations
from jetloom.operators.record import get_observable_columns
from jetloom.schema import ROW_KEY
from jetloom.storage.workspace import checkpoint

_CLUSTER_SCHEMA = "shard_file string, shard_row bigint, label tinyint, cluster_id int, distance double"


class _StandardisedData(NamedTuple):
    """``points`` holds the standardised values as array ``point`` and ML vector ``features``."""

    points: DataFrame
    centers: tuple[float, ...]
    spreads: tuple[float, ...]


def fit_one_vs_rest(
    jets: DataFrame, signal: int, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a one-vs-rest logistic regression and return each term's mean, stddev and weight.

    Minimises the mean logistic loss plus ``l2_penalty`` times the sum of squared weights.
    """
    with _standardise(jets) as data:
        if data is None:
            raise MissingDataError("no jets in which all observables are finite")
        train_df = data.points.withColumn("target", F.expr(f"int(label = {signal})"))
        if not train_df.selectExpr("min(target) < max(target)").first()[0]:
            raise MissingDataError("the fit needs jets both of the class and of others")
        model = LogisticRegression(
            labelCol="target",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=500,
        ).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    terms = zip(get_observable_columns(jets), data.centers, data.spreads, weights)
    return create_local_df(
        jets.sparkSession,
        [*terms, ("intercept", None, None, model.intercept)],
        "term string, center double, spread double, weight double",
    )


def cluster(jets: DataFrame, n_clusters: int = 5, seed: int = 42) -> DataFrame:
    """Return each jet's k-means cluster and its distance to the cluster centroid."""
    with _standardise(jets) as data:
        if data is None:
            return create_local_df(jets.sparkSession, [], _CLUSTER_SCHEMA)
        model = _fit_kmeans(data.points, n_clusters, seed)
        assigned = checkpoint(model.transform(data.points).drop("features"))
    centroids = (
        assigned.groupBy("cluster_id")
        .agg(Summarizer.mean(array_to_vector("point")))
        .collect()
    )
    map_entries = ", ".join(
        f"{cluster_id}, {sql.doubles(mean.toArray())}" for cluster_id, mean in centroids
    )
    squared_diffs = f"zip_with(point, map({map_entries})[cluster_id], (at, mean) -> pow(at - mean, 2))"
    return assigned.selectExpr(
        *ROW_KEY, "label", "cluster_id", f"sqrt({sql.total(squared_diffs)}) AS distance"
    )


def compute_principal_components(jets: DataFrame, n_components: int = 5) -> DataFrame:
    """Return the leading eigenvalues and eigenvectors of the standardised observables' covariance.

    This covariance equals the correlation matrix, with zeros for any constant observable.
    """
    index = {observable: i for i, observable in enumerate(get_observable_columns(jets))}
    matrix = np.zeros((len(index), len(index)))
    for a, b, _, correlation in compute_pairwise_correlations(
        _filter_finite_jets(jets), diagonal=True
    ).collect():
        matrix[index[a], index[b]] = matrix[index[b], index[a]] = correlation or 0.0
    if not matrix.any():
        raise JetDataError(
            "no observable varies among the jets in which all are finite"
        )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    rows = []
    for component in range(1, n_components + 1):
        eigenvalue = float(eigenvalues[-component])
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        rows.append(
            (component, eigenvalue, eigenvalue / matrix.trace(), loadings.tolist())
        )
    schema = "component int, eigenvalue double, explained_share double, loadings array<double>"
    return create_local_df(jets.sparkSession, rows, schema)


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to a 0.01 stddev tolerance; refit with more init steps if a cluster is empty.

    Only the row solver handles having fewer distinct points than clusters.
    """
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        tol=0.01,
        maxIter=300,
        solver="row",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(points)
    return (
        model
        if all(model.summary.clusterSizes)
        else kmeans.setInitSteps(n_clusters).fit(points)
    )


def _filter_finite_jets(jets: DataFrame) -> DataFrame:
    return jets.filter(sql.all_finite(sql.columns(get_observable_columns(jets))))


@contextmanager
def _standardise(jets: DataFrame) -> Iterator[_StandardisedData | None]:
    """Standardise by mean and population stddev in one input scan; yield None if no jets remain."""
    values = f"{sql.columns(get_observable_columns(jets))} AS values"
    finite_df = (
        _filter_finite_jets(jets)
        .selectExpr(*ROW_KEY, "label", values)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        entries = finite_df.selectExpr("posexplode(values) AS (place, value)")
        moments = sorted(
            aggregate(entries, ["place"], "avg(value)", "stddev_pop(value)").collect()
        )
        if not moments:
            yield None
            return
        _, means, stddevs = zip(*moments)
        z_score = (
            f"try_divide(value - {sql.doubles(means)}[at], {sql.doubles(stddevs)}[at])"
        )
        point_expr = f"transform(values, (value, at) -> coalesce({z_score}, 0))"
        points = finite_df.selectExpr(*ROW_KEY, "label", f"{point_expr} AS point")
        points = points.withColumn("features", array_to_vector("point"))
        yield _StandardisedData(points, means, stddevs)
    finally:
        finite_df.unpersist()
