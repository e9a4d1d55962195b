from __future__ import annotations

import numpy as np
import pytest

from jetloom import JetDataError, MissingDataError
from jetloom.models import observables, taggers
from jetloom.queries import studies
from jetloom.queries.sql import with_definitions
from jetloom.schema import OBSERVABLES, ROW_KEY
from tests.builders import INF, NAN, make_record_row, write_tables
from tests.comparing import collect_rows, run_sql

SHARD = "train-00000-of-00001.parquet"


def load_valid_jets(tables_dir: str, split: str) -> tuple[np.ndarray, np.ndarray]:
    query = f"SELECT observable_values, label FROM sound WHERE split = '{split}' ORDER BY pos"
    values, labels = run_sql(tables_dir, with_definitions(query)).columns
    return np.array(values.to_pylist(), float), np.array(labels)


def load_standardised_jets(
    tables_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return standardised values, labels and raw values of training jets with all values finite."""
    values, labels = load_valid_jets(tables_dir, "train")
    is_finite = np.isfinite(values).all(axis=1)
    values, std = values[is_finite], values[is_finite].std(axis=0)
    return (
        (values - values.mean(axis=0)) / np.where(std, std, 1),
        labels[is_finite],
        values,
    )


@pytest.fixture(scope="module", params=["sample", "odd observables"])
def tables(request, sample_tables, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_tables
    rows = [
        make_record_row(SHARD, row, j_eta=3.0, j_pt=1e7 + row % 3) for row in range(60)
    ]
    rows += [{**rows[0], "shard_row": row} for row in range(60, 90)]
    rows += [
        make_record_row(SHARD, row, j_mass=mass)
        for row, mass in enumerate((None, NAN, INF), 90)
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), files=2, record_jets=rows)


@pytest.mark.parametrize(
    ("query", "margin"),
    [(studies.classify_by_observables, 0.3), (studies.classify_by_constituents, 0.25)],
)
def test_taggers_beat_majority_class_baseline_on_test_split(
    spark, sample_tables, query, margin
):
    _, labels = load_valid_jets(sample_tables, "test")
    first_run, second_run = (
        collect_rows(query(spark, sample_tables), *ROW_KEY) for _ in range(2)
    )
    predicted = [row["predicted"] for row in first_run]

    assert [row["label"] for row in first_run] == labels.tolist()
    assert (
        np.mean(predicted == labels) > np.bincount(labels).max() / len(labels) + margin
    )
    assert [row["predicted"] for row in second_run] == predicted


@pytest.mark.parametrize(
    "query", [studies.classify_by_observables, studies.classify_by_constituents]
)
def test_edge_case_jets_get_valid_probabilities(spark, awkward_tables, limits, query):
    limits()
    rows = collect_rows(query(spark, awkward_tables))
    probabilities = np.array([row["probabilities"] for row in rows])

    assert probabilities.shape == (len(load_valid_jets(awkward_tables, "test")[1]), 5)
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert [row["predicted"] for row in rows] == probabilities.argmax(axis=1).tolist()


def test_separable_classes_are_predicted_correctly_despite_held_out_outliers(
    spark, tmp_path
):
    def make_jets(split: str, count: int, **overrides) -> list[dict]:
        return [
            make_record_row(f"{split}-0.parquet", row, row % 5, j_mass=row % 5 * 40.0)
            | overrides
            for row in range(count)
        ]

    rows = [
        *make_jets("train", 400),
        *make_jets("validation", 20),
        *make_jets("test", 20, j_eta=NAN),
    ]
    outliers = make_jets("test-outliers", 50, j_pt=1e30, label=0) + make_jets(
        "test-unsound", 5, label=None
    )
    baseline_dir = write_tables(tmp_path / "plain", record_jets=rows)
    outliers_dir = write_tables(tmp_path / "outliers", record_jets=rows + outliers)

    for query in (studies.classify_by_observables, studies.classify_by_constituents):
        baseline_rows = collect_rows(query(spark, baseline_dir), *ROW_KEY)
        assert [row["predicted"] for row in baseline_rows] == [0, 1, 2, 3, 4] * 4
        rows_with_outliers = collect_rows(query(spark, outliers_dir), *ROW_KEY)
        assert len(rows_with_outliers) == 70
        for expected, actual in zip(baseline_rows, rows_with_outliers):
            assert actual["probabilities"] == pytest.approx(
                expected["probabilities"], abs=0
            )
    cells = studies.accuracy_by_constituent_count(spark, outliers_dir).collect()
    assert len(cells) == 75 and all(
        c.jets == 4 * (c.label == c.predicted) for c in cells
    )


def test_linear_discriminant_matches_numpy_reference(table, limits, tmp_path):
    limits()
    rows = [make_record_row(SHARD, row, label=row % 4) for row in range(150)]
    for row, invalid_mass in zip(rows[::5], [None, NAN, -INF] * 10):
        row["j_mass"] = invalid_mass
    jets_df = table("record_jets", rows).repartition(3)
    taggers.train_on_observables(jets_df, str(tmp_path))
    predictions = collect_rows(taggers.tag_jets(jets_df, str(tmp_path)), "shard_row")

    values = np.array([[row[name] for name in OBSERVABLES] for row in rows], float)
    values = np.ma.masked_invalid(values)
    points = (values - values.mean(axis=0)).filled(0)
    points /= points.std(axis=0)
    labels = np.arange(150) % 4
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    precision = np.linalg.inv(
        np.cov((points - means[labels]).T, bias=True) + 1e-3 * np.eye(53)
    )
    deviations = points[:, None] - means
    scores = np.bincount(labels) * np.exp(
        -((deviations @ precision) * deviations).sum(axis=2) / 2
    )
    expected = np.pad(scores / scores.sum(axis=1, keepdims=True), ((0, 0), (0, 1)))
    np.testing.assert_allclose(
        [row["probabilities"] for row in predictions], expected, atol=1e-9
    )


def test_confusion_matrices_count_every_validation_jet(spark, sample_tables):
    _, labels = load_valid_jets(sample_tables, "validation")
    result = studies.accuracy_by_constituent_count(spark, sample_tables)
    rows = collect_rows(result, "k", "label", "predicted")

    assert [row["k"] for row in rows[::25]] == [8, 16, 32]
    assert all(row["class_jets"] == np.sum(labels == row["label"]) for row in rows)
    for matrix in np.reshape([row["jets"] for row in rows], (3, 5, 5)):
        assert matrix.sum(axis=1).tolist() == np.bincount(labels).tolist()
        assert matrix.trace() > np.bincount(labels).max() + 0.2 * len(labels)


def test_logistic_regression_converges_to_minimum(spark, tables):
    points, labels, values = load_standardised_jets(tables)
    *terms, intercept = studies.top_logistic_fit(spark, tables).collect()
    names, means, stds, weights = zip(*terms)

    assert names == OBSERVABLES and intercept[:3] == ("intercept", None, None)
    np.testing.assert_allclose([means, stds], [values.mean(axis=0), values.std(axis=0)])
    errors = 1 / (1 + np.exp(-(points @ weights + intercept.weight))) - (labels == 4)
    gradient = [
        *(points.T @ errors / len(points) + 0.01 * np.array(weights)),
        errors.mean(),
    ]
    assert np.abs(gradient).max() < 1e-5


def test_clustering_converges_to_centroids(spark, tables, sample_tables):
    points, labels, _ = load_standardised_jets(tables)
    rows = collect_rows(studies.cluster_jets(spark, tables), *ROW_KEY)
    clusters = np.array([row["cluster_id"] for row in rows])

    assert [row["label"] for row in rows] == labels.tolist() and set(clusters) == set(
        range(5)
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    np.testing.assert_allclose(
        [row["distance"] for row in rows], assigned_distances, atol=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert tables != sample_tables or np.sum(assigned_distances**2) <= 0.78 * np.sum(
        points**2
    )


@pytest.mark.parametrize(
    ("distinct", "copies"), [(0, 0), (1, 0), (1, 300), (3, 0), (3, 300), (5, 300)]
)
def test_up_to_k_distinct_jets_get_separate_clusters(table, distinct, copies):
    unique_rows = [make_record_row(SHARD, row) for row in range(distinct)]
    rows = [
        {**row, "shard_row": i}
        for i, row in enumerate(unique_rows + unique_rows[:1] * copies)
    ]
    result = observables.cluster(table("record_jets", rows)).collect()

    assert (
        len(result) == len(rows) and len({row.cluster_id for row in result}) == distinct
    )
    assert all(row.distance < 1e-9 for row in result)


def test_principal_axes_are_the_leading_eigenvectors(spark, tables):
    covariance = np.cov(load_standardised_jets(tables)[0].T, bias=True)
    result = studies.observable_principal_axes(spark, tables)
    components, eigenvalues, variance_ratios, axes = zip(*result.collect())
    axes = np.array(axes)

    assert components == (1, 2, 3, 4, 5)
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(covariance)[:-6:-1])
    np.testing.assert_allclose(variance_ratios, eigenvalues / covariance.trace())
    np.testing.assert_allclose(covariance @ axes.T, axes.T * eigenvalues, atol=1e-7)
    np.testing.assert_allclose(axes @ axes.T, np.eye(5), atol=1e-9)
    assert (axes.max(axis=1) > -axes.min(axis=1)).all()


def test_models_reject_insufficient_training_data(table, tmp_path):
    single_jet_df = table("record_jets", [make_record_row(SHARD, 4)])
    with pytest.raises(MissingDataError, match="both of the class and of others"):
        observables.fit_one_vs_rest(single_jet_df, signal=4)
    with pytest.raises(JetDataError, match="no observable varies"):
        observables.compute_principal_components(single_jet_df)
    with pytest.raises(MissingDataError, match="no jets"):
        observables.fit_one_vs_rest(table("record_jets", []), signal=4)
    with pytest.raises(MissingDataError, match="no jets"):
        taggers.train_on_observables(table("record_jets", []), str(tmp_path))
