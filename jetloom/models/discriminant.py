"""Linear discriminant analysis, trained on all jets in a single pass.

Per-class Gram matrices are sufficient statistics for the model. Each task computes partial matrices
and Spark sums them, so training needs no iteration or randomness.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jetloom.batches import Batches, map_batches, to_list_column, to_ndarray
from jetloom.errors import MissingDataError
from jetloom.frames import aggregate
from jetloom.schema import N_CLASSES, ROW_KEY

# Maps a batch of the ``x`` column to a (jets, features) array; non-finite values count as missing.
FeatureExtractor = Callable[[np.ndarray], np.ndarray]

_SHRINKAGE = 1e-3
# Variance below this fraction of the squared mean is treated as rounding noise in a constant input.
_CONSTANT_TOLERANCE = 1e-12


class Discriminant(NamedTuple):
    """Scores classes as ``(features - center) @ weights + intercepts``, with mean imputation."""

    center: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = (
            np.where(np.isfinite(features), features - self.center, 0) @ self.weights
        )
        scores += self.intercepts
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def to_json(self) -> dict[str, list]:
        return {name: values.tolist() for name, values in self._asdict().items()}

    @classmethod
    def from_json(cls, params: dict[str, list]) -> Discriminant:
        return cls(**{name: np.array(values) for name, values in params.items()})


def fit_discriminants(
    jets: DataFrame, describers: Sequence[FeatureExtractor]
) -> list[Discriminant]:
    """Fit one model per feature extractor in a single pass over the ``x`` and ``label`` columns."""
    group_keys = ["model", "label", "row", "column"]
    partial_sums = map_batches(
        jets.select("x", "label"),
        partial(_compute_class_gram_matrices, describers),
        ", ".join([*(f"{name} bigint" for name in group_keys), "total double"]),
    )
    entries = aggregate(partial_sums, group_keys, "sum(total) AS total").toArrow()
    if not len(entries):
        raise MissingDataError("no jets to train on")
    model, label, row, column, total = (values.to_numpy() for values in entries.columns)
    models = []
    for model_index in range(len(describers)):
        mask = model == model_index
        grams = np.zeros((N_CLASSES, column[mask].max() + 1, column[mask].max() + 1))
        grams[label[mask], row[mask], column[mask]] = total[mask]
        grams[label[mask], column[mask], row[mask]] = total[mask]
        models.append(_solve_discriminant(grams))
    return models


def score(
    jets: DataFrame,
    describers: Sequence[FeatureExtractor],
    models: Sequence[Discriminant],
) -> DataFrame:
    """Return the class probabilities and predicted class, one row per jet and ``model`` index."""
    scored = map_batches(
        jets.selectExpr(*ROW_KEY, "tinyint(label) AS label", "x"),
        partial(_score_batches, describers, models),
        "shard_file string, shard_row bigint, label tinyint,"
        " model int, probabilities array<double>",
    )
    predicted = "tinyint(array_position(probabilities, array_max(probabilities)) - 1) AS predicted"
    return scored.selectExpr("model", *ROW_KEY, "label", predicted, "probabilities")


def _compute_class_gram_matrices(
    describers: Sequence[FeatureExtractor], batches: Batches
) -> Batches:
    """Yield the upper-triangle Gram entries of [1, features, missing flags] per model and class."""
    grams = defaultdict(float)
    for batch in batches:
        x = to_ndarray(batch["x"])
        labels = batch["label"].to_numpy()
        for model_index, extractor in enumerate(describers):
            features = extractor(x)
            missing = ~np.isfinite(features)
            design = np.column_stack(
                [np.ones(len(x)), np.where(missing, 0, features), missing]
            )
            for label in np.unique(labels).tolist():
                class_rows = design[labels == label]
                grams[model_index, label] += class_rows.T @ class_rows
    for (model_index, label), gram in grams.items():
        row, column = np.nonzero(np.triu(gram != 0) | np.eye(len(gram), dtype=bool))
        keys = dict(
            model=np.full(len(row), model_index), label=np.full(len(row), label)
        )
        yield pa.record_batch(
            dict(**keys, row=row, column=column, total=gram[row, column])
        )


def _solve_discriminant(grams: np.ndarray) -> Discriminant:
    """Solve for the model from the per-class Gram matrices, using a pooled covariance."""
    n_features = grams.shape[1] // 2
    class_counts = grams[:, 0, 0]
    n_jets = grams[:, 0, 0].sum()
    feature_sums, missing_counts = np.split(grams[:, 0, 1:].sum(axis=0), 2)
    center = feature_sums / np.maximum(n_jets - missing_counts, 1)

    # Mean imputation followed by centering is a linear transform of the design matrix.
    standardise = np.vstack([-center, np.eye(n_features), np.diag(center)])
    variance = np.diag(standardise.T @ grams.sum(axis=0) @ standardise) / n_jets
    has_variance = variance > _CONSTANT_TOLERANCE * center**2
    inverse_stddev = has_variance / np.sqrt(np.where(has_variance, variance, 1))
    standardise *= inverse_stddev

    means = grams[:, 0] @ standardise / np.maximum(class_counts, 1)[:, None]
    scatter = (
        standardise.T @ grams.sum(axis=0) @ standardise
        - (means.T * class_counts) @ means
    )
    coefficients = np.linalg.solve(
        scatter / n_jets + _SHRINKAGE * np.eye(n_features), means.T
    )
    priors = np.maximum(class_counts / n_jets, np.finfo(float).tiny)
    intercepts = np.log(priors) - (means * coefficients.T).sum(axis=1) / 2
    return Discriminant(center, coefficients * inverse_stddev[:, None], intercepts)


def _score_batches(
    describers: Sequence[FeatureExtractor],
    models: Sequence[Discriminant],
    batches: Batches,
) -> Batches:
    for batch in batches:
        x = to_ndarray(batch["x"])
        for model_index, (extractor, model) in enumerate(
            zip(describers, models, strict=True)
        ):
            yield (
                batch.drop_columns("x")
                .append_column(
                    "model", pa.array(np.full(len(x), model_index, np.int32))
                )
                .append_column(
                    "probabilities", to_list_column(model.probabilities(extractor(x)))
                )
            )
