"""Five-class jet taggers trained on the observables or on the leading constituents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from jetloom.frames import aggregate, create_local_df
from jetloom.functions import ragged, sql
from jetloom.models.discriminant import (
    FeatureExtractor,
    Discriminant,
    fit_discriminants,
    score,
)
from jetloom.operators import scales as scaling
from jetloom.operators.constituents import with_leading_constituents
from jetloom.operators.record import get_observable_columns
from jetloom.schema import DEFAULT_CONFIG, FEATURES, N_CLASSES, ROW_KEY, LoaderConfig
from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import load_document, save_document

_NUM_LEADING_CONSTITUENTS = 4


def train_on_observables(train_df: DataFrame, model_dir: str) -> None:
    """Train a tagger on the jet-level observables of valid jets and save it to ``model_dir``."""
    _train_and_save(
        train_df, {"observables": get_observable_columns(train_df)}, model_dir
    )


def train_on_constituents(
    train_df: DataFrame, model_dir: str, nconstituents: int = 32
) -> None:
    """Fit scales, train a tagger on the normalised leading constituents, and save both."""
    ranges = scaling.fit_ranges(train_df, LoaderConfig(nconstituents=nconstituents))
    _train_and_save(
        train_df,
        {"nconstituents": nconstituents, "scales": scaling.scales_from_ranges(ranges)},
        model_dir,
    )


def tag_jets(jets: DataFrame, model_dir: str) -> DataFrame:
    """Predict the class and class probabilities of valid jets using the tagger in ``model_dir``."""
    tagger = load_document(SharedPath(jets.sparkSession, model_dir))
    inputs, extractor = _prepare_inputs(jets, tagger["input"])
    return score(inputs, [extractor], [Discriminant.from_json(tagger["model"])]).drop(
        "model"
    )


def confusion_by_count(
    train_df: DataFrame, holdout_df: DataFrame, counts: Sequence[int]
) -> DataFrame:
    """Train a tagger per constituent count ``k`` and return its confusion matrix on ``holdout_df``.

    All counts share one pass over each input. Standardisation is fitted on ``train_df``.
    """
    config = LoaderConfig(nconstituents=max(counts))
    extractors = [partial(jet_shapes, count=count) for count in counts]
    unit_divisors = [1.0] * len(FEATURES)
    models = fit_discriminants(
        _build_constituent_inputs(train_df, config, unit_divisors), extractors
    )
    scored = score(
        _build_constituent_inputs(holdout_df, config, unit_divisors), extractors, models
    )
    matrices = np.zeros((len(counts), N_CLASSES, N_CLASSES), np.int64)
    for *index, n_jets in aggregate(
        scored, ["model", "label", "predicted"], "count(*)"
    ).collect():
        matrices[tuple(index)] = n_jets
    return create_local_df(
        train_df.sparkSession,
        [
            (
                counts[model_index],
                label,
                predicted,
                n_jets,
                matrices[model_index, label].sum(),
            )
            for (model_index, label, predicted), n_jets in np.ndenumerate(matrices)
        ],
        "k int, label tinyint, predicted tinyint, jets bigint, class_jets bigint",
    )


def jet_shapes(x: np.ndarray, count: int | None = None) -> np.ndarray:
    """Compute jet shape features from the first ``count`` slots of ``x``: constituent multiplicity,
    pT fractions, and the pT-weighted mean and width of each feature."""
    x = x[:, :count].astype(np.float64)
    pt = x[:, :, DEFAULT_CONFIG.pt_index]
    multiplicity = np.count_nonzero(pt, axis=1)
    pt_fractions = pt / np.maximum(pt.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    means, mean_squares = (
        (pt_fractions[:, None] @ power)[:, 0] for power in (x, x * x)
    )
    widths = np.sqrt(np.maximum(mean_squares - means**2, 0))
    pt_features = [
        multiplicity,
        np.log1p(multiplicity),
        pt_fractions[:, :_NUM_LEADING_CONSTITUENTS],
        np.linalg.norm(pt_fractions, axis=1),
    ]
    return np.column_stack(
        [*pt_features, means, widths, np.sqrt(np.abs(means)), np.sqrt(widths)]
    )


def _train_and_save(train_df: DataFrame, input_spec: dict, model_dir: str) -> None:
    inputs, extractor = _prepare_inputs(train_df, input_spec)
    (model,) = fit_discriminants(inputs, [extractor])
    tagger = {"input": input_spec, "model": model.to_json()}
    save_document(SharedPath(train_df.sparkSession, model_dir), tagger)


def _prepare_inputs(
    jets: DataFrame, input_spec: dict
) -> tuple[DataFrame, FeatureExtractor]:
    """Return the jets with column ``x`` built from ``input_spec``, and its feature extractor."""
    if "observables" in input_spec:
        x = f"CAST({sql.columns(input_spec['observables'])} AS array<double>)"
        return jets.selectExpr(*ROW_KEY, "label", f"{x} AS x"), np.asarray
    scales = {
        feature: scaling.Scale(*scale)
        for feature, scale in input_spec["scales"].items()
    }
    config = LoaderConfig(nconstituents=input_spec["nconstituents"])
    return (
        _build_constituent_inputs(
            jets, config, scaling.get_scale_divisors(scales, FEATURES)
        ),
        jet_shapes,
    )


def _build_constituent_inputs(
    jets: DataFrame, config: LoaderConfig, divisors: Sequence[float]
) -> DataFrame:
    x = ragged.normalised(
        "leading", FEATURES, list(map(sql.double, divisors)), config.slots
    )
    return with_leading_constituents(jets, config).selectExpr(
        *ROW_KEY, "label", f"{x} AS x"
    )
