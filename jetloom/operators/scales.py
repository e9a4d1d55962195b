"""Scale-only normalisation: one divisor per feature and no shift, so that padding stays zero.

The scale is the maximum for a positive feature and half the range for a centered feature. Both are
computed over the slots of ``x`` in the training split, including padding.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jetloom.errors import MissingDataError, QualityError
from jetloom.frames import Measure, aggregate, collect_settings, build_agg_exprs
from jetloom.functions import labels, ragged, sql
from jetloom.operators.constituents import with_leading_constituents
from jetloom.schema import (
    DEFAULT_CONFIG,
    QUARANTINE,
    ROW_KEY,
    LoaderConfig,
    get_scale_kind,
)

log = logging.getLogger(__name__)

# Added to every scale to avoid division by zero for constant features.
EPSILON = 1e-8


class Scale(NamedTuple):
    kind: str
    value: float


class Range(NamedTuple):
    low: float
    high: float


Scales = Mapping[str, Scale]


def build_range_measures(
    features: Sequence[str], leading_col: str, slots: int | str
) -> dict[str, Measure]:
    """Build the aggregations for fitting ranges from a nullable column of leading constituents.

    Tracks whether any jet needs padding instead of materialising the padding.
    """
    measures = {"padded": Measure("max", f"array_size({leading_col}) < {slots}")}
    for feature in features:
        values_expr = f"{leading_col}.{sql.name(feature)}"
        measures[f"low_{feature}"] = Measure("min", f"array_min({values_expr})")
        measures[f"high_{feature}"] = Measure("max", f"array_max({values_expr})")
    return measures


def ranges_from_aggregates(stats: Row, features: Sequence[str]) -> dict[str, Range]:
    """Return each feature's range over all slots from the ``build_range_measures`` aggregates."""
    if stats.padded is None:
        raise MissingDataError("no jets to fit scales on")
    padding = [0.0] if stats.padded else []
    ranges = {}
    for feature in features:
        bounds = stats[f"low_{feature}"], stats[f"high_{feature}"]
        values = [value for value in bounds if value is not None] + padding
        ranges[feature] = Range(min(values), max(values))
    return ranges


def fit_ranges(
    train_df: DataFrame, config: LoaderConfig = DEFAULT_CONFIG
) -> dict[str, Range]:
    """Compute each feature's range over the leading, padded slots of valid jets in one pass."""
    measures = build_range_measures(config.columns, "leading", config.slots)
    stats = (
        with_leading_constituents(train_df, config)
        .selectExpr(*build_agg_exprs(measures))
        .first()
    )
    return ranges_from_aggregates(stats, config.columns)


def fit_scales_for_configs(
    train_df: DataFrame, configs: Sequence[LoaderConfig]
) -> dict[LoaderConfig, Scales]:
    """Fit scales on valid jets in one pass, for each configuration that accepts at least one."""
    features = sorted({feature for config in configs for feature in config.columns})
    limits_by_config = {
        config: (config.max_constituents, config.n_classes, config.slots)
        for config in configs
    }
    limits_expr = sql.array(
        f"struct{limits}" for limits in sorted(set(limits_by_config.values()))
    )
    leading_df = (
        train_df.selectExpr(
            "label", f"{ragged.constituents_sorted_by_pt(features)} AS ordered"
        )
        .selectExpr("*", f"inline({limits_expr}) AS (width, n_classes, slots)")
        .filter("size(ordered) <= width AND label < n_classes")
        .selectExpr("*", "slice(ordered, 1, slots) AS leading")
    )
    agg_exprs = build_agg_exprs(build_range_measures(features, "leading", "slots"))
    stats = aggregate(leading_df, ["width", "n_classes", "slots"], *agg_exprs).collect()
    stats_by_limits = {row[:3]: row for row in stats}
    return {
        config: scales_from_ranges(
            ranges_from_aggregates(stats_by_limits[limits], config.columns)
        )
        for config, limits in limits_by_config.items()
        if limits in stats_by_limits
    }


def scales_from_ranges(ranges: Mapping[str, Range]) -> dict[str, Scale]:
    scales = {}
    for feature, (low, high) in ranges.items():
        kind = get_scale_kind(feature)
        scales[feature] = Scale(kind, high if kind == "positive" else (high - low) / 2)
    return scales


def get_scale_divisors(
    scales: Scales, features: Sequence[str], epsilon: float = EPSILON
) -> list[float]:
    return [scales[feature].value + epsilon for feature in features]


def build_model_input(
    df: DataFrame,
    scales: Scales,
    config: LoaderConfig = DEFAULT_CONFIG,
    passthrough_cols: Sequence[str] = ROW_KEY,
    sound: str | None = None,
    epsilon: float = EPSILON,
    order: Sequence[str] = (),
) -> DataFrame:
    """Build normalised ``x`` and one-hot ``y``, retaining ``passthrough_cols`` and ``split``.

    Invalid rows get a ``reason`` instead of ``x`` and ``y`` and go to the ``QUARANTINE`` split, so
    a single write partitioned by split outputs every row exactly once. ``sound`` is an optional
    predicate identifying rows already known to be valid, which avoids revalidating them.

    If ``order`` is given, rows are sorted by those columns within each partition. The sort buffers
    the whole partition, so it runs after truncation and before padding and ``y`` are added.
    """
    divisor_exprs = [
        sql.double(divisor)
        for divisor in get_scale_divisors(scales, config.features, epsilon)
    ]
    leading_expr = ragged.constituents_sorted_by_pt(config.columns, config.slots)
    normalised_expr = ragged.normalised(
        "leading", config.features, divisor_exprs, slots=None
    )
    jets = (
        df.withColumn("reason", F.expr(ragged.first_defect(config, sound)))
        .withColumn("leading", F.expr(f"if(reason IS NULL, {leading_expr}, NULL)"))
        .withColumn("split", F.expr(f"if(reason IS NULL, split, '{QUARANTINE}')"))
        .selectExpr(
            "*",
            f"{normalised_expr} AS _filled",
            f"{config.slots} - size(leading) AS _unfilled",
        )
    )
    if order:
        jets = jets.sortWithinPartitions(*order)
    padding_expr = ragged.padding("_unfilled", len(config.features), "float")
    return jets.selectExpr(
        *passthrough_cols,
        "split",
        f"concat(_filled, {padding_expr}) AS x",
        f"if(reason IS NULL, {labels.one_hot(config.n_classes)}, NULL) AS y",
        "reason",
    )


def serialize_scales(scales: Scales) -> dict[str, list]:
    """Convert scales to parallel lists of names, kinds and values rounded to float32."""
    return {
        "feature_names": list(scales),
        "kinds": [scale.kind for scale in scales.values()],
        "scales": [float(np.float32(scale.value)) for scale in scales.values()],
    }


def deserialize_scales(saved: Mapping[str, Sequence] | Row) -> dict[str, Scale]:
    """Convert saved lists to scales keyed by feature, using the last entry for duplicate names."""
    return dict(
        zip(saved["feature_names"], map(Scale, saved["kinds"], saved["scales"]))
    )


def parse_scales(
    saved: Mapping[str, Sequence] | Row, features: Sequence[str]
) -> dict[str, Scale]:
    """Parse externally saved scales for ``features``, raising ``QualityError`` if invalid."""
    if not len(saved["feature_names"]) == len(saved["kinds"]) == len(saved["scales"]):
        raise QualityError("the lists of names, kinds and scales differ in length")
    scales = deserialize_scales(saved)
    for feature in features:
        if feature not in scales:
            raise QualityError(f"{feature} has no entry")
        kind, value = scales[feature]
        if kind not in ("centered", "positive"):
            raise QualityError(f"{feature} has the unknown kind {kind!r}")
        if value is None or not math.isfinite(value) or value < 0:
            raise QualityError(f"{feature} has the unusable scale {value}")
    return {feature: scales[feature] for feature in features}


class ScaleSets(NamedTuple):
    """Valid scale sets and the rejection reasons for invalid ones, both keyed by set name."""

    usable: dict[str, Scales]
    refused: dict[str, str]

    def require(self, name: str) -> Scales:
        if name in self.refused:
            raise QualityError(f"scale set {name} is unusable: {self.refused[name]}")
        if name not in self.usable:
            raise MissingDataError(f"no scale set {name}")
        return self.usable[name]


def read_scale_sets(
    saved_scales: DataFrame, config: LoaderConfig = DEFAULT_CONFIG
) -> ScaleSets:
    """Load and validate every set in a table of saved scales, logging rejected sets."""
    scale_sets = ScaleSets({}, {})
    for row in collect_settings(saved_scales):
        try:
            scale_sets.usable[row.scale_set] = parse_scales(row, config.columns)
        except QualityError as exc:
            scale_sets.refused[row.scale_set] = str(exc)
            log.warning("scale set %s refused: %s", row.scale_set, exc)
    return scale_sets


def apply_scale_sets(
    jets: DataFrame,
    scale_sets: Mapping[str, Scales],
    config: LoaderConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute ``x`` for each valid jet and scale set, reading and sorting each jet only once."""
    scale_sets_col = F.array(
        *(
            F.struct(
                F.lit(name),
                F.expr(sql.doubles(get_scale_divisors(scales, config.features))),
            )
            for name, scales in scale_sets.items()
        )
    ).cast("array<struct<scale_set: string, divisors: array<double>>>")
    divisor_exprs = [f"divisors[{i}]" for i in range(len(config.features))]
    normalised_expr = ragged.normalised(
        "leading", config.features, divisor_exprs, config.slots
    )
    return (
        with_leading_constituents(jets, config)
        .select(*ROW_KEY, "leading", F.inline(scale_sets_col))
        .selectExpr("scale_set", *ROW_KEY, f"{normalised_expr} AS x")
    )
