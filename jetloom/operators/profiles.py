"""Profile the dataset's value distributions to verify that an export preserved the physics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.frames import aggregate
from jetloom.functions import sql
from jetloom.operators.record import get_observable_columns
from jetloom.schema import N_CLASSES, ROW_KEY, SPLITS, Layout


def feature_profile(jets: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Compute count, range, mean and stddev of every observable and feature, per split and label.

    ``jets`` is the output of ``read_flattened_valid_rows``.
    """
    layout = layout or Layout(observables=get_observable_columns(jets))
    columns = [*layout.observables, *layout.features]
    n_scalars = len(layout.observables)
    # The group is looked up once per value, and one integer key is twice as fast as three keys.
    group_id = (
        f"int(array_position({sql.strings(SPLITS)}, split) - 1) * {N_CLASSES} + label"
    )
    # An empty jet gets one uncounted null per feature, so that the feature still appears.
    entries_expr = (
        f"if(size(entries) > 0, entries, array_repeat(NULL, {len(layout.features)}))"
    )
    column_index = f"if(at < {n_scalars}, at, {n_scalars} + (at - {n_scalars}) DIV greatest(multiplicity, 1))"
    values = jets.selectExpr(
        f"{group_id} AS group",
        f"size(entries) DIV {len(layout.features)} AS multiplicity",
        f"concat({sql.columns(layout.observables)}, {entries_expr}) AS numbers",
    )
    values = values.selectExpr(
        "*", "posexplode_outer(numbers) AS (at, value)"
    ).selectExpr(
        f"int(group * {len(columns)} + {column_index}) AS cell",
        f"at < {n_scalars} OR multiplicity > 0 AS counted",
        f"if({sql.is_finite('value')}, double(value), NULL) AS finite",
    )
    statistics = {
        "n_finite": "count(finite)",
        "n_bad": "count_if(counted) - count(finite)",
        "low": "min(finite)",
        "high": "max(finite)",
        "mean": "avg(finite)",
        "spread": "stddev_pop(finite)",
    }
    profile = aggregate(values, ["cell"], *sql.aliased(statistics))
    return profile.selectExpr(
        f"{sql.strings(SPLITS)}[cell DIV {len(columns) * N_CLASSES}] AS split",
        f"tinyint(cell DIV {len(columns)} % {N_CLASSES}) AS label",
        f"{sql.strings(columns)}[cell % {len(columns)}] AS column_name",
        *statistics,
    )


def mass_spectrum(jets: DataFrame, bin_width: float = 5.0, bins: int = 60) -> DataFrame:
    """Count jets per split, label and mass bin. Bin -1 is underflow and ``bins`` is overflow."""
    scaled_mass = f"j_mass / {sql.double(bin_width)}"
    counts = aggregate(
        jets.filter(sql.is_finite("j_mass")),
        [
            "split",
            "label",
            f"int(floor(greatest(-1, least({scaled_mass}, {bins})))) AS mass_bin",
        ],
        "count(*) AS jets",
    )
    return counts.selectExpr(
        "*", "jets / sum(jets) OVER (PARTITION BY split, label) AS share"
    )


def momentum_closure(jets: DataFrame) -> DataFrame:
    """Recompute each jet's pT and mass from its constituents, with ratios to the stored values."""

    def build_ratio_expr(summed: str, stored: str) -> str:
        return (
            f"if({sql.is_finite(stored)} AND {stored} > 0, {summed} / {stored}, NULL)"
        )

    sum_exprs = [
        f"{sql.total(f'j1_{component}')} AS {component}"
        for component in ("px", "py", "pz", "e")
    ]
    return (
        jets.selectExpr(*ROW_KEY, "j_pt", "j_mass", *sum_exprs)
        .selectExpr(
            "*",
            "sqrt(px * px + py * py) AS summed_pt",
            "sqrt(greatest(e * e - px * px - py * py - pz * pz, 0)) AS summed_mass",
        )
        .selectExpr(
            *ROW_KEY,
            "summed_pt",
            "summed_mass",
            f"{build_ratio_expr('summed_pt', 'j_pt')} AS pt_ratio",
            f"{build_ratio_expr('summed_mass', 'j_mass')} AS mass_ratio",
        )
    )
