"""Truncation and scaling diagnostics for choosing and validating a loader configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jetloom.frames import aggregate
from jetloom.functions import ragged, sql
from jetloom.operators.constituents import with_leading_constituents
from jetloom.operators.scales import Range, get_scale_divisors, scales_from_ranges
from jetloom.schema import (
    DEFAULT_CONFIG,
    PROVENANCE,
    PT,
    ROW_KEY,
    LoaderConfig,
    get_scale_kind,
)


def truncation_loss(jets: DataFrame, slot_counts: Sequence[int]) -> DataFrame:
    """Report truncated jets, padding share and retained pT share per slot count ``k`` and label."""
    sorted_pts = jets.selectExpr("label", f"sort_array({PT}, false) AS pts")
    jets_by_k = sorted_pts.selectExpr("*", f"{sql.total('pts')} AS all_pt").selectExpr(
        "*", f"explode({sql.array(slot_counts)}) AS k"
    )
    retained_pt = f"if(size(pts) <= k, all_pt, {sql.total('slice(pts, 1, k)')})"
    return aggregate(
        jets_by_k.selectExpr(
            "k",
            "label",
            "size(pts) AS size",
            f"try_divide({retained_pt}, all_pt) AS kept",
        ),
        ["k", "label"],
        "count(*) AS jets",
        "count_if(size > k) AS cut_jets",
        "sum(greatest(k - size, 0)) / (k * count(*)) AS padding_share",
        "avg(kept) AS mean_pt_kept",
    )


def slot_profile(jets: DataFrame) -> DataFrame:
    """Compute occupancy, mean pT and mean delta R per label and pT-ordered slot."""
    sorted_expr = ragged.constituents_sorted_by_pt([PT, "j1_deltar"])
    # An empty jet yields one row with a null slot, so each jet is in either that group or slot 0.
    slot_stats = aggregate(
        jets.selectExpr("label", f"posexplode_outer({sorted_expr}) AS (slot, item)"),
        ["label", "slot"],
        "count(*) AS jets",
        f"avg(item.{PT}) AS mean_pt",
        "avg(item.j1_deltar) AS mean_deltar",
    )
    label_total = "sum(if(slot > 0, 0, jets)) OVER (PARTITION BY label)"
    return slot_stats.selectExpr(
        "label",
        "slot",
        "jets",
        f"jets / {label_total} AS occupancy",
        "mean_pt",
        "mean_deltar",
    ).filter("slot IS NOT NULL")


def range_check(
    jets: DataFrame,
    fitted_ranges: Mapping[str, Range],
    config: LoaderConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report out-of-range counts and the maximum normalised ``|x|`` per split and feature.

    Only values retained after truncation are checked against the fitted ranges.
    """
    features = config.columns
    lower_bounds, upper_bounds = (
        sql.doubles(bounds)
        for bounds in zip(*(fitted_ranges[feature] for feature in features))
    )
    feature_arrays = sql.array(f"leading.{sql.name(feature)}" for feature in features)
    values = (
        with_leading_constituents(jets, config)
        .selectExpr("split", f"posexplode({feature_arrays}) AS (place, list)")
        .selectExpr("split", "place", "explode_outer(list) AS value")
    )
    range_stats = aggregate(
        values,
        ["split", "place"],
        "count(value) AS checked",
        f"count_if(value < {lower_bounds}[place]) AS below",
        f"count_if(value > {upper_bounds}[place]) AS above",
        "max(abs(value)) AS largest",
    )
    divisors = sql.doubles(
        get_scale_divisors(scales_from_ranges(fitted_ranges), features)
    )
    return range_stats.selectExpr(
        "split",
        f"{sql.strings(features)}[place] AS feature",
        "checked",
        "below",
        "above",
        f"largest / {divisors}[place] AS max_abs_normalised",
    )


def extreme_constituents(
    jets: DataFrame, config: LoaderConfig = DEFAULT_CONFIG, top_n: int = 3
) -> DataFrame:
    """Return the most extreme retained values in each tail that sets a scale, with provenance.

    These values must lie in the ``top_n`` most extreme jets for that tail. Each task emits at most
    that many jets per tail, and only the constituents of the overall top jets are ranked.
    """
    tails = [(feature, "high", 1) for feature in config.columns]
    tails += [
        (name, "low", -1)
        for name in config.columns
        if get_scale_kind(name) == "centered"
    ]
    tail_structs = sql.array(
        f"struct({sql.string(feature)} AS feature, '{side}' AS side, {sign} AS sign,"
        f" leading.{sql.name(feature)} AS list)"
        for feature, side, sign in tails
    )
    rank_window = (
        f"PARTITION BY feature, side ORDER BY {{}} DESC, {', '.join(ROW_KEY)}".format
    )
    return (
        with_leading_constituents(jets.filter(f"{ragged.MULTIPLICITY} > 0"), config)
        .selectExpr(*ROW_KEY, *PROVENANCE, f"inline({tail_structs})")
        .selectExpr("*", "if(sign > 0, array_max(list), -array_min(list)) AS reach")
        .selectExpr("*", f"row_number() OVER ({rank_window('reach')}) AS jet_place")
        .filter(f"jet_place <= {top_n}")
        .selectExpr("*", "posexplode(list) AS (slot, feature_value)")
        .selectExpr(
            "*",
            f"row_number() OVER ({rank_window('sign * feature_value')}, slot) AS place",
        )
        .filter(f"place <= {top_n}")
        .select("feature", "side", "place", "feature_value", *PROVENANCE, "slot")
    )
