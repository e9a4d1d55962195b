"""Exact rank statistics of observables, computed from running totals over their distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jetloom.frames import aggregate
from jetloom.functions import sql
from jetloom.operators.ordering import running_totals
from jetloom.operators.record import get_observable_columns
from jetloom.schema import N_CLASSES
from jetloom.storage.workspace import checkpoint


def compute_roc_auc(jets: DataFrame, observables: Sequence[str] = ()) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each observable and class.

    Uses the Mann-Whitney rank-sum formula to avoid pairwise comparisons. A jet scores 2 for every
    jet with a lower value and 1 for every tie. The ``n`` jets of a class score ``n * n`` against
    their own class, which is subtracted.
    """
    observables = observables or get_observable_columns(jets)
    labels = range(N_CLASSES)
    values = jets.selectExpr(
        "label", f"posexplode({sql.columns(observables)}) AS (place, value)"
    )
    value_counts = aggregate(
        values.filter(sql.is_finite("value")),
        ["place", "value"],
        "count(*) AS tied",
        f"{sql.array(f'count_if(label = {label})' for label in labels)} AS by_label",
    )
    ranked = running_totals(value_counts, ["place"], ["value"], {"below": "tied"})
    scores = aggregate(
        ranked.selectExpr("*", "posexplode(by_label) AS (label, signal)"),
        ["place", "label"],
        "sum(signal) AS signal",
        "sum(tied - signal) AS background",
        "sum(CAST(signal AS decimal(18)) * CAST(2 * below + tied AS decimal(18))) AS score",
    )
    u_statistic = (
        "double(score - CAST(signal AS decimal(18)) * CAST(signal AS decimal(18))) / 2"
    )
    observable_label_pairs = jets.sparkSession.sql(
        f"SELECT posexplode({sql.strings(observables)}) AS (place, observable)"
    ).selectExpr("*", f"explode({sql.array(labels)}) AS label")
    return observable_label_pairs.join(scores, ["place", "label"], "left").selectExpr(
        "observable",
        "tinyint(label) AS label",
        "coalesce(signal, 0) AS signal_jets",
        "coalesce(background, 0) AS background_jets",
        f"try_divide({u_statistic}, double(signal) * background) AS auc",
    )


def efficiency_thresholds(
    signal: DataFrame, observable: str, percentages: Sequence[int]
) -> dict[int, float]:
    """Return the highest threshold that achieves at least each signal efficiency, in percent.

    All distinct values form one group in descending order, which ``running_totals``
    range-partitions.
    """
    finite_jets = signal.filter(sql.is_finite(observable))
    keys = ["'all' AS whole", f"-{observable} AS key"]
    value_counts = checkpoint(aggregate(finite_jets, keys, "count(*) AS n"))
    n_distinct, n_jets = value_counts.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    target_rank = f"(percentage * {n_jets}L + 99) DIV 100"
    thresholds = (
        running_totals(
            value_counts, ["whole"], ["key"], {"above": "n"}, rows=n_distinct
        )
        .selectExpr("*", f"explode({sql.array(percentages)}) AS percentage")
        .filter(f"above < {target_rank} AND {target_rank} <= above + n")
    )
    return dict(thresholds.selectExpr("percentage", "0F - key").collect())


def pass_rates(
    jets: DataFrame, observable: str, thresholds: dict[int, float]
) -> DataFrame:
    """Compute the fraction of finite-valued jets at or above each threshold, per label."""
    thresholds_expr = sql.array(
        f"struct({pct}, {sql.double(value)})" for pct, value in thresholds.items()
    )
    thresholds_expr = f"CAST({thresholds_expr} AS array<struct<efficiency_pct: int, threshold: float>>)"
    counts = aggregate(
        jets.filter(sql.is_finite(observable)).selectExpr(
            "label", observable, f"inline({thresholds_expr})"
        ),
        ["efficiency_pct", "label", "threshold"],
        "count(*) AS jets",
        f"count_if({observable} >= threshold) AS passed",
    )
    return counts.selectExpr("*", "passed / jets AS pass_rate")
