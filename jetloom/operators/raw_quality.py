"""Data quality checks on the source data, run before an export.

Jets are validated during the scan, so deduplication mostly shuffles only the check results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.errors import QualityError
from jetloom.frames import aggregate, create_local_df
from jetloom.functions import labels, padded, sql
from jetloom.operators.source_files import FILE_REJECTION_RULES, resolve_column_names
from jetloom.operators.unpadding import compact_jets, with_slots
from jetloom.schema import FILE_KEY, JET_KEY, STANDARD_LAYOUT, Layout
from jetloom.storage.workspace import checkpoint

_IS_FINITE_NONZERO = f"(value <> 0 AND {sql.is_finite('value')})"


def build_validation_report(
    raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT, strict: bool = False
) -> DataFrame:
    """Count the jets checked and the violations found per archive and rule.

    The ``shape`` rule applies to all jets; the other rules apply only to jets that pass it. With
    ``strict``, violating an export-blocking rule (``shape``, ``pt``, ``flag_sum``) raises
    ``QualityError``.
    """
    rules = {
        "pt": padded.has_invalid_pt(layout),
        "flag_sum": f"NOT {labels.flags_sum_to_one(layout)}",
        "one_hot": f"NOT {labels.flags_are_one_hot(layout)}",
        "undefined": labels.is_flagged_undefined(layout),
        "narrowing": padded.loses_precision_as_float("concat(flatten(slots), jets)"),
    }
    check_results = with_slots(raw_jets, layout).selectExpr(
        *JET_KEY,
        f"{padded.has_valid_jet_shape(layout)} AS shaped",
        *sql.aliased(rules),
    )
    count_exprs = {
        "shape": ("count(*)", "count_if(NOT shaped)"),
        **{
            rule: ("count_if(shaped)", f"count_if(shaped AND {rule})") for rule in rules
        },
    }
    summaries_expr = sql.array(
        f"struct('{rule}' AS rule_name, {checked} AS checked, {violations} AS violations)"
        for rule, (checked, violations) in count_exprs.items()
    )
    report = aggregate(
        check_results.distinct(), ["archive_dir"], f"{summaries_expr} AS lines"
    )
    report = report.selectExpr("archive_dir", "inline(lines)")
    if strict:
        report = checkpoint(report)
        failed_rules = report.filter(
            "violations > 0 AND rule_name IN ('shape', 'pt', 'flag_sum')"
        )
        errors = [
            f"{row.violations} jets of archive {row.archive_dir} break rule {row.rule_name}"
            for row in failed_rules.collect()
        ]
        if errors:
            raise QualityError("; ".join(sorted(errors)))
    return report


def validate_source_files(
    raw_jets: DataFrame, raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the most severe reason a strict export would reject each source file, or ``ok``."""
    reasons = list(padded.rejection_rules(layout))
    file_stats = aggregate(
        compact_jets(raw_jets, layout).select(*JET_KEY, "reason").distinct(),
        FILE_KEY,
        "count(*) AS jets",
        "count(reason) AS bad_jets",
        "min(source_row) FILTER (WHERE reason IS NOT NULL) AS first_bad_row",
        *(f"bool_or(reason = '{reason}') AS has_{reason}" for reason in reasons),
    )
    status_rules = {
        **FILE_REJECTION_RULES,
        **{reason: f"has_{reason}" for reason in reasons},
        "ok": "true",
    }
    return file_stats.join(
        resolve_column_names(raw_files, layout), list(FILE_KEY), "full"
    ).selectExpr(
        *FILE_KEY,
        "coalesce(jets, 0) AS jets",
        "coalesce(bad_jets, 0) AS bad_jets",
        "first_bad_row",
        f"{sql.first_matching_rule(status_rules)} AS verdict",
    )


def measure_downcast_loss(
    raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Report per column how many finite, non-zero doubles change as floats, and by how much.

    Nearly all values are finite, non-zero and downcast losslessly, so each jet is reduced to its
    multiplicity and its few remaining values before deduplication.
    """
    jets = checkpoint(_extract_special_values(raw_jets, layout))
    n_jets, n_constituents = jets.selectExpr(
        "count(*)", "coalesce(sum(multiplicity), 0)"
    ).first()
    column_sizes = [(name, n_jets) for name in layout.observables]
    column_sizes += [(name, n_constituents) for name in layout.features]
    columns_df = create_local_df(
        raw_jets.sparkSession,
        [(index, *column_size) for index, column_size in enumerate(column_sizes)],
        "place int, column_name string, size bigint",
    )
    special_values = jets.selectExpr("inline(unusual)").selectExpr(
        "*", f"if({_IS_FINITE_NONZERO}, double(float(value)), NULL) AS stored"
    )
    metrics = {
        "inexact": "count(stored)",
        "overflowed": "count_if(abs(stored) = double('Infinity'))",
        "vanished": "count_if(stored = 0)",
        "max_rel_error": f"max(if({sql.is_finite('stored')}, abs((stored - value) / value), 0))",
    }
    loss_stats = aggregate(
        special_values, ["place"], "count(*) AS unusual", *sql.aliased(metrics)
    )
    return columns_df.join(loss_stats, "place", "left").selectExpr(
        "column_name",
        "size - coalesce(unusual - inexact, 0) AS checked",
        *(f"coalesce({metric}, 0) AS {metric}" for metric in metrics),
    )


def _extract_special_values(raw_jets: DataFrame, layout: Layout) -> DataFrame:
    """Return the multiplicity and special values of each jet with a valid shape.

    Special values are zero, non-finite or not exactly representable as floats. ``place`` is the
    value's column index, with observables numbered before features.
    """
    n_features = len(layout.features)
    n_observables = len(layout.observables)
    values_expr = f"concat(slice(jets, 1, {n_observables}), flatten(slots))"
    index_expr = f"if(at < {n_observables}, at, {n_observables} + (at - {n_observables}) % {n_features})"
    entry_expr = f"if({_IS_FINITE_NONZERO} AND float(value) = value, NULL, struct({index_expr} AS place, value))"
    return (
        with_slots(raw_jets, layout)
        .filter(padded.has_valid_jet_shape(layout))
        .selectExpr(
            *JET_KEY,
            "size(slots) AS multiplicity",
            f"array_compact(transform({values_expr}, (value, at) -> {entry_expr})) AS unusual",
        )
        .dropDuplicates(list(JET_KEY))
        .drop(*JET_KEY)
    )
