"""Expressions on a record row, which holds one list per feature and no padding."""

from __future__ import annotations

from collections.abc import Sequence

from jetloom.functions import labels, sql
from jetloom.schema import DEFAULT_CONFIG, PT, LoaderConfig, ValidationRules

MULTIPLICITY = f"array_size({PT})"

Rules = ValidationRules | LoaderConfig

_MAX_ARRAY_LENGTH = 2**31 - 1


def lengths(features: Sequence[str]) -> str:
    """Return the length of each feature list. A null list has a null length."""
    return sql.array(f"array_size({sql.name(feature)})" for feature in features)


def max_list_length(features: Sequence[str]) -> str:
    """Return the length of the longest non-null feature list."""
    return f"array_max({lengths(features)})"


def flatten_features(features: Sequence[str]) -> str:
    """Build the struct used by ``is_valid_row``: list ``lengths`` and concatenated ``entries``."""
    entries = f"concat({', '.join(map(sql.name, features))})"
    return f"struct({lengths(features)} AS lengths, {entries} AS entries)"


def is_valid_row(config: Rules = DEFAULT_CONFIG, flattened: str | None = None) -> str:
    """True if the row matches none of the ``defect_conditions``.

    ``flattened`` may name a column precomputed with ``flatten_features``.

    Almost every job runs this on every row. Spark interprets lambdas, so the lambda runs per list,
    not per value. It also puts the check in a separate method: inlined by whole-stage codegen, the
    check can make the stage too large for the JVM to compile, and several times slower.
    """
    flattened = flattened or flatten_features(config.columns)
    conditions = (
        labels.is_valid_label(config.n_classes),
        f"{MULTIPLICITY} <= {config.max_constituents or _MAX_ARRAY_LENGTH}",
        f"forall({flattened}.lengths, length -> length = {MULTIPLICITY})",
        f"coalesce(array_min({PT}) > 0, true)",
        sql.all_finite(f"{flattened}.entries"),
    )
    return f"(({' AND '.join(conditions)}) IS TRUE)"


def defect_conditions(config: Rules = DEFAULT_CONFIG) -> dict[str, str]:
    """Map each defect that makes a row unusable for the loader to its condition.

    Conditions are independent of each other and ordered most severe first.
    """
    feature_lists = sql.columns(config.columns)
    return {
        "null_value": f"exists({feature_lists}, list -> NOT {sql.has_no_nulls('list')})",
        "uneven": f"array_min({lengths(config.columns)}) < {max_list_length(config.columns)}",
        "too_wide": f"{max_list_length(config.columns)} > {config.max_constituents or _MAX_ARRAY_LENGTH}",
        "not_finite": f"exists({feature_lists}, list -> arrays_overlap(list, {sql.NOT_FINITE}))",
        "bad_pt": f"array_min({PT}) <= 0",
        "bad_label": f"NOT {labels.is_valid_label(config.n_classes)}",
    }


def first_defect(config: Rules = DEFAULT_CONFIG, valid_expr: str | None = None) -> str:
    """Return the name of the row's most severe defect, or null for a valid row.

    If the rows were validated in an earlier pass, ``valid_expr`` can replace ``is_valid_row``.
    """
    return f"if({valid_expr or is_valid_row(config)}, NULL, {sql.first_matching_rule(defect_conditions(config))})"


def constituents_in_stored_order(features: Sequence[str]) -> str:
    """Zip the feature lists into constituent structs with one field per feature."""
    return f"arrays_zip({', '.join(map(sql.name, dict.fromkeys(features)))})"


def constituents_sorted_by_pt(features: Sequence[str], count: int | None = None) -> str:
    """Return up to ``count`` constituent structs by descending pT, with ties in stored order.

    Structs sort field by field, so pT comes first and the negated original index second.
    """
    negated_indices = f"slice(sequence(0, -size({PT})), 1, size({PT}))"
    other_cols = [
        sql.name(feature) for feature in dict.fromkeys(features) if feature != PT
    ]
    sorted_expr = f"sort_array(arrays_zip({', '.join([PT, negated_indices, *other_cols])}), false)"
    return sorted_expr if count is None else f"slice({sorted_expr}, 1, {count})"


def count_reordered(sorted_expr: str) -> str:
    """Count the constituents that ``constituents_sorted_by_pt`` moved from their original index."""
    return f"size(filter({sorted_expr}, (item, place) -> -item.`1` <> place))"


def to_padded_array(
    constituents: str, values: Sequence[str], slots: int | None, value_type: str
) -> str:
    """Build a zero-padded ``x[slot][feature]`` array from a column of constituent structs.

    Each of ``values`` is an expression on one constituent, referenced as ``item``. If ``slots``
    is None, the caller is responsible for adding the ``padding``.
    """
    slot = sql.array(f"{value_type}({value})" for value in values)
    unpadded = f"transform({constituents}, item -> {slot})"
    if slots is None:
        return unpadded
    pad_count = f"{slots} - size({constituents})"
    return f"concat({unpadded}, {padding(pad_count, len(values), value_type)})"


def padding(count: str, n_features: int, value_type: str) -> str:
    """Build ``count`` padding slots of ``n_features`` zeros each."""
    return f"array_repeat(array_repeat({value_type}(0), {n_features}), {count})"


def item_values(features: Sequence[str]) -> list[str]:
    """Return expressions for the raw feature values, for use with ``to_padded_array``."""
    return [f"item.{sql.name(feature)}" for feature in features]


def normalised(
    constituents: str,
    features: Sequence[str],
    divisors: Sequence[str],
    slots: int | None,
) -> str:
    """Apply ``to_padded_array`` with each feature divided by its divisor.

    The division is done in double precision and the result is cast to float.
    """
    pairs = zip(item_values(features), divisors, strict=True)
    return to_padded_array(
        constituents,
        [f"{value} / {divisor}" for value, divisor in pairs],
        slots,
        "float",
    )
