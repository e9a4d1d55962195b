"""Helpers for building SQL literals and general-purpose expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

NOT_FINITE = "array(float('NaN'), float('Infinity'), float('-Infinity'))"


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    return f"double('{float(value)!r}')"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def strings(values: Iterable[str]) -> str:
    return array(map(string, values))


def doubles(values: Iterable[float]) -> str:
    return array(map(double, values))


def columns(names: Iterable[str]) -> str:
    """Build an array from the values of the named columns."""
    return array(map(name, names))


def aliased(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {name(alias)}" for alias, expression in expressions.items()
    ]


def is_finite(value: str) -> str:
    """False for null, NaN and infinite values. Spark orders NaN above infinity."""
    return f"coalesce(abs({value}) < float('Infinity'), false)"


def all_finite(array_expr: str) -> str:
    """True if an array is not null and contains only finite values.

    When there is no match, ``array_contains`` returns null instead of false if the array has a null.
    """
    return (
        f"(array_contains({array_expr}, float('-Infinity')) IS FALSE"
        f" AND coalesce(array_max({array_expr}) < float('Infinity'), true))"
    )


def has_no_nulls(array_expr: str) -> str:
    """True if a numeric array is not null and has no null elements.

    Only in that case does ``array_contains`` return a non-null result when there is no match.
    """
    return f"(array_contains(array_remove({array_expr}, 0), 0) IS NOT NULL)"


def total(array_expr: str) -> str:
    """Sum an array's elements in order, in double precision."""
    return f"aggregate({array_expr}, 0D, (so_far, entry) -> so_far + entry)"


def first_matching_rule(rules: Mapping[str, str]) -> str:
    """Return the name of the first rule whose condition is true, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {string(rule)}" for rule, condition in rules.items()
    )
    return f"CASE {branches} END"
