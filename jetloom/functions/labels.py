"""Derive class labels from the flags at the end of ``jets``, and one-hot encode them."""

from __future__ import annotations

from jetloom.functions import sql
from jetloom.schema import CLASS_NAMES, N_CLASSES, N_FLAGS, Layout

# Null if the label is not a valid class index.
CLASS_NAME = f"get({sql.strings(CLASS_NAMES)}, label)"


def _class_flags_expr(layout: Layout) -> str:
    return f"slice(jets, {len(layout.observables) + 1}, {N_CLASSES})"


def has_all_jet_values(layout: Layout) -> str:
    return f"(array_size(jets) <=> {len(layout.observables) + N_FLAGS})"


def flags_sum_to_one(layout: Layout) -> str:
    """True if the class flags, summed in order, equal exactly 1."""
    flags = (
        f"get(jets, {len(layout.observables) + label})" for label in range(N_CLASSES)
    )
    return f"({has_all_jet_values(layout)} AND {' + '.join(flags)} <=> 1D)"


def flags_are_one_hot(layout: Layout) -> str:
    """True if one class flag is 1 and the others are 0. Stricter than ``flags_sum_to_one``."""
    nonzero_flags = f"array_remove({_class_flags_expr(layout)}, 0D)"
    return f"({has_all_jet_values(layout)} AND {nonzero_flags} <=> array(1D))"


def is_flagged_undefined(layout: Layout) -> str:
    return f"(get(jets, {len(layout.observables) + N_CLASSES}) <> 0D)"


def label_from_flags(layout: Layout) -> str:
    """Return the argmax of the class flags (first on ties), or null if they do not sum to 1."""
    flags = _class_flags_expr(layout)
    argmax = f"tinyint(array_position({flags}, array_max({flags})) - 1)"
    return f"if({flags_sum_to_one(layout)}, {argmax}, NULL)"


def is_valid_label(n_classes: int = N_CLASSES) -> str:
    return f"(label IS NOT NULL AND label >= 0 AND label < {n_classes})"


def one_hot(n_classes: int = N_CLASSES) -> str:
    """One-hot encode ``label`` as a float array, or return null if the label is invalid."""
    encoded = (
        f"transform(sequence(0, {n_classes - 1}), place -> if(place = label, 1F, 0F))"
    )
    return f"if({is_valid_label(n_classes)}, {encoded}, NULL)"
