"""Expressions on a raw jet's padded block.

The ``constituents`` block is mostly padding, so it is read only once: ``non_padding_slots``
produces the ``slots`` column, the block's size is stored as ``block_width``, and all rules use
those two columns. Null or malformed slots do not equal padding, so they remain in ``slots`` and
are detected there.
"""

from __future__ import annotations

from jetloom.functions import labels, sql
from jetloom.schema import PT, Layout


def zero_slot(layout: Layout) -> str:
    return f"array_repeat(0D, {len(layout.features)})"


def non_padding_slots(layout: Layout) -> str:
    """Return the slots that are not all zero, in order. -0.0 counts as zero; NaN does not."""
    return f"array_remove(constituents, {zero_slot(layout)})"


def non_padding_indices(layout: Layout) -> str:
    """Return the indices of the non-padding slots in the block."""
    is_non_padding = f"get(constituents, place) <> {zero_slot(layout)}"
    return f"filter(sequence(0, block_width), place -> {is_non_padding})"


# True if padding precedes a constituent, so dropping the padding shifts that constituent's index.
HAS_INTERIOR_PADDING = "(slice(constituents, 1, array_size(slots)) <> slots)"


def has_valid_block_shape(layout: Layout) -> str:
    """True if the block has the expected width and every slot has one non-null value per feature."""
    width_check = "IS NOT NULL" if layout.width is None else f"<=> {layout.width}"
    return (
        f"(block_width {width_check} AND {sql.has_no_nulls('flatten(slots)')}"
        f" AND forall(slots, slot -> size(slot) = {len(layout.features)}))"
    )


def has_valid_jet_shape(layout: Layout) -> str:
    """True if both the block and the jet-level values are complete."""
    values_complete = (
        f"{labels.has_all_jet_values(layout)} AND {sql.has_no_nulls('jets')}"
    )
    return f"({values_complete} AND {has_valid_block_shape(layout)})"


def has_invalid_pt(layout: Layout) -> str:
    """True if a constituent's pT is NaN or non-positive; sorting would mix it with the padding."""
    return f"exists(slots, slot -> nanvl(get(slot, {layout.features.index(PT)}), 0D) <= 0D)"


def rejection_rules(layout: Layout) -> dict[str, str]:
    """Map each export rejection reason to its condition, most severe first."""
    return {
        "shape": f"NOT {has_valid_jet_shape(layout)}",
        "pt": has_invalid_pt(layout),
        "flags": f"NOT {labels.flags_sum_to_one(layout)}",
    }


def loses_precision_as_float(array_expr: str) -> str:
    """True if casting a double array to float changes a value. NaN and infinities are preserved."""
    return (
        f"(CAST(CAST({array_expr} AS array<float>) AS array<double>) <> {array_expr})"
    )


def feature_lists(layout: Layout) -> list[str]:
    """Transpose ``slots`` into one aliased float array per feature."""
    return [
        f"transform(slots, slot -> float(slot[{index}])) AS {sql.name(feature)}"
        for index, feature in enumerate(layout.features)
    ]
