"""Convert raw jets with padded blocks and class flags into ragged, labelled rows.

The input can contain duplicate jets. Deduplication runs after the padding is removed, which cuts
the shuffle size to a tenth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.frames import evaluate_once
from jetloom.functions import file_names, labels, padded, sql
from jetloom.operators.joins import join_by_file
from jetloom.operators.source_files import (
    FILE_REJECTION_RULES,
    resolve_column_names,
    filter_standard_files,
)
from jetloom.schema import FILE_KEY, JET_KEY, STANDARD_LAYOUT, Layout

FLOAT_SLOTS = "CAST(slots AS array<array<float>>) AS slots"


def source_jets(raw_jets: DataFrame) -> DataFrame:
    """Filter to rows from source files, excluding unrelated files and other folders."""
    return raw_jets.filter(file_names.IS_SOURCE_FILE)


def with_slots(raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return ``source_jets`` with ``slots`` and ``block_width`` added for ``functions.padded``."""
    jets_with_width = source_jets(raw_jets).selectExpr(
        "*", "array_size(constituents) AS block_width"
    )
    return evaluate_once(jets_with_width, "slots", padded.non_padding_slots(layout))


def explode_raw_constituents(
    raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Explode blocks with a valid shape into one row per constituent.

    ``raw_slot`` and ``slot`` are the constituent's index before and after padding is removed.
    """
    return (
        with_slots(raw_jets, layout)
        .filter(padded.has_valid_block_shape(layout))
        .selectExpr(
            *JET_KEY,
            FLOAT_SLOTS,
            f"if({padded.HAS_INTERIOR_PADDING}, {padded.non_padding_indices(layout)}, NULL) AS shifted_from",
        )
        .dropDuplicates(list(JET_KEY))
        .selectExpr(*JET_KEY, "shifted_from", "posexplode(slots) AS (slot, features)")
        .selectExpr(
            *JET_KEY,
            "slot",
            "coalesce(shifted_from[slot], slot) AS raw_slot",
            "features",
        )
    )


def decode_labels(raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Decode each jet's label and class name. Both are null if its class flags don't sum to 1."""
    return (
        source_jets(raw_jets)
        .selectExpr(
            *JET_KEY,
            f"{labels.label_from_flags(layout)} AS label",
            f"{labels.flags_are_one_hot(layout)} AS one_hot",
        )
        .distinct()
        .selectExpr(*JET_KEY, "label", f"{labels.CLASS_NAME} AS class_name", "one_hot")
    )


def compact_jets(raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Remove padding, cast values to float and add a rejection ``reason`` (null if valid).

    Duplicates are kept. Values stay packed in a few array columns until ``record_columns`` expands
    them just before a write.
    """
    reason_expr = sql.first_matching_rule(padded.rejection_rules(layout))
    unpadded_jets = with_slots(raw_jets, layout).select(
        *JET_KEY, "block_width", "slots", "jets"
    )
    return evaluate_once(unpadded_jets, "reason", reason_expr).selectExpr(
        *JET_KEY,
        "reason",
        "block_width",
        "array_size(slots) AS multiplicity",
        FLOAT_SLOTS,
        f"CAST(slice(jets, 1, {len(layout.observables)}) AS array<float>) AS observables",
        f"{labels.label_from_flags(layout)} AS label",
    )


def record_columns(layout: Layout = STANDARD_LAYOUT) -> list[str]:
    """Return the SQL expressions that project ``compact_jets`` rows to the dataset schema."""
    return [
        *padded.feature_lists(layout),
        *(
            f"observables[{index}] AS {sql.name(observable)}"
            for index, observable in enumerate(layout.observables)
        ),
        "label",
        f"{file_names.SOURCE_FILE} AS source_file",
        "source_row",
    ]


def with_file_rejection_reasons(
    jets: DataFrame, raw_files: DataFrame, layout: Layout
) -> DataFrame:
    """Override ``reason`` for jets whose file is unlisted or has mismatched column names."""
    files = resolve_column_names(raw_files, layout).select(*FILE_KEY, "layout")
    reason_expr = F.expr(
        f"coalesce({sql.first_matching_rule(FILE_REJECTION_RULES)}, reason)"
    )
    joined_jets = join_by_file(jets, files, FILE_KEY, "source_row", "left")
    return joined_jets.withColumn("reason", reason_expr).drop("layout")


def judged_jets(
    raw_jets: DataFrame, raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return deduplicated ``compact_jets`` with a rejection ``reason`` (null if exportable)."""
    validated_jets = with_file_rejection_reasons(
        compact_jets(raw_jets, layout), raw_files, layout
    )
    return validated_jets.dropDuplicates(list(JET_KEY))


def get_exportable_jets(
    raw_jets: DataFrame, raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the valid, deduplicated jets from listed files with standard column names.

    The result has ``archive_dir`` followed by the dataset columns.
    """
    valid_jets = compact_jets(raw_jets, layout).filter("reason IS NULL")
    files = filter_standard_files(raw_files, layout)
    exportable_jets = join_by_file(
        valid_jets, files, FILE_KEY, "source_row", "left_semi"
    )
    return exportable_jets.dropDuplicates(list(JET_KEY)).selectExpr(
        "archive_dir", *record_columns(layout)
    )
