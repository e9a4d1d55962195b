"""Resolve the column names of source files and the order of the files within each archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.errors import MissingDataError, QualityError, require_present
from jetloom.frames import aggregate
from jetloom.functions import file_names, labels, padded, runs, sql
from jetloom.operators.ordering import running_totals
from jetloom.schema import (
    ARCHIVES,
    FILE_KEY,
    N_CLASSES,
    N_FLAGS,
    PT,
    STANDARD_LAYOUT,
    NAME_ONLY_FEATURE,
    Layout,
)
from jetloom.storage.workspace import checkpoint

# Rules that reject an entire file, based on the ``layout`` column from ``resolve_column_names``.
FILE_REJECTION_RULES = {"unlisted": "layout IS NULL", "names": "layout <> 'standard'"}


def column_names(
    raw_files: DataFrame, file_filter: str = file_names.IS_SOURCE_FILE
) -> DataFrame:
    """Decode each matching file's name lists into ``constituent_columns`` and ``jet_columns``."""
    decode_names = "transform({}, name -> try_validate_utf8(string(name)))".format
    return raw_files.filter(file_filter).selectExpr(
        *FILE_KEY,
        f"array_remove({decode_names('constituent_names')}, {sql.string(NAME_ONLY_FEATURE)})"
        " AS constituent_columns",
        f"slice({decode_names('jet_names')}, 1, greatest(size(jet_names) - {N_FLAGS}, 0))"
        " AS jet_columns",
    )


def resolve_column_names(
    raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each source file's column names and whether they match ``layout``.

    A name that is not valid UTF-8 becomes null and keeps its position. The ``layout`` column is
    ``standard``, ``reordered`` (same names, different order) or ``foreign`` (any other mismatch).
    """
    expected = {
        "constituent_columns": sql.strings(layout.features),
        "jet_columns": sql.strings(layout.observables),
    }
    layout_rules = {
        "standard": " AND ".join(
            f"{column} = {names}" for column, names in expected.items()
        ),
        "reordered": " AND ".join(
            f"sort_array({column}) = sort_array({names})"
            for column, names in expected.items()
        ),
        "foreign": "true",
    }
    return column_names(raw_files).selectExpr(
        "*",
        f"int(nullif(array_position(constituent_columns, {sql.string(PT)}), 0) - 1) AS pt_index",
        f"{sql.first_matching_rule(layout_rules)} AS layout",
    )


def filter_standard_files(
    raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the source files whose columns match ``layout`` exactly; only these are exportable."""
    return (
        resolve_column_names(raw_files, layout)
        .filter("layout = 'standard'")
        .select(*FILE_KEY)
    )


def infer_layout(raw_files: DataFrame, width: int | None = None) -> Layout:
    """Return the most common source file layout, which an export then enforces on all files."""
    group_cols = ["constituent_columns", "jet_columns"]
    layout_counts = aggregate(column_names(raw_files), group_cols, "count(*) AS files")
    most_common = layout_counts.orderBy("files", *group_cols, ascending=False).first()
    if most_common is None:
        raise MissingDataError("no source files")
    features = most_common.constituent_columns or []
    observables = most_common.jet_columns or []
    if PT not in features or None in features + observables:
        raise QualityError(f"the source files lack {PT} or have unreadable names")
    return Layout(tuple(features), tuple(observables), width)


def build_file_catalog(raw_files: DataFrame, raw_jets: DataFrame) -> DataFrame:
    """Return each listed source file with its rank by name, jet count and first row ID."""
    row_bitmasks = aggregate(
        raw_jets.filter(file_names.IS_SOURCE_FILE),
        [*FILE_KEY, runs.run_index("source_row")],
        f"{runs.bitmask_agg('source_row')} AS mask",
    )
    jet_counts = aggregate(row_bitmasks, FILE_KEY, "sum(bit_count(mask)) AS jets")
    files = checkpoint(
        raw_files.filter(file_names.IS_SOURCE_FILE)
        .join(jet_counts, list(FILE_KEY), "left")
        .selectExpr(*FILE_KEY, "coalesce(jets, 0) AS jets")
    )
    files_per_archive = dict(files.groupBy("archive_dir").count().collect())
    require_present(ARCHIVES, files_per_archive, "source files in archive")
    ranked_files = running_totals(
        files,
        ["archive_dir"],
        ["file_name"],
        {"file_rank": "1", "first_row_id": "jets"},
        rows=sum(files_per_archive.values()),
    )
    return ranked_files.selectExpr(
        *FILE_KEY,
        f"{file_names.SOURCE_FILE} AS source_file",
        "file_rank",
        "jets",
        "first_row_id",
    )


def describe_files(
    raw_jets: DataFrame, raw_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each source file's column names and its jet, constituent and per-class counts."""
    jets = raw_jets.selectExpr(
        *FILE_KEY,
        f"array_size({padded.non_padding_slots(layout)}) AS multiplicity",
        f"{labels.label_from_flags(layout)} AS label",
    )
    class_cols = [f"class_{label}" for label in range(N_CLASSES)]
    file_stats = aggregate(
        jets,
        FILE_KEY,
        "count(*) AS jets",
        "sum(multiplicity) AS n_constituents",
        *(
            f"count_if(label = {label}) AS {name}"
            for label, name in enumerate(class_cols)
        ),
    )
    file_layouts = resolve_column_names(raw_files, layout)
    return file_layouts.join(file_stats, list(FILE_KEY), "left").selectExpr(
        *file_layouts.columns,
        "coalesce(jets, 0) AS jets",
        "coalesce(n_constituents, 0) AS n_constituents",
        f"{sql.array(f'coalesce({name}, 0)' for name in class_cols)} AS class_jets",
    )
