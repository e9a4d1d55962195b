"""Export source files of any layout, writing one table per distinct list of column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jetloom.frames import aggregate, collect_settings, evaluate_once, create_local_df
from jetloom.functions import file_names, sql
from jetloom.operators.joins import join_by_file
from jetloom.operators.source_files import column_names
from jetloom.operators.unpadding import FLOAT_SLOTS, record_columns
from jetloom.schema import (
    EXTRA_COLUMNS,
    FILE_KEY,
    JET_KEY,
    N_CLASSES,
    N_FLAGS,
    PT,
    Layout,
)
from jetloom.session import run_concurrently
from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import (
    commit_version,
    get_current_version,
    find_latest_version,
    new_version_folder,
)
from jetloom.storage.workspace import checkpoint, get_shared_folder

_QUARANTINE_DIR = "quarantine"
_QUARANTINE_SCHEMA = (
    "archive_dir string, file_name string, source_row bigint, reason string"
)
_UNIFIED_SCHEMA = (
    "archive_dir string, file_name string, source_row bigint, constituent_columns array<string>,"
    " jet_columns array<string>, width int, label tinyint, features array<array<float>>,"
    " observables array<float>"
)


def export_layouts(
    raw_jets: DataFrame, raw_files: DataFrame, folder: str, pattern: str
) -> None:
    """Write the valid jets from files matching ``pattern`` as a new version of ``folder``.

    Each layout gets a table, partitioned by archive, with the columns that its files declare. The
    blocks are read once for all layouts, and each table write then reads only its own partition.
    """
    if not pattern.endswith(".h5"):
        raise ValueError(f"the pattern must end with .h5; got {pattern!r}")
    spark = raw_jets.sparkSession
    root = SharedPath(raw_jets.sparkSession, folder)
    file_filter = f"{file_names.IS_IN_ARCHIVE} AND {file_names.matches_glob('file_name', pattern)}"
    files = checkpoint(_validate_files(raw_files, file_filter))
    jets = _validate_jets(raw_jets.filter(file_filter), files)
    version_dir = new_version_folder(root, find_latest_version(root))
    with get_shared_folder(spark).temporary_folder() as staging_dir:
        jets.write.partitionBy("layout").parquet(str(staging_dir / "jets"))
        staged_jets = spark.read.schema(jets.schema).parquet(str(staging_dir / "jets"))
        widths = aggregate(staged_jets, ["layout"], "max(block_width) AS width")
        layout_columns = files.select(
            "layout", "constituent_columns", "jet_columns"
        ).distinct()
        layouts = sorted(collect_settings(layout_columns.join(widths, "layout")))
        tables = run_concurrently(
            spark,
            lambda layout: _write_table(staged_jets, layout, version_dir),
            layouts,
        )
        rejected_jets = staged_jets.filter(f"layout = '{_QUARANTINE_DIR}'").select(
            *JET_KEY, "reason"
        )
        rejected_files = files.filter("reason IS NOT NULL").selectExpr(
            *FILE_KEY, "NULL", "reason"
        )
        rejected_jets.union(rejected_files).write.parquet(
            str(version_dir / _QUARANTINE_DIR)
        )
    commit_version(version_dir, {"tables": tables})


def read_layout_tables(spark: SparkSession, folder: str) -> dict[Layout, DataFrame]:
    """Read the tables from the latest ``export_layouts``. The archive is each one's last column."""
    version = get_current_version(SharedPath(spark, folder))
    tables = {}
    for table in version.manifest["tables"]:
        df = spark.read.parquet(str(version.folder / table["name"]))
        dtypes = df.dtypes[: -len(EXTRA_COLUMNS) - 1]
        features = tuple(name for name, dtype in dtypes if dtype != "float")
        observables = tuple(name for name, dtype in dtypes if dtype == "float")
        tables[Layout(features, observables, table["width"])] = df
    return tables


def read_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ``read_layout_tables`` results into one schema, with names and values as arrays."""
    aligned_tables = (
        df.select(
            F.col(sql.name(df.columns[-1])),
            F.concat("source_file", F.lit(".h5")),
            "source_row",
            *(
                F.expr(sql.strings(names))
                for names in (layout.features, layout.observables)
            ),
            F.lit(layout.width),
            "label",
            *(
                F.expr(sql.columns(names))
                for names in (layout.features, layout.observables)
            ),
        )
        for layout, df in read_layout_tables(spark, folder).items()
    )
    return reduce(
        DataFrame.union, aligned_tables, create_local_df(spark, [], _UNIFIED_SCHEMA)
    )


def read_layout_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the jets and files rejected by the latest export. Files have a null ``source_row``."""
    version = get_current_version(SharedPath(spark, folder))
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        str(version.folder / _QUARANTINE_DIR)
    )


def _validate_files(raw_files: DataFrame, file_filter: str) -> DataFrame:
    """Return each file's column names, their hash as ``layout``, and any rejection ``reason``."""
    names = f"concat(constituent_columns, jet_columns, {sql.strings(EXTRA_COLUMNS)})"
    lowercase_names = f"transform({names}, name -> lower(name))"
    rejection_rules = {
        "null_name": f"{names} IS NULL OR exists({names}, name -> name IS NULL)",
        "no_pt": f"NOT array_contains(constituent_columns, {sql.string(PT)})",
        "repeated_name": f"size(array_distinct({lowercase_names})) < size({names})",
    }
    return column_names(raw_files, file_filter).selectExpr(
        "*",
        "'layout-' || md5(to_json(array(constituent_columns, jet_columns))) AS layout",
        f"{sql.first_matching_rule(rejection_rules)} AS reason",
    )


def _validate_jets(raw_jets: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate jets, cast to float and add their file's ``layout`` or a rejection ``reason``.

    Padding is identified from the size of the block's first slot, so it is removed before the join.
    """
    jets_with_sizes = raw_jets.selectExpr(
        "*",
        "array_size(constituents) AS block_width",
        "coalesce(array_size(get(constituents, 0)), 0) AS slot_size",
    )
    non_padding_slots = "array_remove(constituents, array_repeat(0D, slot_size))"
    unpadded_jets = evaluate_once(jets_with_sizes, "slots", non_padding_slots)
    file_shapes = files.selectExpr(
        *FILE_KEY,
        "layout",
        "reason IS NULL AS usable",
        "array_size(constituent_columns) AS n_features",
        "array_size(jet_columns) AS n_observables",
        f"int(array_position(constituent_columns, {sql.string(PT)})) - 1 AS pt_index",
    )
    flags = f"slice(jets, n_observables + 1, {N_CLASSES})"
    has_valid_shape = (
        f"(block_width = 0 OR slot_size = n_features) AND {sql.has_no_nulls('flatten(slots)')}"
        " AND forall(slots, slot -> size(slot) = n_features)"
        f" AND array_size(jets) = n_observables + {N_FLAGS} AND {sql.has_no_nulls('jets')}"
    )
    rejection_rules = {
        "unlisted": "usable IS NULL",
        "names": "NOT usable",
        "shape": f"({has_valid_shape}) IS NOT TRUE",
        "pt": "exists(slots, slot -> nanvl(slot[pt_index], 0D) <= 0D)",
        "flags": f"{sql.total(flags)} <> 1D",
    }
    joined_jets = join_by_file(
        unpadded_jets.drop("constituents"), file_shapes, FILE_KEY, "source_row", "left"
    )
    validated_jets = evaluate_once(
        joined_jets, "reason", sql.first_matching_rule(rejection_rules)
    ).selectExpr(
        *JET_KEY,
        "reason",
        "block_width",
        FLOAT_SLOTS,
        "CAST(slice(jets, 1, n_observables) AS array<float>) AS observables",
        f"tinyint(array_position({flags}, array_max({flags})) - 1) AS label",
        f"if(reason IS NULL, layout, '{_QUARANTINE_DIR}') AS layout",
    )
    return validated_jets.dropDuplicates(list(JET_KEY))


def _write_table(
    staged_jets: DataFrame, layout_row: Row, version_dir: SharedPath
) -> dict:
    layout = Layout(
        tuple(layout_row.constituent_columns),
        tuple(layout_row.jet_columns),
        layout_row.width,
    )
    partition_column = "archive_dir"
    while partition_column in map(str.lower, layout.record_columns):
        partition_column += "_"
    layout_jets = staged_jets.filter(F.col("layout") == layout_row.layout)
    rows = layout_jets.selectExpr(
        *record_columns(layout), f"archive_dir AS {partition_column}"
    )
    rows.write.partitionBy(partition_column).parquet(
        str(version_dir / layout_row.layout)
    )
    return {"name": layout_row.layout, "width": layout_row.width}
