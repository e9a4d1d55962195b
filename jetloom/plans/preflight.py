"""Validate a dataset's data folder before upload, including any unexpected files in it.

Spark's built-in reader skips hidden files and fails on non-Parquet files. Tasks therefore open the
files directly, a few row groups each, and Spark validates the rows they return.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jetloom.batches import Batches, map_batches
from jetloom.errors import MissingDataError
from jetloom.frames import aggregate
from jetloom.functions import file_names, ragged, sql
from jetloom.schema import PROVENANCE, ROW_KEY, STANDARD_LAYOUT, Layout, ValidationRules
from jetloom.session import JETS_PER_TASK, tasks_for
from jetloom.sources.shard_files import ShardFile
from jetloom.sources.shards import DATA_DIR, data_files, load_saved_layout
from jetloom.storage.paths import SharedPath
from jetloom.storage.workspace import checkpoint

# Metadata files created by OS file managers.
JUNK_FILE_PATTERNS = (".DS_Store", ".AppleDouble", "Thumbs.db", "._*")

_FOOTER_SCHEMA = "shard_file string, jets bigint, missing string"


def preflight(
    spark: SparkSession, record_dir: str, layout: Layout | None = None
) -> DataFrame:
    """Report each file's ``status`` and its total, invalid and duplicate jet counts.

    The status is ``stray``, ``unreadable``, ``shard`` or ``other``; the first two have null counts.
    A jet in a shard is a duplicate if an earlier row of any shard has the same provenance. Raises
    ``MissingDataError`` if a shard is missing a column of ``layout``, which defaults to the
    dataset's saved layout. No files are modified.
    """
    layout = layout or load_saved_layout(spark, record_dir) or STANDARD_LAYOUT
    uri = (SharedPath(spark, record_dir) / DATA_DIR).uri
    footers = map_batches(
        data_files(spark, record_dir),
        partial(_read_footers, uri, layout),
        _FOOTER_SCHEMA,
    )
    status_rules = {
        "stray": " OR ".join(
            file_names.matches_glob("shard_file", pattern)
            for pattern in JUNK_FILE_PATTERNS
        ),
        "unreadable": "jets IS NULL",
        "shard": file_names.in_splits(),
        "other": "true",
    }
    files = checkpoint(
        footers.selectExpr("*", f"{sql.first_matching_rule(status_rules)} AS status")
    )
    if (
        invalid_shard := files.where("status = 'shard' AND missing <> ''")
        .orderBy("shard_file")
        .first()
    ):
        raise MissingDataError(
            f"no column in {invalid_shard.shard_file} named {invalid_shard.missing}"
        )

    is_data_file = "status IN ('shard', 'other')"
    is_valid = ragged.is_valid_row(ValidationRules(layout.features, layout.width))
    rows = _read_shard_rows(files.where(is_data_file), uri, layout)
    rows = checkpoint(rows.selectExpr(*ROW_KEY, *PROVENANCE, f"{is_valid} AS sound"))
    invalid_counts = aggregate(
        rows.where("NOT sound"),
        ["shard_file"],
        "count(*) AS unsound",
        "min(shard_row) AS first",
    )
    shard_rows = rows.where(file_names.in_splits())
    first_occurrences = aggregate(
        shard_rows, PROVENANCE, "min(shard_file) AS shard_file"
    )
    unique_counts = aggregate(first_occurrences, ["shard_file"], "count(*) AS new")
    return (
        files.join(invalid_counts, "shard_file", "left")
        .join(unique_counts, "shard_file", "left")
        .selectExpr(
            "shard_file AS file_name",
            "status",
            f"if({is_data_file}, jets, NULL) AS jets",
            f"if({is_data_file}, coalesce(unsound, 0), NULL) AS unsound_jets",
            "first AS first_unsound_row",
            "if(status = 'shard', jets - coalesce(new, 0), NULL) AS repeated_jets",
        )
    )


def upload_list(report: DataFrame) -> DataFrame:
    """Return the dataset-relative ``path`` of each non-``stray`` file in a ``preflight`` report."""
    return report.where("status <> 'stray'").selectExpr(
        f"'{DATA_DIR}/' || file_name AS path"
    )


def _read_footers(folder_uri: str, layout: Layout, batches: Batches) -> Batches:
    for batch in batches:
        jet_counts, missing_columns = [], []
        for name in batch["shard_file"].to_pylist():
            with ShardFile(folder_uri, name) as file:
                jet_counts.append(file.jets)
                missing_columns.append(", ".join(file.lacks(layout.record_columns)))
        yield pa.record_batch(
            {
                "shard_file": batch[0],
                "jets": pa.array(jet_counts, pa.int64()),
                "missing": missing_columns,
            }
        )


def _read_shard_rows(files: DataFrame, folder_uri: str, layout: Layout) -> DataFrame:
    features_ddl = ", ".join(
        f"{sql.name(feature)} array<float>" for feature in layout.features
    )
    schema = StructType.fromDDL(
        f"shard_file string, shard_row bigint, {features_ddl},"
        " label bigint, source_file string, source_row bigint"
    )
    parts = files.selectExpr("shard_file", f"jets DIV {JETS_PER_TASK} + 1 AS parts")
    parts = parts.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    jet_count = files.selectExpr("coalesce(sum(jets), 0)").first()[0]
    parts = parts.repartition(tasks_for(files.sparkSession, jet_count, JETS_PER_TASK))
    return map_batches(
        parts, partial(_read_parts, folder_uri, to_arrow_schema(schema)), schema
    )


def _read_parts(folder_uri: str, schema: pa.Schema, parts: Batches) -> Batches:
    for part in (part for batch in parts for part in batch.to_pylist()):
        with ShardFile(folder_uri, part["shard_file"]) as file:
            yield from file.rows(schema, part["part"], part["parts"])
