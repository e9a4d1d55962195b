"""Pre-export queries for downloads, source files, raw jets and split assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jetloom.functions import file_names
from jetloom.operators import raw_quality, source_files, splitting, unpadding
from jetloom.schema import TRAIN_ARCHIVE
from jetloom.sources import downloads
from jetloom.sources.tables import Tables, read_table


def verify_downloads(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Verify every downloaded volume against its published checksum."""
    digests = downloads.compute_block_digests(
        read_table(spark, tables, "download_blocks")
    )
    return downloads.verify_volumes(
        digests, read_table(spark, tables, "archive_checksums"), strict
    )


def fetch_resume_plan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report which volumes of an interrupted fetch are done, or need extracting or downloading."""
    return downloads.build_resume_plan(
        read_table(spark, tables, "archive_checksums"),
        read_table(spark, tables, "download_blocks"),
        read_table(spark, tables, "raw_files"),
    )


def source_file_catalog(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the source files in the order that defines the record, with their starting offsets."""
    return source_files.build_file_catalog(
        read_table(spark, tables, "raw_files"), read_table(spark, tables, "raw_jets")
    )


def resolve_feature_names(spark: SparkSession, tables: Tables) -> DataFrame:
    """Decode each source file's column names to detect files with a non-standard layout."""
    return source_files.resolve_column_names(read_table(spark, tables, "raw_files"))


def unpad_constituents(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the non-padding constituents of each block, with their old and new slots."""
    return unpadding.explode_raw_constituents(read_table(spark, tables, "raw_jets"))


def fold_class_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Decode each raw jet's class flags into a label, unless the flags are invalid."""
    return unpadding.decode_labels(read_table(spark, tables, "raw_jets"))


def exportable_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every exportable jet in the record's format, before split assignment."""
    return unpadding.get_exportable_jets(
        read_table(spark, tables, "raw_jets"), read_table(spark, tables, "raw_files")
    )


def raw_quality_report(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Count the raw jets that violate each validation rule, per archive."""
    return raw_quality.build_validation_report(
        read_table(spark, tables, "raw_jets"), strict=strict
    )


def raw_file_gate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether a strict export would accept each source file, with any rejection reason."""
    return raw_quality.validate_source_files(
        read_table(spark, tables, "raw_jets"), read_table(spark, tables, "raw_files")
    )


def narrowing_loss_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the per-column precision loss from downcasting source doubles to floats."""
    return raw_quality.measure_downcast_loss(read_table(spark, tables, "raw_jets"))


def archive_row_numbers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each jet's provenance and its row number within its archive."""
    index = splitting.index_archives(read_table(spark, tables, "raw_jets"))
    return index.addresses("row_id").selectExpr(
        "archive_dir",
        f"{file_names.SOURCE_FILE} AS source_file",
        "source_row",
        "row_id",
    )


def legacy_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reproduce the published 80/20 split, returning each jet's split and position in it."""
    index = splitting.index_archives(read_table(spark, tables, "raw_jets"))
    return splitting.legacy_split(
        index.addresses("row_id"), index.sizes.get(TRAIN_ARCHIVE, 0)
    )


def seeded_split_at_scale(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute an exact, ordered 80/20 split in parallel by hashing the jet keys."""
    index = splitting.index_archives(read_table(spark, tables, "raw_jets"))
    assignments = splitting.hashed_split(
        index.addresses("row_id"), index.sizes.get(TRAIN_ARCHIVE, 0)
    )
    return assignments.drop("row_id")
