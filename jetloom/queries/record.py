"""Read, count and audit a published record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jetloom.operators import counts, record, record_quality
from jetloom.sources.tables import Tables, read_table, read_table_as_stored


def scan_split(
    spark: SparkSession,
    tables: Tables,
    splits: Sequence[str] = ("validation", "test"),
    columns: Sequence[str] = ("j1_pt", "j1_etarel", "j1_phirel", "label"),
) -> DataFrame:
    """Read the selected columns of the given splits, with each jet's row index in its split."""
    return record.scan_splits(read_table(spark, tables, "record_jets"), splits, columns)


def discover_splits(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the splits in the data folder and any shards that do not belong to a split."""
    return counts.discover_splits(read_table(spark, tables, "record_jets"))


def column_catalog(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the stored columns with their roles, types and null counts."""
    return record.column_catalog(read_table_as_stored(spark, tables, "record_jets"))


def split_class_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the class distribution across splits."""
    return counts.compute_class_distribution(read_table(spark, tables, "record_jets"))


def multiplicity_histogram(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count jets by number of constituents, to choose or validate the padding width."""
    return counts.multiplicity_histogram(read_table(spark, tables, "record_jets"))


def constituent_offsets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each jet's offsets into its split's flattened constituent array."""
    return record.compute_constituent_offsets(
        record.read_valid_rows(read_table(spark, tables, "record_jets"))
    )


def record_quality_report(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Count the rows that would fail to load, by split and defect type."""
    rows = read_table(spark, tables, "record_jets")
    return record_quality.build_defect_report(rows, record.get_row_rules(rows), strict)


def pt_order_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check, for each shard, whether constituents are sorted by descending pT."""
    jets = record.read_valid_rows(read_table(spark, tables, "record_jets"))
    return record_quality.audit_pt_order(jets)


def split_partition_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find source jets that are duplicated, leaked across splits or missing."""
    return record_quality.check_split_partition(
        read_table(spark, tables, "record_jets")
    )


def shard_set_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find missing shards, and stale shards that a reader would load as extra rows."""
    return record_quality.shard_set_audit(read_table(spark, tables, "record_jets"))


def reconcile_record_with_sources(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the record against the current source files, jet by jet."""
    return record_quality.reconcile(
        read_table(spark, tables, "record_jets"), read_table(spark, tables, "raw_jets")
    )
