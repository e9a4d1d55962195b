"""Holdout splitting and stratified sampling for classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.llm.worksheet import LookupTable, ProjectionBuilder

_NUM_HASH_BUCKETS = 2**53


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row is in the holdout set: its id is null or its CRC-32 maps to fold 0."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(fold == 0, F.lit(True))


def sample_per_class(df: DataFrame, label_col: str, rows_per_class: int) -> DataFrame:
    """Sample about ``rows_per_class`` distinct rows per class, keeping smaller classes in full.

    The sample is capped at ``rows_per_class`` times the number of classes. Rows are selected by a
    hash of their values, so the result is deterministic across runs and partitionings. Rows with a
    null label are excluded.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull())
    class_counts = LookupTable(
        labelled_df.groupBy(F.col(label_col).alias("label")).count()
    )
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_HASH_BUCKETS))
    builder = ProjectionBuilder(labelled_df)
    class_size = builder.look_up(
        class_counts, spread_by=row_hash, label=F.col(label_col)
    )["count"]
    sampled_df = builder.finish(
        where=row_hash / _NUM_HASH_BUCKETS * class_size < rows_per_class
    )
    return (
        sampled_df.distinct()
        .orderBy(F.hash(row_hash), row_hash)
        .limit(rows_per_class * class_counts.rows)
    )
