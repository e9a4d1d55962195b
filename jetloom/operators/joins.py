"""Join a narrow lookup table to wide rows, choosing the join strategy by the table's size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.session import JETS_PER_TASK, fits_broadcast, tasks_for

_ROW_OVERHEAD_BYTES = 64
_SALT_CHUNK_BITS = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Estimate whether a DataFrame of string and numeric columns is small enough to broadcast."""
    row_bytes_expr = "octet_length(string(struct(*)))"
    size_bytes = df.selectExpr(
        f"sum({row_bytes_expr} + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return fits_broadcast(df.sparkSession, size_bytes or 0)


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    lookup_bytes: int,
    n_rows: int,
    stretch: Sequence[str],
) -> DataFrame:
    """Join a narrow lookup table to about ``n_rows`` wide rows, without sorting them.

    A table too large to broadcast uses a shuffle hash join, with the partition count derived from
    ``n_rows`` so that each partition fits in memory. ``stretch`` lists partitioning expressions
    over the join keys that are constant across a few thousand consecutive rows. Co-locating those
    rows produces a few large shuffle blocks instead of many small ones.
    """
    spark = rows.sparkSession
    if fits_broadcast(spark, lookup_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    n_partitions = tasks_for(spark, n_rows, JETS_PER_TASK)
    partition_id = F.expr(f"pmod(hash({', '.join(stretch)}), {n_partitions})")
    rows, lookup = (
        df.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")
        for df in (rows, lookup)
    )
    return rows.join(lookup.hint("shuffle_hash"), ["_task", *keys], how).drop("_task")


def join_by_file(
    rows: DataFrame,
    file_metadata: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    how: str,
) -> DataFrame:
    """Join ``file_metadata``, which has one row of string columns per file, to ``rows``.

    Metadata too large to broadcast is salted: a file's row is replicated for each of its chunks of
    65,536 row numbers, and the chunk ID is added to the join key. Small files cost nothing extra.
    """
    if is_broadcastable(file_metadata):
        return rows.join(F.broadcast(file_metadata), list(keys), how)
    rows = rows.withColumn(
        "_piece", F.expr(f"shiftright({row_number_col}, {_SALT_CHUNK_BITS})")
    )
    salted = rows.select(*keys, "_piece").distinct().join(file_metadata, list(keys))
    return rows.join(salted, [*keys, "_piece"], how).drop("_piece")
