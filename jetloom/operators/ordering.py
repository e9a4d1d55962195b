"""Exact row positions and running totals, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.frames import Measure, aggregate, build_agg_exprs
from jetloom.functions import runs, sql
from jetloom.operators.joins import look_up
from jetloom.session import fits_broadcast, fits_one_task, tasks_for
from jetloom.storage.stamps import get_canonical_scan_plan
from jetloom.storage.workspace import checkpoint

_BYTES_PER_ENTRY = 80
_BYTES_PER_RANGE = 64
# This many row ranges take 1 MiB, which is broadcast regardless of the broadcast threshold.
_RANGE_COUNT_THRESHOLD = 16_384
_ROW_BOUNDS_EXPRS = (
    f"min({runs.row_index('_run', runs.lowest_set_bit('_mask'))}) AS _first",
    f"max({runs.row_index('_run', runs.highest_set_bit('_mask'))}) AS _last",
)
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"
_PARTITIONING_CHANGED_MESSAGE = (
    "the files were dealt to tasks anew; set spark.sql.files.minPartitionNum and rerun"
)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str],
    rows: int | None = None,
) -> DataFrame:
    """Add a column for each name in ``totals``, summing its expression over preceding group rows.

    ``order_cols`` must be unique within a group. Pass the row count as ``rows`` if ``df`` is
    already checkpointed. A large DataFrame is range-partitioned evenly, regardless of group skew.
    """
    spark = df.sparkSession
    if rows is None:
        df = checkpoint(df)
        rows = df.count()
    if fits_one_task(spark, rows):
        return df.withColumns(_exclusive_prefix_sums(group_cols, order_cols, totals))
    # Range bounds are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = df.repartitionByRange(
        tasks_for(spark, rows), *group_cols, *order_cols
    )
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    return bucketed_running_totals(
        partitioned, group_cols, "_range", order_cols, totals
    ).drop("_range")


def bucketed_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute ``running_totals`` given a column that numbers task-sized buckets in sort order.

    Each bucket is summed independently. Only one row per bucket, and so about one per task, goes
    through the window that computes the bucket offsets, which are then broadcast.
    """
    keys = [*group_cols, bucket_col]
    offset_exprs = {f"_start_{name}": expr for name, expr in totals.items()}
    buckets = aggregate(
        df, keys, *(f"sum({expr}) AS {name}" for name, expr in offset_exprs.items())
    )
    buckets = buckets.withColumns(
        _exclusive_prefix_sums(
            group_cols, [bucket_col], {name: name for name in offset_exprs}
        )
    )
    return (
        df.withColumns(_exclusive_prefix_sums(keys, order_cols, totals))
        .join(F.broadcast(buckets), keys)
        .withColumns({name: F.expr(f"{name} + _start_{name}") for name in totals})
        .drop(*offset_exprs)
    )


def _exclusive_prefix_sums(
    group_cols: Sequence[str], order_cols: Sequence[str], totals: Mapping[str, str]
) -> dict:
    window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return {
        name: F.expr(f"coalesce(sum({expr}) OVER ({window}), 0)")
        for name, expr in totals.items()
    }


class RowIndex:
    """Bitmap index assigning consecutive positions per group, by file name and then row number.

    Each run of 64 row numbers in a file becomes one entry with a bitmask of the rows present.
    A row's position is the number of bits set before its own. This avoids a global sort of the
    rows, counts duplicates once, and distributes a huge file as evenly as many small ones.

    Args:
        rows: the rows to index. Building the index scans them once.
        location_cols: the group (split or archive), file and row number columns.
        keep: a SQL predicate; rows that fail it get no position.
        measures: additional per-group aggregates, computed over all rows in the same pass.

    Attributes:
        totals: for each group, a row with ``rows`` (the indexed row count) and the measures.
    """

    def __init__(
        self,
        rows: DataFrame,
        location_cols: Sequence[str],
        keep: str = "true",
        measures: Mapping[str, Measure] | None = None,
    ):
        self._spark = rows.sparkSession
        self._group, self._file, self._row = location_cols
        measures = measures or {}
        merge_exprs = build_agg_exprs(
            {name: measure._replace(value=name) for name, measure in measures.items()}
        )
        self._rows, self._keep = rows, keep
        self._runs_by_task = checkpoint(
            aggregate(
                rows.withColumn("_task", F.spark_partition_id()),
                [
                    "_task",
                    self._group,
                    self._file,
                    f"{runs.run_index(self._row)} AS _run",
                ],
                f"{runs.bitmask_agg(self._row, keep)} AS _mask",
                f"count_if({keep}) AS _kept",
                *build_agg_exprs(measures),
            )
        )
        self._runs = aggregate(
            self._runs_by_task,
            [self._group, self._file, "_run"],
            "bit_or(_mask) AS _mask",
            *merge_exprs,
        )
        totals = aggregate(
            self._runs,
            [self._group],
            "sum(bit_count(_mask)) AS rows",
            "count(*) AS entries",
            f"sum({self._entry_bytes}) AS index_bytes",
            *merge_exprs,
        )
        self.totals = {row[self._group]: row for row in totals.collect()}

    @property
    def sizes(self) -> dict[str, int]:
        """The number of indexed rows in each non-empty group."""
        return {group: total.rows for group, total in self.totals.items() if total.rows}

    def grand_total(self, name: str) -> int:
        """Sum the named field of ``totals`` across all groups."""
        return sum(total[name] for total in self.totals.values())

    def addresses(self, position_col: str) -> DataFrame:
        """Return each distinct indexed row location and its position, without rescanning rows."""
        entries = self._entries
        n_rows = self.grand_total("rows")
        if not fits_one_task(self._spark, n_rows):
            entries = entries.repartition(
                tasks_for(self._spark, n_rows), self._file, "_run"
            )
        return (
            entries.selectExpr(
                "*", f"explode(sequence(0, {runs.RUN_LENGTH - 1})) AS _bit"
            )
            .filter(runs.is_bit_set("_mask", "_bit"))
            .selectExpr(
                self._group,
                self._file,
                f"{runs.row_index('_run', '_bit')} AS {self._row}",
                f"_start + {runs.count_set_bits_before('_mask', '_bit')} AS {position_col}",
            )
        )

    def numbered(self, position_col: str = "pos") -> DataFrame:
        """Return the input rows with their positions, which are null for rows not in the index.

        If the index is too large to broadcast but each task reads contiguous row ranges, as with
        dataset shards, rows are numbered within their partitions to avoid a shuffle.
        """
        if not fits_broadcast(self._spark, self.grand_total("index_bytes")):
            if self._stretches is not None:
                return self._counted_in_tasks(position_col)
        return self.number(self._rows, position_col)

    def number(self, rows: DataFrame, position_col: str = "pos") -> DataFrame:
        """Add each row's position, which is null if the row is not in the index.

        Uses a broadcast join if the index is small enough, or if no file has gaps and a per-file
        index is small enough. Otherwise the rows are shuffled once.
        """
        file_key = [self._group, self._file]
        index_bytes = self.grand_total("index_bytes")
        file_index = (
            None if fits_broadcast(self._spark, index_bytes) else self._gapless_files()
        )
        if file_index is not None:
            joined = rows.join(F.broadcast(file_index), file_key, "left")
            is_indexed = f"{self._row} >= _first AND {self._row} <= _last"
            offset = f"{self._row} - _first"
        else:
            joined = look_up(
                rows.withColumn("_run", F.expr(runs.run_index(self._row))),
                self._entries,
                [*file_key, "_run"],
                "left",
                lookup_bytes=index_bytes,
                n_rows=self.grand_total("entries") * runs.RUN_LENGTH,
                stretch=[self._file, "_run DIV 128"],
            )
            is_indexed = runs.is_bit_set("_mask", runs.bit_index(self._row))
            offset = runs.count_set_bits_before("_mask", runs.bit_index(self._row))
        numbered = joined.withColumn(
            position_col, F.expr(f"if({is_indexed}, _start + ({offset}), NULL)")
        )
        return numbered.drop("_run", "_mask", "_start", "_first", "_last")

    @property
    def _entry_bytes(self) -> str:
        return f"octet_length({self._file}) + {_BYTES_PER_ENTRY}"

    @cached_property
    def _entries(self) -> DataFrame:
        """One index entry per run, with the position of its first row as ``_start``."""
        return running_totals(
            self._runs.select(self._group, self._file, "_run", "_mask"),
            [self._group],
            [self._file, "_run"],
            {"_start": "bit_count(_mask)"},
            rows=self.grand_total("entries"),
        )

    @cached_property
    def _stretches(self) -> DataFrame | None:
        """The range of indexed rows for each partition and file.

        Each range has its ``_first`` and ``_last`` row numbers, its row count, its start position,
        and the number of indexed rows ``_before`` it in the partition. None if the input has no
        canonical scan plan, or if the ranges overlap, contain duplicates or are too numerous.
        """
        if get_canonical_scan_plan(self._rows) is None:
            return None
        file_key = [self._group, self._file]
        row_ranges = aggregate(
            self._runs_by_task.filter("_mask <> 0"),
            ["_task", *file_key],
            *_ROW_BOUNDS_EXPRS,
            "sum(_kept) AS _rows",
        )
        previous_end = (
            f"lag(_last) OVER (PARTITION BY {', '.join(file_key)} ORDER BY _first)"
        )
        row_ranges = checkpoint(
            row_ranges.selectExpr("*", f"{previous_end} >= _first AS _overlaps")
        )
        summary = row_ranges.selectExpr("count(*)", "sum(_rows)", "some(_overlaps)")
        n_ranges, n_rows, has_overlaps = summary.first()
        can_broadcast = n_ranges <= _RANGE_COUNT_THRESHOLD or fits_broadcast(
            self._spark, n_ranges * _BYTES_PER_RANGE
        )
        if has_overlaps or n_rows != self.grand_total("rows") or not can_broadcast:
            return None
        offsets = running_totals(
            row_ranges,
            [self._group],
            [self._file, "_first"],
            {"_start": "_rows"},
            rows=n_ranges,
        )
        offsets = offsets.withColumns(
            _exclusive_prefix_sums(["_task"], file_key, {"_before": "_rows"})
        )
        return checkpoint(
            offsets.selectExpr("*", self._file_id).drop("_overlaps", *file_key)
        )

    def _counted_in_tasks(self, position_col: str) -> DataFrame:
        """Number rows within partitions, failing if the partitioning has changed since indexing."""
        numbered = (
            self._rows.selectExpr(
                "*", f"({self._keep}) IS NOT TRUE AS _left_out", self._file_id
            )
            .sortWithinPartitions("_left_out", self._group, self._file, self._row)
            .selectExpr(
                "*",
                "spark_partition_id() AS _task",
                f"{_ROW_INDEX_IN_PARTITION} AS _place",
            )
            .join(F.broadcast(self._stretches), ["_task", "_file_id"], "left")
        )
        matches_index = (
            f"{self._row} BETWEEN _first AND _last AND ({self._row} = _first) = (_place = _before)"
            f" AND ({self._row} = _last) = (_place = _before + _rows - 1)"
        )
        position_expr = (
            f"CASE WHEN _left_out THEN NULL WHEN {matches_index} THEN _start + _place - _before"
            f" ELSE raise_error({sql.string(_PARTITIONING_CHANGED_MESSAGE)}) END"
        )
        return numbered.selectExpr(
            *map(sql.name, self._rows.columns), f"{position_expr} AS {position_col}"
        )

    @property
    def _file_id(self) -> str:
        return f"xxhash64({self._group}, {self._file}) AS _file_id"

    def _gapless_files(self) -> DataFrame | None:
        """Return a per-file index, or None if row numbers have gaps or it cannot be broadcast."""
        file_index = aggregate(
            self._entries.filter("_mask <> 0"),
            [self._group, self._file],
            "min(_start) AS _start",
            *_ROW_BOUNDS_EXPRS,
            "sum(bit_count(_mask)) AS _rows",
        )
        is_contiguous, index_bytes = file_index.selectExpr(
            "every(_first + (_rows - 1) = _last)", f"sum({self._entry_bytes})"
        ).first()
        return (
            file_index.drop("_rows")
            if is_contiguous and fits_broadcast(self._spark, index_bytes)
            else None
        )
