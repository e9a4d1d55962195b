"""Partition ordered splits into shards of approximately a target size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from jetloom.frames import Measure, aggregate
from jetloom.functions import ragged, sql
from jetloom.functions.file_names import SHARD_NAME_FORMAT
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import ROW_LOCATION_COLUMNS, split_rows
from jetloom.schema import STANDARD_LAYOUT, Layout, ValidationRules
from jetloom.session import limit_codegen_method_size

SHARD_BYTES = 500 * 1024**2


class ShardPlan(NamedTuple):
    """Plan for dividing a split into shards of ``per_shard`` consecutive jets.

    Only the last shard may be smaller.
    """

    split: str
    jets: int
    per_shard: int

    @classmethod
    def for_target(
        cls, split: str, jets: int, size_bytes: int, target_bytes: int
    ) -> ShardPlan:
        return cls(split, jets, max(1, jets * target_bytes // size_bytes))

    @property
    def shards(self) -> int:
        return -(-self.jets // self.per_shard)

    @property
    def names(self) -> list[str]:
        return [
            SHARD_NAME_FORMAT % (self.split, i, self.shards) for i in range(self.shards)
        ]


def shard_number_expr(plans: Sequence[ShardPlan]) -> str:
    """Build a SQL expression mapping ``split`` and ``pos`` to a shard index across all plans."""
    shard_offsets = accumulate((plan.shards for plan in plans), initial=0)
    when_clauses = " ".join(
        f"WHEN '{plan.split}' THEN {offset} + pos DIV {plan.per_shard}"
        for plan, offset in zip(plans, shard_offsets)
    )
    return f"int(CASE split {when_clauses} END)"


def jet_bytes_expr(layout: Layout, multiplicity: str, source_file: str) -> str:
    """Build a SQL expression for a jet's uncompressed size in bytes.

    Floats, list and string offsets and the row number take four bytes each; the label takes one.
    """
    fixed_bytes = 4 * (len(layout.features) + len(layout.observables) + 2) + 1
    constituent_bytes = 4 * len(layout.features)
    return f"({fixed_bytes}L + {constituent_bytes}L * {multiplicity} + octet_length({source_file}))"


def index_with_sizes(
    record: DataFrame,
    layout: Layout,
    valid_expr: str,
    multiplicity: str = ragged.MULTIPLICITY,
) -> RowIndex:
    """Index the valid rows, summing their ``size_bytes`` and counting the rest as ``unsound``."""
    df = split_rows(record).selectExpr("*", f"{valid_expr} AS sound")
    size_expr = jet_bytes_expr(layout, f"coalesce({multiplicity}, 0)", "source_file")
    measures = {
        "size_bytes": Measure("sum", f"if(sound, {size_expr}, 0)"),
        "unsound": Measure("sum", "int(NOT sound)"),
    }
    with limit_codegen_method_size(record.sparkSession):
        return RowIndex(df, ROW_LOCATION_COLUMNS, keep="sound", measures=measures)


def build_shard_plans(index: RowIndex, target_bytes: int) -> list[ShardPlan]:
    """Build a shard plan for each non-empty split in an index from ``index_with_sizes``."""
    return [
        ShardPlan.for_target(
            split, n_jets, index.totals[split].size_bytes, target_bytes
        )
        for split, n_jets in sorted(index.sizes.items())
    ]


def describe_shards(
    record: DataFrame, target_sizes: Sequence[int], layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """List the planned shards of valid rows (name, row count, size) for each target byte size."""
    valid_expr = ragged.is_valid_row(ValidationRules(layout.features, layout.width))
    index = index_with_sizes(record, layout, valid_expr)
    plans_expr = sql.array(
        f"struct({target_bytes}L, '{plan.split}', {plan.per_shard}L, {plan.shards})"
        for target_bytes in target_sizes
        for plan in build_shard_plans(index, target_bytes)
    )
    plan_type = (
        "struct<target_bytes: bigint, planned: string, per_shard: bigint, shards: int>"
    )
    size_expr = jet_bytes_expr(layout, ragged.MULTIPLICITY, "source_file")
    jets = (
        index.number(
            split_rows(record).selectExpr(
                *ROW_LOCATION_COLUMNS, f"{size_expr} AS size_bytes"
            )
        )
        .filter("pos IS NOT NULL")
        .selectExpr("*", f"inline(CAST({plans_expr} AS array<{plan_type}>))")
        .filter("planned = split")
    )
    shards = aggregate(
        jets,
        ["target_bytes", "split", "shards", "int(pos DIV per_shard) AS shard_index"],
        "min(pos) AS first_pos",
        "count(*) AS jets",
        "sum(size_bytes) AS size_bytes",
    )
    return shards.selectExpr(
        "target_bytes",
        "split",
        "shard_index",
        f"format_string('{SHARD_NAME_FORMAT}', split, shard_index, shards) AS shard_name",
        "first_pos",
        "jets",
        "size_bytes",
    )
