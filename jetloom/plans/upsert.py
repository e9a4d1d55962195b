"""Upsert new and reissued source jets into a published record.

The merged table has one row per provenance key, with its ``split`` and the last merge's
``outcome``. An incoming jet overwrites the published values but keeps their split and position
(``updated``); a new key is appended to its archive's split (``inserted``); all other jets are
``kept``. The table's ``shard_file`` and ``shard_row`` encode this order, so it can be published,
audited and prepared like any record.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.frames import aggregate
from jetloom.functions import runs, sql
from jetloom.operators.joins import look_up
from jetloom.schema import (
    HELD_OUT_ARCHIVE,
    PROVENANCE,
    ROW_KEY,
    STANDARD_LAYOUT,
    Layout,
)
from jetloom.session import limit_codegen_method_size
from jetloom.storage.tables import SnapshotTable
from jetloom.storage.workspace import checkpoint

_ROW_OVERHEAD_BYTES = 96
_RUN_EXPR = f"{runs.run_index('shard_row')} AS _run"


class _LookupTable(NamedTuple):
    """A narrow lookup table with its size and the estimated row count of the probe side."""

    table: DataFrame
    size_bytes: int
    n_rows: int


class MergePlan(NamedTuple):
    """Deletion bitmaps for existing rows (``losers``) and incoming keys to upsert (``winners``)."""

    losers: _LookupTable
    winners: _LookupTable


def upsert_jets(
    published: DataFrame,
    incoming: DataFrame,
    folder: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Upsert the output of ``get_exportable_jets`` into the table in ``folder``.

    The first merge starts from ``published``. The result is committed atomically, then read back.
    """
    table = SnapshotTable(published.sparkSession, folder)
    n_prior_merges = table.versions
    with limit_codegen_method_size(published.sparkSession):
        merged = merge_jets(
            table.read() if n_prior_merges else published,
            incoming,
            layout,
            n_prior_merges,
        )
        table.replace(merged, partition_by=["split"])
    return table.read()


def plan_merge(
    existing: DataFrame, incoming: DataFrame, n_prior_merges: int = 0
) -> MergePlan:
    """Plan a merge from keys alone. ``existing`` is read twice, so pass it narrow and checkpointed.

    Deduplication keeps the first existing row per key, and prefers the train archive among
    incoming rows.
    """
    existing = _with_merged_names(existing, n_prior_merges)
    existing_keys = existing.selectExpr(
        *PROVENANCE, "struct(shard_file, shard_row, split) AS known"
    )
    all_keys = existing_keys.unionByName(
        incoming.select(*PROVENANCE, "archive_dir"), allowMissingColumns=True
    )
    deduplicated = checkpoint(
        aggregate(
            all_keys,
            PROVENANCE,
            "min(known) AS known",
            "min(archive_dir) AS archive_dir",
        )
    )
    deletions = _build_deletion_bitmaps(
        existing_keys, deduplicated.filter("archive_dir IS NULL")
    )
    upsert_keys = deduplicated.filter("archive_dir IS NOT NULL")
    n_rows, size_bytes = _count_rows_and_bytes(
        upsert_keys, "source_file", "coalesce(known.shard_file, '')"
    )
    return MergePlan(deletions, _LookupTable(upsert_keys, size_bytes, n_rows))


def merge_jets(
    existing: DataFrame,
    incoming: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    n_prior_merges: int = 0,
    choice: MergePlan | None = None,
) -> DataFrame:
    """Merge ``incoming`` into a record's valid rows, or the result of ``n_prior_merges`` merges.

    Pass ``choice`` to reuse a ``plan_merge`` result for these jets. Existing values are not
    shuffled if the deletion bitmaps can be broadcast; otherwise they are shuffled once.
    """
    if choice is None:
        incoming = checkpoint(incoming)
        existing_keys = checkpoint(existing.select(*ROW_KEY, "split", *PROVENANCE))
        choice = plan_merge(existing_keys, incoming, n_prior_merges)
    columns = list(map(sql.name, layout.record_columns))
    retained = _drop_deleted_rows(
        _with_merged_names(existing, n_prior_merges), choice.losers
    )
    retained = retained.selectExpr(*ROW_KEY, "split", "'kept' AS outcome", *columns)

    upserts = look_up(
        incoming,
        choice.winners.table,
        ["archive_dir", *PROVENANCE],
        "inner",
        lookup_bytes=choice.winners.size_bytes,
        n_rows=choice.winners.n_rows,
        stretch=["source_file", "source_row DIV 8192"],
    )
    new_split = f"if(archive_dir = '{HELD_OUT_ARCHIVE}', 'test', 'train')"
    # Hex-encode file names so that appending the extension preserves their sort order.
    new_shard = _shard_name_expr(
        n_prior_merges + 1, "hex(source_file || '.h5') || '.parquet'"
    )
    upserts = upserts.selectExpr(
        "*", f"coalesce(known.split, {new_split}) AS split"
    ).selectExpr(
        f"coalesce(known.shard_file, {new_shard}) AS shard_file",
        "coalesce(known.shard_row, source_row) AS shard_row",
        "split",
        "if(known IS NULL, 'inserted', 'updated') AS outcome",
        *columns,
    )
    return retained.unionByName(upserts)


def _with_merged_names(existing: DataFrame, n_prior_merges: int) -> DataFrame:
    """Convert shard names to the merged-table format, unless an earlier merge already did."""
    if n_prior_merges:
        return existing
    return existing.withColumn("shard_file", F.expr(_shard_name_expr(0, "shard_file")))


def _shard_name_expr(merge_number: int, suffix_expr: str) -> str:
    """Return SQL for a shard name in the row's split that sorts after those of earlier merges."""
    return f"split || '-{merge_number:09d}-' || {suffix_expr}"


def _count_rows_and_bytes(df: DataFrame, *string_exprs: str) -> tuple[int, int]:
    row_bytes_expr = " + ".join(
        [*(f"octet_length({expr})" for expr in string_exprs), str(_ROW_OVERHEAD_BYTES)]
    )
    return df.selectExpr("count(*)", f"coalesce(sum({row_bytes_expr}), 0)").first()


def _build_deletion_bitmaps(
    existing_keys: DataFrame, retained_keys: DataFrame
) -> _LookupTable:
    """Build one bitmap per run of rows, marking the existing rows not in ``retained_keys``."""
    flagged = existing_keys.selectExpr("known.*", "false AS stays")
    flagged = flagged.union(retained_keys.selectExpr("known.*", "true AS stays"))
    bitmap_expr = f"{runs.bitmask_agg('shard_row')} & ~{runs.bitmask_agg('shard_row', 'stays')} AS _going"
    bitmaps = checkpoint(aggregate(flagged, ["shard_file", _RUN_EXPR], bitmap_expr))
    deletions = bitmaps.filter("_going <> 0")
    return _LookupTable(
        deletions,
        _count_rows_and_bytes(deletions, "shard_file")[1],
        bitmaps.count() * runs.RUN_LENGTH,
    )


def _drop_deleted_rows(existing: DataFrame, deletions: _LookupTable) -> DataFrame:
    joined = look_up(
        existing.selectExpr("*", _RUN_EXPR),
        deletions.table,
        ["shard_file", "_run"],
        "left",
        lookup_bytes=deletions.size_bytes,
        n_rows=deletions.n_rows,
        stretch=["shard_file", "_run DIV 128"],
    )
    return joined.filter(
        f"{runs.is_bit_set('_going', runs.bit_index('shard_row'))} IS NOT TRUE"
    )
