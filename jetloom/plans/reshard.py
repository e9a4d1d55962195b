"""Rewrite a record with a different target shard size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jetloom.errors import QualityError, require_present
from jetloom.functions import ragged, sql
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import split_rows, stored_layout
from jetloom.operators.sharding import (
    SHARD_BYTES,
    ShardPlan,
    index_with_sizes,
    build_shard_plans,
)
from jetloom.schema import N_CLASSES, SPLITS, Layout, ValidationRules
from jetloom.sources.shards import publish_splits
from jetloom.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

REJECTED_DIR = "_left_out"


def reshard(
    record: DataFrame,
    record_dir: str,
    shard_bytes: int = SHARD_BYTES,
    *,
    layout: Layout | None = None,
    n_classes: int = N_CLASSES,
    strict: bool = False,
) -> list[ShardPlan]:
    """Write the valid rows as evenly sized shards, preserving each jet's split and order.

    ``layout`` defaults to the record's own; if that has no saved width, no width limit applies.
    Invalid rows are first saved in full for ``read_reshard_rejections``, or raise ``QualityError``
    with ``strict``. ``record_dir`` may be the record's own folder. Returns each split's shard plan.
    """
    layout = layout or stored_layout(record.schema)
    rules = ValidationRules(layout.features, layout.width, n_classes)
    index = index_with_sizes(record, layout, ragged.is_valid_row(rules))
    invalid_count = index.grand_total("unsound")
    if strict and invalid_count:
        raise QualityError(
            f"{invalid_count} unsound rows would be left out of the new shards"
        )
    require_present(SPLITS, index.sizes, "sound rows in split")
    if invalid_count:
        rejected = split_rows(record).filter(f"NOT {ragged.is_valid_row(rules)}")
        rejected = rejected.selectExpr(
            "*", f"{ragged.first_defect(rules, 'false')} AS reason"
        )
        SnapshotTable(record.sparkSession, f"{record_dir}/{REJECTED_DIR}").replace(
            rejected
        )
        log.warning(
            "%d unsound rows are left out and kept in %s/%s",
            invalid_count,
            record_dir,
            REJECTED_DIR,
        )
    return _publish(
        index.numbered(), build_shard_plans(index, shard_bytes), layout, record_dir
    )


def publish_rows(
    record: DataFrame,
    record_dir: str,
    layout: Layout,
    shard_bytes: int = SHARD_BYTES,
    row_metadata: DataFrame | None = None,
) -> list[ShardPlan]:
    """Write all rows of the three splits as shards without validation, e.g. for a merged table.

    ``row_metadata`` optionally holds the same rows with only their locations, ``source_file`` and
    ``multiplicity``. Shards are then planned from it, and ``record`` is scanned only for the write.
    """
    if row_metadata is None:
        index = index_with_sizes(record, layout, "true")
    else:
        index = index_with_sizes(row_metadata, layout, "true", "multiplicity")
    require_present(SPLITS, index.sizes, "rows in split")
    rows = (
        index.numbered() if row_metadata is None else index.number(split_rows(record))
    )
    return _publish(rows, build_shard_plans(index, shard_bytes), layout, record_dir)


def read_reshard_rejections(spark: SparkSession, record_dir: str) -> DataFrame:
    """Return the rows last rejected by resharding, with their original locations and reasons."""
    return SnapshotTable(spark, f"{record_dir}/{REJECTED_DIR}").read()


def _publish(
    rows: DataFrame, plans: list[ShardPlan], layout: Layout, record_dir: str
) -> list[ShardPlan]:
    columns = list(map(sql.name, layout.record_columns))
    publish_splits(
        rows.filter("pos IS NOT NULL"), columns, plans, record_dir, layout=layout
    )
    return plans
