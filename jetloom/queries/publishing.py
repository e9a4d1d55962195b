"""Export, rewrite and update a record (the published dataset)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jetloom.operators import sharding
from jetloom.operators.record import (
    build_loader_config,
    get_row_rules,
    read_valid_rows,
    stored_layout,
)
from jetloom.operators.unpadding import get_exportable_jets
from jetloom.plans import export
from jetloom.plans.card import write_card
from jetloom.plans.end_to_end import export_and_prepare
from jetloom.plans.feature_cache import FeatureCache
from jetloom.plans.layouts import read_all_layouts, export_layouts
from jetloom.plans.quarantine import quarantine_invalid_rows
from jetloom.plans.release import publish_release
from jetloom.plans.reshard import reshard
from jetloom.plans.round_trip import check_round_trip
from jetloom.plans.upsert import upsert_jets
from jetloom.schema import PROVENANCE, PT, ROW_KEY, SPLITS, STANDARD_LAYOUT, Layout
from jetloom.sources.shards import read_record
from jetloom.sources.tables import Tables, read_table, read_table_as_stored
from jetloom.storage.workspace import resolve_output_folder

_STANDARD_SETTINGS = export.ExportSettings(STANDARD_LAYOUT)


def _read_raw_tables(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "raw_jets"), read_table(spark, tables, "raw_files")


def _get_record_layout(record: DataFrame) -> Layout:
    return replace(
        stored_layout(record.schema), width=get_row_rules(record).max_constituents
    )


def export_record(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the raw jets as a record, write its dataset card and return the exported rows."""
    record_dir = resolve_output_folder(spark, output, "record")
    export.export_record(
        *_read_raw_tables(spark, tables), record_dir, _STANDARD_SETTINGS
    )
    record = read_record(spark, record_dir, SPLITS)
    write_card(record, record_dir)
    return record


def raw_to_features(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the raw jets and return the model input built from the exported shards."""
    output_dir = resolve_output_folder(spark, output, "record-and-cache")
    subdirs = f"{output_dir}/record", f"{output_dir}/cache"
    return export_and_prepare(
        *_read_raw_tables(spark, tables), *subdirs, _STANDARD_SETTINGS
    ).load_all()


def round_trip_check(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Count the jets in each source file that are unchanged after export and reload."""
    return check_round_trip(
        *_read_raw_tables(spark, tables), resolve_output_folder(spark, output, "ragged")
    )


def recount_record(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Regenerate the dataset card from the record's shards and return the card's class table."""
    record = read_table_as_stored(spark, tables, "record_jets")
    return write_card(record, resolve_output_folder(spark, output, "card"))


def shard_plan(
    spark: SparkSession,
    tables: Tables,
    targets: Sequence[int] = (sharding.SHARD_BYTES, 256 * 1024),
) -> DataFrame:
    """Return the planned shards for each target size without writing them."""
    record = read_table(spark, tables, "record_jets")
    return sharding.describe_shards(record, targets, _get_record_layout(record))


def reshard_record(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    shard_bytes: int = 1024**2,
) -> DataFrame:
    """Rewrite the valid rows into evenly sized shards and return each jet's new location."""
    record_dir = resolve_output_folder(spark, output, "resharded")
    record = read_table(spark, tables, "record_jets")
    reshard(record, record_dir, shard_bytes, layout=_get_record_layout(record))
    return read_record(spark, record_dir, SPLITS).select(
        *ROW_KEY, *PROVENANCE, "label", PT
    )


def quarantine_record_rows(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and return their keys, provenance and rejection reasons."""
    record = read_table(spark, tables, "record_jets")
    result = quarantine_invalid_rows(
        record, resolve_output_folder(spark, output, "separated"), get_row_rules(record)
    )
    return result.refused.select(*ROW_KEY, *PROVENANCE, "reason")


def upsert_reissued_jets(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert the exportable raw jets into the record, preserving existing split assignments."""
    record = read_table(spark, tables, "record_jets")
    layout = _get_record_layout(record)
    output_dir = resolve_output_folder(spark, output, "merged")
    incoming_jets = get_exportable_jets(*_read_raw_tables(spark, tables), layout)
    merged = upsert_jets(read_valid_rows(record), incoming_jets, output_dir, layout)
    return merged.select(*PROVENANCE, "split", "outcome", "label", "j_pt", PT)


def publish_next_release(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the record with the raw jets merged in, and return its refreshed model input.

    The cache serves the previous version of the record until the release is published.
    """
    output_dir = resolve_output_folder(spark, output, "release")
    record = read_table(spark, tables, "record_jets")
    cache = FeatureCache(spark, f"{output_dir}/cache", build_loader_config(record))
    if cache.saved_scales is None:
        cache.prepare(record, carry=PROVENANCE)
    raw_tables = _read_raw_tables(spark, tables)
    publish_release(
        record, *raw_tables, f"{output_dir}/record", cache, _get_record_layout(record)
    )
    return cache.load_all()


def export_each_layout(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pattern: str = "jetImage_*.h5",
) -> DataFrame:
    """Export source files with arbitrary column names and widths, one table per layout."""
    output_dir = resolve_output_folder(spark, output, "layouts")
    export_layouts(*_read_raw_tables(spark, tables), output_dir, pattern)
    return read_all_layouts(spark, output_dir)
