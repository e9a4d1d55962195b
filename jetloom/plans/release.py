"""Publish the next release of a record and refresh its feature cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jetloom.functions import file_names, ragged
from jetloom.operators.record import ROW_LOCATION_COLUMNS, read_valid_rows, split_rows
from jetloom.operators.sharding import SHARD_BYTES
from jetloom.operators.unpadding import judged_jets, record_columns
from jetloom.plans.card import write_card
from jetloom.plans.export import receipt
from jetloom.plans.feature_cache import FeatureCache
from jetloom.plans.reshard import publish_rows
from jetloom.plans.upsert import plan_merge, merge_jets
from jetloom.schema import PROVENANCE, SPLITS, STANDARD_LAYOUT, Layout, ValidationRules
from jetloom.session import limit_codegen_method_size
from jetloom.sources.shards import read_record
from jetloom.storage.paths import SharedPath
from jetloom.storage.stamps import fingerprint_inputs
from jetloom.storage.versions import (
    commit_version,
    get_current_version,
    find_latest_version,
    new_version_folder,
)
from jetloom.storage.workspace import checkpoint

RELEASES_DIR = "_releases"

_QUARANTINE_DIR = "quarantine"
_QUARANTINE_SCHEMA = (
    "found_in string, source_file string, source_row bigint, reason string"
)
_RAW_PROVENANCE = (f"{file_names.SOURCE_FILE} AS source_file", "source_row")
# Shard planning needs only each jet's constituent count, not its feature values.
_NARROW_LAYOUT = Layout(features=(), observables=("multiplicity",))


def publish_release(
    record: DataFrame,
    raw_jets: DataFrame,
    raw_files: DataFrame,
    record_dir: str,
    cache: FeatureCache,
    layout: Layout = STANDARD_LAYOUT,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Upsert the raw jets into ``record``, publish to ``record_dir`` and prepare ``cache``.

    Existing jets keep their split and order, and new jets are appended. ``record_dir`` may be the
    record's own folder. A rerun on unchanged input neither republishes nor rebuilds the cache.

    ``record`` is scanned twice: once to validate its rows and once to write them. The quarantine,
    merge plan and shard plans are all derived from the validation results.
    """
    spark = record.sparkSession
    folder = SharedPath(record.sparkSession, record_dir)
    fingerprint = fingerprint_inputs(record, raw_jets, raw_files)
    previous = find_latest_version(folder / RELEASES_DIR)
    request = {"input": fingerprint, "settings": repr((layout, shard_bytes))}
    if not (fingerprint and previous and previous.manifest == receipt(request, folder)):
        version = new_version_folder(folder / RELEASES_DIR, previous)
        rules = ValidationRules(layout.features, layout.width)
        validated_raw = checkpoint(judged_jets(raw_jets, raw_files, layout))
        accepted = validated_raw.filter("reason IS NULL")
        incoming = accepted.selectExpr("archive_dir", *record_columns(layout))
        incoming_metadata = accepted.selectExpr(
            "archive_dir", *_RAW_PROVENANCE, "label", "multiplicity"
        )
        with limit_codegen_method_size(spark):
            validated_published = checkpoint(_validate_published_jets(record, rules))
            _union_rejections(validated_published, validated_raw).write.parquet(
                str(version / _QUARANTINE_DIR)
            )
            existing_metadata = validated_published.filter("reason IS NULL")
            merge_plan = plan_merge(existing_metadata, incoming_metadata)
        merged_metadata = merge_jets(
            existing_metadata, incoming_metadata, _NARROW_LAYOUT, choice=merge_plan
        )
        merged = merge_jets(
            read_valid_rows(record, config=rules), incoming, layout, choice=merge_plan
        )
        publish_rows(merged, record_dir, layout, shard_bytes, merged_metadata)
        commit_version(version, receipt(request, folder))
    release = read_record(spark, record_dir, SPLITS)
    write_card(release, record_dir)
    cache.prepare(release, carry=PROVENANCE)


def read_release_rejections(spark: SparkSession, record_dir: str) -> DataFrame:
    """Return the jets rejected by the latest release, each with its archive or shard and reason."""
    version = get_current_version(SharedPath(spark, record_dir) / RELEASES_DIR)
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        str(version.folder / _QUARANTINE_DIR)
    )


def _validate_published_jets(record: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return each published jet's location, provenance, label, size and any rejection reason."""
    return split_rows(record).selectExpr(
        *ROW_LOCATION_COLUMNS,
        *PROVENANCE,
        "label",
        f"{ragged.MULTIPLICITY} AS multiplicity",
        f"{ragged.first_defect(rules)} AS reason",
    )


def _union_rejections(
    validated_published: DataFrame, validated_raw: DataFrame
) -> DataFrame:
    published = validated_published.selectExpr(
        "shard_file AS found_in", *PROVENANCE, "reason"
    )
    raw = validated_raw.selectExpr("archive_dir", *_RAW_PROVENANCE, "reason")
    return published.union(raw).filter("reason IS NOT NULL")
