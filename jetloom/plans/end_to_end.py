"""End-to-end pipeline from padded source files to model input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.operators.record import stored_layout
from jetloom.plans.card import write_card
from jetloom.plans.export import ExportSettings, export_record
from jetloom.plans.feature_cache import FeatureCache
from jetloom.schema import PROVENANCE, SPLITS, WIDTH, LoaderConfig
from jetloom.sources.shards import read_record


def export_and_prepare(
    raw_jets: DataFrame,
    raw_files: DataFrame,
    record_dir: str,
    cache_root: str,
    settings: ExportSettings = ExportSettings(),
    nconstituents: int | None = 32,
    input_version: str | None = None,
) -> FeatureCache:
    """Export a dataset and its card, then build the feature cache from the written shards.

    Each stage has its own quarantine, and a rerun skips stages that are already complete for
    this input; see ``export_record``. The cache includes each jet's provenance columns.
    """
    spark = raw_jets.sparkSession
    export_record(raw_jets, raw_files, record_dir, settings, True, input_version)
    record = read_record(spark, record_dir, SPLITS)
    write_card(record, record_dir)
    layout = stored_layout(record.schema)
    config = LoaderConfig(layout.features, nconstituents, layout.width or WIDTH)
    cache = FeatureCache(spark, cache_root, config)
    cache.prepare(record, strict=settings.strict, carry=PROVENANCE)
    return cache
