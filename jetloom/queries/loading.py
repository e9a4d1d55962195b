"""Queries that convert a record to model input, as individual steps or as a feature cache."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from jetloom.frames import create_local_df
from jetloom.operators import constituents, record, record_quality, scales
from jetloom.operators.block_transform import BlockTransform, transform_split
from jetloom.operators.record import build_loader_config, read_valid_rows, split_rows
from jetloom.plans.feature_cache import FeatureCache
from jetloom.plans.scale_sets import normalise_raw_jets, register_scales
from jetloom.plans.sweep import prepare_caches
from jetloom.plans.training_arrays import export_arrays, read_arrays
from jetloom.schema import LoaderConfig, check_splits
from jetloom.sources.tables import Tables, read_table
from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import load_document, save_document
from jetloom.storage.workspace import resolve_output_folder


def _read_record(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "record_jets")


def explode_constituents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Explode the ragged record into one row per constituent."""
    return constituents.explode_constituents(
        read_valid_rows(_read_record(spark, tables))
    )


def sort_constituents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sort each jet's constituents by descending pT, keeping the stored order for ties."""
    return constituents.sort_constituents(read_valid_rows(_read_record(spark, tables)))


def leading_constituents(
    spark: SparkSession, tables: Tables, count: int | None = 32
) -> DataFrame:
    """Truncate or pad each jet to its top ``count`` constituents by pT; None or <= 0 keeps all."""
    rows = _read_record(spark, tables)
    return constituents.leading_constituents(
        read_valid_rows(rows), build_loader_config(rows, count)
    )


def dense_rebuild(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Rebuild each jet's padded block. With ``strict``, raise if a jet exceeds the block width."""
    rows = _read_record(spark, tables)
    if strict:
        constituents.validate_max_constituents(
            split_rows(rows), build_loader_config(rows)
        )
    return constituents.dense_blocks(read_valid_rows(rows), build_loader_config(rows))


def one_hot_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """One-hot encode each label as a training target."""
    return record.one_hot_encode_labels(split_rows(_read_record(spark, tables)))


def first_two_slots(block: np.ndarray) -> np.ndarray:
    return block[:, :2]


def custom_block_transform(
    spark: SparkSession, tables: Tables, transform: BlockTransform = first_two_slots
) -> DataFrame:
    """Apply a NumPy function to the dense blocks of the training split."""
    rows = _read_record(spark, tables)
    return transform_split(rows, "train", transform, build_loader_config(rows))


def fit_scales(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Fit and save the scales, and return each with its range and its reloaded value."""
    ranges = scales.fit_ranges(read_valid_rows(_read_record(spark, tables), ["train"]))
    fitted = scales.scales_from_ranges(ranges)
    folder = SharedPath(spark, resolve_output_folder(spark, output, "scales"))
    save_document(folder, scales.serialize_scales(fitted))
    saved = scales.deserialize_scales(load_document(folder))
    return create_local_df(
        spark,
        [
            (
                feature,
                idx,
                scale.kind,
                *ranges[feature],
                scale.value,
                saved[feature].value,
            )
            for idx, (feature, scale) in enumerate(fitted.items())
        ],
        "feature string, feature_idx int, kind string, low double, high double, scale double,"
        " saved_scale float",
    )


def apply_saved_scales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Normalise the test split with each usable set of saved scales, and log the rejected sets."""
    scale_sets = scales.read_scale_sets(read_table(spark, tables, "saved_scales"))
    return scales.apply_scale_sets(
        read_valid_rows(_read_record(spark, tables), ["test"]), scale_sets.usable
    )


def register_and_apply_scales(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    scale_set: str = "fitted",
) -> DataFrame:
    """Save the record's scales as a named set, then reload that set to normalise the raw jets."""
    folder = resolve_output_folder(spark, output, "registered")
    fitted = scales.scales_from_ranges(
        scales.fit_ranges(read_valid_rows(_read_record(spark, tables), ["train"]))
    )
    existing_scales = read_table(spark, tables, "saved_scales")
    registry_dir = register_scales(
        existing_scales, scale_set, fitted, f"{folder}/scales"
    )

    saved = scales.read_scale_sets(
        read_table(spark, registry_dir, "saved_scales")
    ).require(scale_set)
    raw_tables = (read_table(spark, tables, name) for name in ("raw_jets", "raw_files"))
    return normalise_raw_jets(*raw_tables, saved, f"{folder}/jets")


def check_loader_configs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate each loader configuration against the record and report its cache size."""
    return record_quality.check_configs(
        read_valid_rows(_read_record(spark, tables)),
        read_table(spark, tables, "loader_configs"),
    )


def prepare_features(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    config: LoaderConfig | None = None,
    strict: bool = False,
) -> DataFrame:
    """Prepare the feature cache and return all its splits."""
    rows = _read_record(spark, tables)
    cache = FeatureCache(
        spark,
        resolve_output_folder(spark, output, "cache"),
        config or build_loader_config(rows),
    )
    cache.prepare(rows, strict)
    return cache.load_all()


def load_cached_split(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    split: str = "validation",
    count: int | None = 8,
) -> DataFrame:
    """Load one split from the cache for ``count`` constituents, building the cache if needed."""
    check_splits(split)
    rows = _read_record(spark, tables)
    cache = FeatureCache(
        spark,
        resolve_output_folder(spark, output, "cache"),
        build_loader_config(rows, count),
    )
    cache.prepare(rows)
    return cache.load(split)


def prepare_config_sweep(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Prepare a cache for every usable configuration, and summarise each cache's contents."""
    configs = read_table(spark, tables, "loader_configs")
    root = resolve_output_folder(spark, output, "caches")
    return prepare_caches(_read_record(spark, tables), configs, root).summary()


def export_training_arrays(
    spark: SparkSession, tables: Tables, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export the model input as ``.npy`` files in record order, and return their contents."""
    rows = _read_record(spark, tables)
    folder = resolve_output_folder(spark, output, "arrays")
    export_arrays(rows, folder, build_loader_config(rows), strict=strict)
    return read_arrays(spark, folder)
