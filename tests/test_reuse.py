"""Tests for fingerprinting and cache invalidation: output is never reused for a different input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jetloom import FeatureCache, LoaderConfig, export_and_prepare, export_record
from jetloom.schema import PT
from jetloom.sources.tables import read_table
from jetloom.storage.stamps import fingerprint_inputs
from tests.builders import add_rows, make_small_archives, make_small_record
from tests.comparing import snapshot_folder, count_rows_read

INPUT_VARIANTS = {
    "persisted": lambda df: df.persist(),
    "in memory": lambda df: df.sparkSession.createDataFrame(df.toArrow()),
    "filtered": lambda df: df,
}


@pytest.fixture(params=INPUT_VARIANTS)
def form(spark, request):
    yield INPUT_VARIANTS[request.param]
    spark.catalog.clearCache()


def test_cache_is_rebuilt_when_input_changes(spark, table, tmp_path, form):
    record_df = table("record_jets", make_small_record())
    cache = FeatureCache(spark, str(tmp_path), LoaderConfig((PT,), 2))
    for rows_per_split, expected_count in ((2, 6), (4, 12)):
        assert cache.prepare(form(record_df.filter(f"shard_row < {rows_per_split}")))
        assert cache.load_all().count() == expected_count


def test_export_is_rebuilt_when_input_changes(table, tmp_path, form):
    jets_df, files_df = (
        table(name, rows) for name, rows in make_small_archives().items()
    )
    for rows_per_file in (3, 7):
        subset_df = form(jets_df.filter(f"source_row < {rows_per_file}"))
        plans = export_record(subset_df, files_df, str(tmp_path), resume=True)
        assert sum(plan.jets for plan in plans) == 3 * rows_per_file


def test_rerun_is_noop_for_unchanged_input_or_same_input_version(table, tmp_path):
    jets_df, files_df = (
        table(name, rows) for name, rows in make_small_archives().items()
    )
    output_dirs = str(tmp_path / "record"), str(tmp_path / "cache")
    for df, version in (
        (jets_df.filter("source_row < 5"), None),
        (jets_df.distinct(), "delivery 7"),
    ):
        export_and_prepare(df, files_df, *output_dirs, input_version=version)
        before = snapshot_folder(tmp_path)
        export_and_prepare(df, files_df, *output_dirs, input_version=version)
        assert snapshot_folder(tmp_path) == before


def test_fingerprint_covers_full_query_plan_or_is_none(spark, tmp_path):
    add_rows(tmp_path, "record_jets", make_small_record())
    df, reloaded_df = (
        read_table(spark, str(tmp_path), "record_jets") for _ in range(2)
    )
    variants = [
        df,
        df.filter(F.col("shard_row").isin(*range(100), 200)),
        df.filter(F.col("shard_row").isin(*range(100), 201)),
        df.withColumn("label", F.col("label") % 2),
        df.withColumn("label", F.col("label") % 3),
    ]
    assert fingerprint_inputs(reloaded_df) == fingerprint_inputs(df)
    assert len({fingerprint_inputs(variant) for variant in variants} - {None}) == len(
        variants
    )

    unsupported = [
        df.limit(3),
        df.union(reloaded_df),
        df.filter("rand() < 0.5"),
        df.filter("source_row < second(current_timestamp())"),
        df.filter("source_row < unix_timestamp()"),
        df.filter("source_row IN (SELECT 1)"),
        df.filter(F.udf(bool, "boolean")("label")),
    ]
    assert [fingerprint_inputs(variant) for variant in unsupported] == [None] * len(
        unsupported
    )


def test_fingerprint_scans_no_jets_and_covers_only_input_files(spark, tmp_path):
    add_rows(tmp_path, "record_jets", make_small_record())
    df = read_table(spark, str(tmp_path), "record_jets")
    train_filter = "startswith(shard_file, 'train')"
    full_fingerprint = fingerprint_inputs(df)
    train_fingerprint = fingerprint_inputs(df.filter(train_filter))
    assert count_rows_read(spark, lambda: fingerprint_inputs(df)) == 1

    add_rows(tmp_path, "record_jets", make_small_record(train=0))
    updated_df = read_table(spark, str(tmp_path), "record_jets")
    assert fingerprint_inputs(df) == full_fingerprint != fingerprint_inputs(updated_df)
    assert fingerprint_inputs(updated_df.filter(train_filter)) == train_fingerprint
