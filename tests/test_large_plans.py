"""Tests that shuffles of jet data stay minimal when lookup tables are too large to broadcast."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from jetloom import (
    ExportSettings,
    FeatureCache,
    LoaderConfig,
    export_record,
    read_record,
)
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import ROW_LOCATION_COLUMNS, read_valid_rows, split_rows
from jetloom.operators.unpadding import get_exportable_jets
from jetloom.plans import export, sweep
from jetloom.plans.feature_cache import build_cache_rows, index_and_fit
from jetloom.plans.upsert import merge_jets
from jetloom.queries import loading, publishing
from jetloom.schema import PT
from jetloom.sources import shards
from jetloom.sources.tables import read_table
from jetloom.storage.tables import SnapshotTable
from tests import brute_force
from tests.builders import (
    make_record_row,
    make_small_archives,
    make_small_record,
    write_shards,
)
from tests.comparing import assert_same_rows, get_query_plan


def get_operator_input_columns(operator: str, df) -> list[set[str]]:
    """Return the input columns of each physical operator of the given type."""
    matches = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", get_query_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


@pytest.fixture
def split_bytes(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def gappy_rows() -> list[dict]:
    """Return rows for four shards, with every fiftieth row invalid (null label)."""
    shard_names = [
        "train-0.parquet",
        "train-1.parquet",
        "validation-0.parquet",
        "test-0.parquet",
    ]
    return [
        make_record_row(name, row, row % 7, label=row % 5 if row % 50 else None)
        for name in shard_names
        for row in range(250)
    ]


def test_record_with_invalid_rows_is_indexed_without_shuffle(
    spark, limits, split_bytes, gappy_rows, tmp_path
):
    limits()
    split_bytes(60_000)
    record_df = read_record(
        spark, write_shards(tmp_path / "record", gappy_rows, rows_per_group=45)
    )
    config = LoaderConfig(nconstituents=4)
    assert record_df.rdd.getNumPartitions() > 8
    assert (
        get_operator_input_columns(
            "Exchange", build_cache_rows(*index_and_fit(record_df, config), config)
        )
        == []
    )

    cache = FeatureCache(spark, str(tmp_path / "cache"), config)
    cache.prepare(record_df)
    valid_by_split = brute_force.group_by_split(
        [row for row in gappy_rows if row["label"] is not None]
    )
    for split, x in brute_force.normalised(valid_by_split, 4).items():
        files = Path(str(cache.version.folder)).glob(f"rows/split={split}/*.parquet")
        parts = [
            pq.read_table(file, columns=["pos", "x"]).to_pydict() for file in files
        ]
        assert all(part["pos"] == sorted(part["pos"]) for part in parts)
        assert sorted(pair for part in parts for pair in zip(*part.values())) == list(
            enumerate(x)
        )
    assert cache.quarantine().count() == 20


@pytest.mark.parametrize("count", [1, None])
def test_cache_sorts_jets_after_truncation_and_before_padding(table, count):
    config = LoaderConfig(nconstituents=count)
    cache_df = build_cache_rows(
        *index_and_fit(table("record_jets", make_small_record()), config), config
    )

    (sort_inputs,) = (
        columns
        for columns in get_operator_input_columns("Sort", cache_df)
        if "pos" in columns
    )
    assert not sort_inputs & {"x", "y", *config.features}


def test_per_partition_numbering_raises_if_partitioning_changes(
    spark, limits, split_bytes, gappy_rows, tmp_path
):
    limits()
    split_bytes(60_000)
    record_df = read_record(
        spark, write_shards(tmp_path, gappy_rows, rows_per_group=45)
    )
    index = RowIndex(split_rows(record_df), ROW_LOCATION_COLUMNS, "label IS NOT NULL")
    split_bytes(100_000)
    with pytest.raises(SparkRuntimeException, match="dealt to tasks anew"):
        index.numbered().collect()


@pytest.mark.parametrize(
    ("settings", "shuffles"),
    [
        (ExportSettings(draw="hashed", shard_bytes=4000), 1),
        (ExportSettings(splits=("validation",), draw="hashed", shard_bytes=2000), 1),
        (ExportSettings(splits=("test",), shard_bytes=2000), 1),
        (ExportSettings(shard_bytes=4000), 2),
    ],
    ids=["hashed", "hashed validation", "test", "legacy"],
)
def test_export_shuffles_jet_data_once_unless_split_assignment_needs_join(
    spark, awkward_tables, tmp_path, monkeypatch, settings, shuffles
):
    source_dfs = [
        read_table(spark, awkward_tables, name) for name in ("raw_jets", "raw_files")
    ]
    export_record(*source_dfs, str(tmp_path / "small"), settings)
    original_order_into_shards = shards.order_into_shards
    exchange_inputs = []

    def spy_order_into_shards(*args):
        exchange_inputs.extend(
            get_operator_input_columns("Exchange", original_order_into_shards(*args))
        )
        return original_order_into_shards(*args)

    monkeypatch.setattr(export, "_PLACE_BYTES", 2**40)
    monkeypatch.setattr(shards, "order_into_shards", spy_order_into_shards)
    export_record(*source_dfs, str(tmp_path / "large"), settings)

    assert sum(bool({"slots", PT} & columns) for columns in exchange_inputs) == shuffles
    small_df, large_df = (
        read_record(spark, str(tmp_path / name)) for name in ("small", "large")
    )
    assert_same_rows(large_df, small_df.toArrow())


@pytest.mark.parametrize(("broadcast_bytes", "wide_shuffles"), [(10**6, 0), (0, 2)])
def test_merge_shuffles_each_side_at_most_once_without_aggregation(
    table, limits, broadcast_bytes, wide_shuffles
):
    limits(broadcast_bytes)
    rows = [
        {**row, "source_file": "jetImage_1_150p_0_10"} for row in make_small_record()
    ]
    incoming_df = get_exportable_jets(
        *(table(name, jets) for name, jets in make_small_archives().items())
    )
    merged_df = merge_jets(read_valid_rows(table("record_jets", rows)), incoming_df)

    assert (
        sum(
            PT in columns
            for columns in get_operator_input_columns("Exchange", merged_df)
        )
        == wide_shuffles
    )
    assert "Aggregate" not in get_query_plan(merged_df)


def test_sweep_builds_one_index_per_width_and_class_count(
    spark, sample_tables, monkeypatch
):
    conditions = []

    def spy_row_index(df, key_columns, condition, measures):
        conditions.append(condition)
        return RowIndex(df, key_columns, condition, measures)

    monkeypatch.setattr(sweep, "RowIndex", spy_row_index)
    configs_df = (
        loading.prepare_config_sweep(spark, sample_tables)
        .select("config_name")
        .distinct()
    )
    assert len(set(conditions)) == len(conditions) < configs_df.count()


def test_round_trip_writes_each_exportable_jet_once(spark, awkward_tables, tmp_path):
    per_file_df = publishing.round_trip_check(spark, awkward_tables, str(tmp_path))
    written_df = SnapshotTable(spark, str(tmp_path)).read()
    assert written_df.count() == per_file_df.groupBy().sum("jets").first()[0]
    assert "double" not in written_df.schema.simpleString()
