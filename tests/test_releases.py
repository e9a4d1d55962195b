"""Tests for jobs that publish releases, per-layout tables, scale sets and training arrays."""

from __future__ import annotations

import json
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from jetloom import FeatureCache, Layout, MissingDataError, read_record
from jetloom.batches import to_list_column, to_ndarray
from jetloom.operators.record import read_valid_rows
from jetloom.operators.unpadding import get_exportable_jets
from jetloom.plans import layouts, training_arrays
from jetloom.plans.release import publish_release, read_release_rejections
from jetloom.plans.reshard import publish_rows, reshard
from jetloom.plans.scale_sets import read_rejected_raw_jets
from jetloom.plans.upsert import merge_jets, upsert_jets
from jetloom.queries import loading, publishing
from jetloom.queries.sql import load_statement, with_definitions
from jetloom.schema import FEATURES, PROVENANCE, PT, SPLITS, STANDARD_LAYOUT
from jetloom.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.builders import (
    make_raw_file,
    make_raw_jet,
    make_record_row,
    make_small_archives,
    make_small_record,
    make_source_name,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    snapshot_folder,
    collect_rows,
    count_rows_read,
    run_sql,
)


@pytest.fixture
def source(table):
    return [table(name, rows) for name, rows in make_small_archives().items()]


def test_release_replaces_old_cache_and_rerun_is_noop(spark, tmp_path):
    archives = make_small_archives()
    output_dir = tmp_path / "release"
    archives["raw_jets"].append(
        make_raw_jet("val", make_source_name(2), 50, flags=[0] * 5)
    )
    rows = [*make_small_record(), make_record_row("test-1.parquet", 3, label=9)]
    tables = write_tables(tmp_path / "tables", **archives, record_jets=rows)

    assert (
        publishing.publish_next_release(spark, tables, str(output_dir)).count()
        == 21 + 21
    )
    assert len(list(output_dir.glob("cache/nconst_32/v*"))) == 2
    assert sorted(
        read_release_rejections(spark, str(output_dir / "record")).collect()
    ) == [
        ("test-1.parquet", "from_test-1.parquet", 3, "bad_label"),
        ("val", make_source_name(2).removesuffix(".h5"), 50, "flags"),
    ]
    before = snapshot_folder(output_dir)
    publishing.publish_next_release(spark, tables, str(output_dir))
    assert snapshot_folder(output_dir) == before


def test_merged_table_yields_same_cache_and_shards_as_release(
    spark, table, source, tmp_path
):
    dirs = {
        name: str(tmp_path / name) for name in ("record", "table", "copy", "a", "b")
    }
    reshard(table("record_jets", make_small_record()), dirs["record"])
    existing_df = read_record(spark, dirs["record"])
    table_cache, release_cache = (FeatureCache(spark, dirs[name]) for name in "ab")

    merged_df = upsert_jets(
        read_valid_rows(existing_df), get_exportable_jets(*source), dirs["table"]
    )
    table_cache.prepare(merged_df, carry=PROVENANCE)
    publish_rows(merged_df, dirs["copy"], STANDARD_LAYOUT)
    publish_release(existing_df, *source, dirs["record"], release_cache)

    assert_same_rows(table_cache.load_all(), release_cache.load_all().toArrow())
    released = read_record(spark, dirs["record"]).toArrow()
    assert_same_rows(read_record(spark, dirs["copy"]), released)


def test_release_scans_existing_record_only_to_validate_and_write(
    spark, table, source, tmp_path
):
    rows = make_small_record(train=300)
    cache = FeatureCache(spark, str(tmp_path / "cache"))
    record_df = table("record_jets", rows)
    record_dir = str(tmp_path / "record")
    rows_read = count_rows_read(
        spark, lambda: publish_release(record_df, *source, record_dir, cache)
    )

    card_and_cache_rows_read = 3 * read_record(spark, record_dir).count()
    assert (rows_read - card_and_cache_rows_read) // len(rows) == 2


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_release_shards_match_full_row_merge_on_edge_cases(
    spark, table, source, limits, tmp_path, broadcast_bytes
):
    # Synthetic bad data: null keys and arrays, a reissued jet in two splits, and a duplicate row.
    reissued_key = dict(
        source_file=make_source_name(1).removesuffix(".h5"), source_row=2
    )
    edge_case_rows = [
        *(
            make_record_row("train-1.parquet", row, source_file=None, source_row=None)
            for row in (0, 1)
        ),
        make_record_row("train-1.parquet", 2, j1_pt=None),
        make_record_row("train-1.parquet", 3, **reissued_key),
        make_record_row("test-1.parquet", 0, **reissued_key),
        make_small_record()[3],
    ]
    limits(broadcast_bytes, single_task_rows=1000)
    record_df = table("record_jets", make_small_record() + edge_case_rows)
    release_dir = str(tmp_path / "release")
    copy_dir = str(tmp_path / "copy")
    cache = FeatureCache(spark, str(tmp_path / "cache"))
    publish_release(record_df, *source, release_dir, cache, shard_bytes=8000)
    merged_df = merge_jets(read_valid_rows(record_df), get_exportable_jets(*source))
    plans = publish_rows(merged_df, copy_dir, STANDARD_LAYOUT, shard_bytes=8000)

    assert {plan.split: plan.jets for plan in plans} == {
        "train": 26,
        "validation": 4,
        "test": 13,
    }
    assert sum(plan.shards for plan in plans) > len(SPLITS)
    assert_same_rows(
        read_record(spark, release_dir), read_record(spark, copy_dir).toArrow()
    )
    assert [
        row.reason for row in read_release_rejections(spark, release_dir).collect()
    ] == ["null_value"]


def test_exports_one_table_per_layout_with_its_columns_and_width(spark, tmp_path):
    custom_names = dict(
        constituent_names=[b"a b.C`", b"j1_pt"], jet_names=[b"Archive_Dir", *[b"f"] * 6]
    )
    minimal_names = dict(constituent_names=[b"j1_pt"], jet_names=[])
    conflicting_names = dict(constituent_names=[b"j1_pt", b"LABEL"])
    variants = enumerate([custom_names, minimal_names, conflicting_names])
    files = [
        make_raw_file("val", f"jetImage_{i}.h5", **overrides)
        for i, overrides in variants
    ]
    blocks = [[], [[0, 0], [1e39, 2], [0, 0]], [[1, 0]], [[0, 0], [0]], [[0, 0, 0]] * 9]
    jets = [
        make_raw_jet(
            "val", "jetImage_0.h5", row, constituents=block, jets=[7, 0, 0, 1, 0, 0, 0]
        )
        for row, block in enumerate(blocks)
    ]
    jets.append(
        make_raw_jet(
            "val", "jetImage_1.h5", 0, constituents=[[5]], jets=[0.5, 0.5, 0, 0, 0, 0]
        )
    )
    tables = write_tables(tmp_path / "tables", raw_jets=jets * 2, raw_files=files)
    output_dir = str(tmp_path / "layouts")

    for _ in range(2):
        result_df = publishing.export_each_layout(spark, tables, output_dir)
    assert_same_rows(result_df, run_sql(tables, load_statement("export_each_layout")))
    layout_tables = layouts.read_layout_tables(spark, output_dir)
    assert {layout: df.count() for layout, df in layout_tables.items()} == {
        Layout(("a b.C`", PT), ("Archive_Dir",), 3): 2,
        Layout((PT,), (), 1): 1,
    }
    rejected_rows = collect_rows(
        layouts.read_layout_rejections(spark, output_dir), "file_name", "source_row"
    )
    assert [row["reason"] for row in rejected_rows] == [
        "pt",
        "shape",
        "shape",
        "repeated_name",
    ]


def test_registered_scale_set_is_upserted_by_name_and_usable_downstream(
    spark, awkward_tables, tmp_path
):
    tables = dict.fromkeys(SCHEMAS, awkward_tables)
    for _ in range(2):
        accepted_df = loading.register_and_apply_scales(
            spark, tables, str(tmp_path), scale_set="uneven"
        )
        tables["saved_scales"] = str(max(tmp_path.glob("scales/v*")))

    before_df, after_df = (
        read_table(spark, location, "saved_scales")
        for location in (awkward_tables, tables)
    )
    assert after_df.count() == before_df.count()
    other_sets_filter = "scale_set <> 'uneven'"
    assert_same_rows(
        after_df.filter(other_sets_filter),
        before_df.filter(other_sets_filter).toArrow(),
    )
    assert (
        not loading.apply_saved_scales(spark, tables)
        .filter(f"NOT {other_sets_filter}")
        .isEmpty()
    )
    all_jets = run_sql(awkward_tables, with_definitions("SELECT 1 FROM source_jets"))
    rejected_df = read_rejected_raw_jets(spark, str(tmp_path / "jets")).dropna()
    assert accepted_df.count() + rejected_df.count() == len(all_jets)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_training_arrays_match_prepared_features(spark, request, limits, tables):
    if tables == "awkward_tables":
        limits()
    tables = request.getfixturevalue(tables)
    result_df = loading.export_training_arrays(spark, tables).drop(
        "file_no", "file_row"
    )
    assert_same_rows(result_df, run_sql(tables, load_statement("prepare_features")))


def test_training_arrays_are_ordered_by_file_name_and_readable_only_after_commit(
    spark, table, tmp_path, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    record_df = table(
        "record_jets",
        [*make_small_record(), make_record_row("test-1.parquet", 3, label=9)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_arrays, "commit_version", interrupt_commit)
        training_arrays.export_arrays(record_df, str(tmp_path), file_bytes=2 * 2048)
    with pytest.raises(MissingDataError):
        training_arrays.read_arrays(spark, str(tmp_path))

    output_dir = Path(
        str(
            training_arrays.export_arrays(record_df, str(tmp_path), file_bytes=5 * 2048)
        )
    )
    rows_by_split = brute_force.group_by_split(make_small_record())
    for split in SPLITS:
        x, y = (
            np.vstack([*map(np.load, sorted(output_dir.glob(f"{split}-*-{n}.npy")))])
            for n in "xy"
        )
        assert x.dtype == y.dtype == np.float32
        assert x.tolist() == brute_force.normalised(rows_by_split, 32)[split]
        assert y.argmax(axis=1).tolist() == [
            row["label"] for row in rows_by_split[split]
        ]
    assert json.loads((output_dir / "scales.json").read_text())[
        "feature_names"
    ] == list(FEATURES)
    exported_jets = training_arrays.read_arrays(spark, str(tmp_path)).collect()
    assert all(
        (jet.file_no, jet.file_row) == divmod(jet.pos, 5) for jet in exported_jets
    )
    rejected_rows = training_arrays.read_rejected_rows(spark, str(tmp_path)).collect()
    assert len(exported_jets) == 21 and rejected_rows == [
        ("test-1.parquet", 3, "bad_label")
    ]


def test_array_pair_write_and_read_use_bounded_memory(tmp_path):
    x = np.arange(16_000 * 32 * 16, dtype=np.float32).reshape(-1, 32, 16)
    y = x[:, 0, :5].copy()
    memory_samples = []
    positions = []

    def generate_batches():
        for pos in np.split(np.arange(len(x)), 40):
            constants = dict(split="train", shard_file="train-0.parquet", reason=None)
            columns = {
                name: pa.repeat(value, len(pos)) for name, value in constants.items()
            }
            arrays = dict(x=to_list_column(x[pos]), y=to_list_column(y[pos]))
            yield pa.record_batch(dict(columns, pos=pos, shard_row=pos, **arrays))

    pair_metadata = pa.record_batch({"split": ["train"], "file_no": [0], "start": [0]})
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in training_arrays._write_array_pair(
            tmp_path.as_uri(), len(x), generate_batches()
        ):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        for batch in training_arrays._read_array_pairs(
            tmp_path.as_uri(), [pair_metadata]
        ):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            positions.append(pos := batch["pos"].to_numpy())
            assert np.array_equal(to_ndarray(batch["x"]), x[pos])
            assert np.array_equal(to_ndarray(batch["y"]), y[pos])
        memory_samples.append(tracemalloc.get_traced_memory()[1])
    finally:
        tracemalloc.stop()

    assert np.concatenate(positions).tolist() == list(range(len(x)))
    assert np.array_equal(np.load(tmp_path / "train-000000000-x.npy"), x)
    assert max(memory_samples) < x.nbytes / 4
