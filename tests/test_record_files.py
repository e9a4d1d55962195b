"""Tests for jobs that write or rewrite record files: shards, dataset card, quarantine and upsert."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from jetloom import MissingDataError, finish_publication, read_record, write_card
from jetloom.operators.record import ROW_LOCATION_COLUMNS, read_valid_rows
from jetloom.operators.sharding import ShardPlan
from jetloom.operators.unpadding import get_exportable_jets
from jetloom.plans.quarantine import quarantine_invalid_rows
from jetloom.plans.reshard import reshard
from jetloom.plans.upsert import upsert_jets
from jetloom.queries import publishing
from jetloom.schema import ROW_KEY, STANDARD_LAYOUT
from jetloom.sources.shards import publish_splits, build_shard_inventory
from jetloom.sources.tables import read_table
from jetloom.storage import tables
from jetloom.storage.paths import SharedPath
from tests import brute_force
from tests.builders import (
    make_raw_file,
    make_raw_jet,
    make_record_row,
    make_small_record,
    make_source_name,
)
from tests.comparing import assert_same_rows, snapshot_folder, collect_rows


def get_records_by_split(rows: list[dict]) -> dict[str, list[dict]]:
    return {
        split: [
            {name: row[name] for name in STANDARD_LAYOUT.record_columns}
            for row in split_rows
        ]
        for split, split_rows in brute_force.group_by_split(rows).items()
    }


def test_shards_match_published_format(spark, tmp_path):
    df = spark.range(45_000).selectExpr("'train' AS split", "44999 - id AS pos")
    columns = [
        "array(float(pos % 3)) AS j1_pt",
        "'one' AS source_file",
        "pos AS source_row",
    ]
    publish_splits(df, columns, [ShardPlan("train", 45_000, 25_000)], str(tmp_path))

    shard = pq.ParquetFile(tmp_path / "data" / "train-00000-of-00002.parquet")
    row_groups = [shard.metadata.row_group(i) for i in range(shard.num_row_groups)]
    chunks = [row_groups[0].column(i) for i in range(len(columns))]
    assert [group.num_rows for group in row_groups] == [10_000, 10_000, 5_000]
    assert all(
        chunk.compression == "SNAPPY" and chunk.has_offset_index for chunk in chunks
    )
    assert [chunk.has_dictionary_page for chunk in chunks] == [False, True, False]
    assert shard.read()["source_row"].to_pylist() == list(range(25_000))
    assert sorted(
        map(tuple, build_shard_inventory(spark, str(tmp_path)).collect())
    ) == [
        ("train-00000-of-00002.parquet", 25_000, "one", 0),
        ("train-00001-of-00002.parquet", 20_000, "one", 25_000),
    ]


def test_shard_plan_has_at_least_one_jet_per_shard_and_allows_six_digit_counts():
    plan = ShardPlan.for_target("test", jets=100_001, size_bytes=10**9, target_bytes=1)
    assert (plan.per_shard, plan.names[7]) == (1, "test-00007-of-100001.parquet")


def test_reshard_in_place_preserves_rows_and_order(spark, table, tmp_path):
    rows = make_small_record()
    record_dir = str(tmp_path / "a record é+")
    small_plans = reshard(table("record_jets", rows), record_dir, shard_bytes=1500)
    large_plans = reshard(read_record(spark, record_dir), record_dir, shard_bytes=4000)

    result = collect_rows(read_record(spark, record_dir))
    assert get_records_by_split(result) == get_records_by_split(rows)
    assert {row["shard_file"] for row in result} == {
        name for plan in large_plans for name in plan.names
    }
    assert sum(plan.shards for plan in large_plans) < sum(
        plan.shards for plan in small_plans
    )


@pytest.mark.parametrize(
    "stopped_at", [".superseded", "record/data"], ids=["leaving", "arriving"]
)
def test_interrupted_shard_swap_blocks_reads_and_can_be_resumed(
    spark, table, tmp_path, monkeypatch, stopped_at
):
    rows = make_small_record()
    record_dir = str(tmp_path / "record")
    original_move = SharedPath.move_to
    reshard(table("record_jets", rows), record_dir, shard_bytes=1500)

    def move_or_interrupt(path, target):
        if stopped_at in str(target) and target.name.startswith("train-00001"):
            raise InterruptedError
        original_move(path, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", move_or_interrupt)
        reshard(read_record(spark, record_dir), record_dir, shard_bytes=1500)
    with pytest.raises(MissingDataError, match="being exchanged"):
        read_record(spark, record_dir)

    finish_publication(spark, record_dir)
    assert get_records_by_split(
        collect_rows(read_record(spark, record_dir))
    ) == get_records_by_split(rows)


def test_reshard_removes_stale_checksum_files(spark, table, tmp_path):
    (tmp_path / "data").mkdir()
    for name in ("test-00000-of-00001.parquet", ".test-00000-of-00001.parquet.crc"):
        (tmp_path / "data" / name).write_text("from another tool")
    plans = reshard(table("record_jets", make_small_record()), str(tmp_path))

    assert sorted(snapshot_folder(tmp_path / "data")) == [
        plan.names[0] for plan in plans
    ]


def test_read_record_discovers_shards_by_file_name(spark, table, tmp_path):
    reshard(table("record_jets", make_small_record()), str(tmp_path))
    data_dir = tmp_path / "data"
    (data_dir / "test-00000-of-00001.parquet").rename(data_dir / "test-é +1%.parquet")
    (data_dir / "validation-00000-of-00001.parquet").rename(
        data_dir / "val-00000-of-00001.parquet"
    )

    shard_files = {
        row.shard_file for row in read_record(spark, str(tmp_path)).collect()
    }
    assert shard_files == {"train-00000-of-00001.parquet", "test-é +1%.parquet"}
    assert len(read_record(spark, str(tmp_path), ["test"]).inputFiles()) == 1
    with pytest.raises(MissingDataError, match="split validation"):
        read_record(spark, str(tmp_path), ["train", "validation"])
    with pytest.raises(MissingDataError):
        read_record(spark, str(tmp_path / "elsewhere"))


def test_write_card_rerun_replaces_card_without_modifying_data(spark, table, tmp_path):
    reshard(table("record_jets", make_small_record(train=1250)), str(tmp_path))
    write_card(read_record(spark, str(tmp_path)), str(tmp_path))
    (tmp_path / "README.md").write_text("an earlier card")
    shards_before = snapshot_folder(tmp_path / "data")
    record_df = read_record(spark, str(tmp_path)).withColumnRenamed(
        "j_feat03", "j_tau1"
    )

    write_card(record_df, str(tmp_path))

    card = (tmp_path / "README.md").read_text()
    assert card.startswith("---\n") and "    path: data/validation-*.parquet\n" in card
    assert "1,259 jets" in card and "`j1_px`" in card and "`j_tau1`" in card
    assert (
        "| `train` | 1,250 | 250 | 250 | 250 | 250 | 250 |\n"
        "| `validation` | 4 | 1 | 1 | 1 | 1 | 0 |\n"
        "| `test` | 5 | 1 | 1 | 1 | 1 | 1 |\n"
    ) in card
    assert snapshot_folder(tmp_path / "data") == shards_before
    (superseded_card,) = tmp_path.with_suffix(".superseded").glob("*/*.md")
    assert superseded_card.read_text() == "an earlier card"


def test_card_uses_title_and_metadata_from_about_json(table, tmp_path):
    about = {
        "title": "Run 7",
        "description": "Simulated.",
        "metadata": {"tags": ["physics"]},
    }
    (tmp_path / "about.json").write_text(json.dumps(about))
    write_card(table("record_jets", make_small_record(validation=0)), str(tmp_path))

    card = (tmp_path / "README.md").read_text()
    assert (
        card.startswith('---\ntags: ["physics"]\nconfigs:') and "validation" not in card
    )
    assert "# Run 7\n\nSimulated.\n\n17 jets" in card


def test_each_row_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, awkward_tables, tmp_path
):
    record_df = read_table(spark, awkward_tables, "record_jets")
    quarantine_invalid_rows(record_df, str(tmp_path))
    accepted_df, rejected_df = quarantine_invalid_rows(record_df, str(tmp_path))

    assert_same_rows(
        accepted_df.drop("split").union(rejected_df.drop("reason")), record_df.toArrow()
    )
    assert accepted_df.filter("NOT startswith(shard_file, split || '-')").isEmpty()
    assert rejected_df.filter("reason IS NULL").select(*ROW_KEY).isEmpty()


def test_upsert_is_atomic_and_idempotent(spark, awkward_tables, tmp_path, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    merged_table = tables.SnapshotTable(spark, str(tmp_path))
    publishing.upsert_reissued_jets(spark, awkward_tables, str(tmp_path))
    baseline = merged_table.read().toArrow()
    assert set(baseline.column_names) == {
        *ROW_LOCATION_COLUMNS,
        "outcome",
        *STANDARD_LAYOUT.record_columns,
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "commit_version", interrupt_commit)
        publishing.upsert_reissued_jets(spark, awkward_tables, str(tmp_path))
    assert_same_rows(merged_table.read(), baseline)

    publishing.upsert_reissued_jets(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        merged_table.read().drop("outcome"), baseline.drop_columns("outcome")
    )
    assert merged_table.read().filter("outcome = 'inserted'").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_second_upsert_updates_and_inserts_without_reassigning_splits(
    table, limits, tmp_path, broadcast_bytes
):
    limits(broadcast_bytes)
    name = make_source_name(1)
    stem = make_source_name(1).removesuffix(".h5")
    rows = [
        make_record_row("validation-0.parquet", row, source_file=stem)
        for row in range(3)
    ]
    published = read_valid_rows(table("record_jets", rows))
    files_df = table(
        "raw_files", [make_raw_file("train", name), make_raw_file("val", name)]
    )

    def run_upsert(*jets: dict) -> list[tuple]:
        incoming = get_exportable_jets(table("raw_jets", list(jets)), files_df)
        merged_rows = collect_rows(
            upsert_jets(published, incoming, str(tmp_path)), "source_row"
        )
        return [
            (row["split"], row["outcome"], len(row["j1_px"])) for row in merged_rows
        ]

    run_upsert(make_raw_jet("train", name, 0, 5))
    second_batch = (
        make_raw_jet("val", name, 1, 6),
        make_raw_jet("train", name, 1, 7),
        make_raw_jet("val", name, 9),
    )
    assert run_upsert(*second_batch) == [
        ("validation", "kept", 5),
        ("validation", "updated", 7),
        ("validation", "kept", 3),
        ("test", "inserted", 3),
    ]
