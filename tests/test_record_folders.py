"""Tests for jobs on record folders with custom column names, non-default widths or extra files."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jetloom import (
    FeatureCache,
    LoaderConfig,
    MissingDataError,
    QualityError,
    export_record,
    read_record,
    read_source_folder,
    write_card,
)
from jetloom.cli import main
from jetloom.operators.record import stored_layout
from jetloom.plans.preflight import preflight, upload_list
from jetloom.plans.reshard import read_reshard_rejections, reshard
from jetloom.queries import loading, record, streams, studies
from jetloom.schema import PT, ROW_KEY
from jetloom.sources.shards import build_shard_inventory
from jetloom.sources.tables import read_table
from jetloom.streaming.ingest import ingest_shards
from tests import brute_force
from tests.builders import (
    make_raw_file,
    make_raw_jet,
    make_record_row,
    make_small_archives,
    make_small_record,
    make_source_name,
    write_shards,
    write_source_files,
)
from tests.comparing import assert_same_rows, snapshot_folder, collect_rows

TRAIN = "train-00000-of-00001.parquet"
TEST = "test-00000-of-00001.parquet"


def test_export_prepare_and_studies_support_custom_feature_names(spark, tmp_path):
    files = [
        make_raw_file("train", make_source_name(1)),
        make_raw_file("val", make_source_name(2)),
    ]
    jets = [
        make_raw_jet(f["archive_dir"], f["file_name"], row)
        for f in files
        for row in range(40)
    ]
    observable_names = [f"j_tau{i}.b1" for i in range(53)]
    for file in files:
        file["constituent_names"][13] = b"j1_deltaR"
        file["jet_names"][:53] = map(str.encode, observable_names)
    record_dir = str(tmp_path / "record")

    source = read_source_folder(
        spark, write_source_files(tmp_path / "raw", jets, files)
    )
    export_record(source.raw_jets, source.raw_files, record_dir)
    published_df = read_record(spark, record_dir)
    write_card(published_df, record_dir)
    cache = FeatureCache(spark, str(tmp_path / "cache"), LoaderConfig(nconstituents=32))
    cache.prepare(published_df)

    expected = brute_force.normalised(brute_force.export(jets), 32)
    assert [row["x"] for row in collect_rows(cache.load("train"), "pos")] == expected[
        "train"
    ]
    separation_df = studies.observable_separation(spark, record_dir)
    assert {row.observable for row in separation_df.collect()} == set(observable_names)
    assert studies.classify_by_observables(spark, record_dir).count() == 40


def test_reshard_in_place_preserves_all_jets_of_wide_record(spark, table, tmp_path):
    jets, files = make_small_archives().values()
    for jet in jets:
        jet["constituents"] += jet["constituents"][100:]
    export_record(table("raw_jets", jets), table("raw_files", files), str(tmp_path))
    before = read_record(spark, str(tmp_path)).drop(*ROW_KEY).toArrow()

    assert (
        main(
            ["reshard", "--record", str(tmp_path), "--shard-bytes", "9000", "--strict"]
        )
        == 0
    )

    after_df = read_record(spark, str(tmp_path))
    assert (
        stored_layout(after_df.schema).width
        == 200
        == max(map(len, before[PT].to_pylist()))
    )
    assert_same_rows(after_df.drop(*ROW_KEY), before)
    record.record_quality_report(spark, str(tmp_path), strict=True)
    assert loading.prepare_features(spark, str(tmp_path), strict=True).count() == len(
        jets
    )
    assert {
        len(row.x) for row in loading.dense_rebuild(spark, str(tmp_path)).collect()
    } == {200}


def test_reshard_allows_unknown_features_and_saves_rejected_rows(
    spark, table, tmp_path
):
    wide_row = make_record_row(TRAIN, 50, size=400)
    df = table(
        "record_jets",
        [*make_small_record(), wide_row, make_record_row(TEST, 50, label=6)],
    )
    df = df.withColumnRenamed("j1_px", "j1_charge")
    with pytest.raises(QualityError, match="1 unsound rows"):
        reshard(df, str(tmp_path), strict=True)
    assert not snapshot_folder(tmp_path)

    assert sum(plan.jets for plan in reshard(df, str(tmp_path))) == 22
    rejected_df = read_reshard_rejections(spark, str(tmp_path))
    assert rejected_df.first().reason == "bad_label"
    assert_same_rows(
        rejected_df.drop("split", "reason"), df.filter("label = 6").toArrow()
    )
    assert sum(plan.jets for plan in reshard(df, str(tmp_path), n_classes=7)) == 23


def test_audits_and_streams_run_on_exported_record(spark, table, tmp_path, capsys):
    record_dir = str(tmp_path)
    export_record(
        *(table(name, rows) for name, rows in make_small_archives().items()), record_dir
    )
    (tmp_path / "data" / ".DS_Store").write_text("junk")

    counts_df = (
        streams.stream_split_counts(spark, record_dir).groupBy("split").sum("jets")
    )
    assert dict(counts_df.collect()) == {"train": 11, "validation": 3, "test": 7}
    assert record.record_quality_report(spark, record_dir, strict=True).count() > 0
    assert main(["query", "shard_set_audit", "--record", record_dir]) == 0
    assert "validation" in capsys.readouterr().out
    assert main(["query", "raw_file_gate", "--record", record_dir]) == 1
    assert (".DS_Store", None, None, None) in build_shard_inventory(
        spark, record_dir
    ).collect()


@pytest.mark.parametrize(
    "query", [record.split_class_counts, streams.stream_split_counts]
)
def test_table_with_missing_key_columns_raises(spark, tmp_path, query):
    write_shards(tmp_path / "record", make_small_record())
    shutil.copytree(tmp_path / "record" / "data", tmp_path / "record_jets.parquet")
    with pytest.raises(MissingDataError, match="named shard_file, shard_row"):
        query(spark, str(tmp_path))


def test_preflight_reports_all_files_without_modifying_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("jetloom.plans.preflight.JETS_PER_TASK", 5)
    duplicate_row = make_record_row(
        TRAIN, 50, source_file=f"from_{TEST}", source_row=0, label=None
    )
    extra_rows = [
        duplicate_row,
        make_record_row("_spare", 0),
        make_record_row("._copy", 0),
    ]
    record_dir = write_shards(
        tmp_path, [*make_small_record(), *extra_rows], rows_per_group=3
    )
    # These corrupt files are synthetic.
    shard_content = (tmp_path / "data" / TEST).read_bytes()
    (tmp_path / "data" / "test-cut.parquet").write_bytes(shard_content[:999])
    (tmp_path / "data" / "test-noise.parquet").write_bytes(
        b"\xff" * len(shard_content) + shard_content[-8:]
    )
    (tmp_path / "data" / ".AppleDouble").mkdir()
    pq.write_table(
        pq.read_table(f"{record_dir}/data/{TEST}", columns=["j_pt"]),
        f"{record_dir}/data/notes",
    )
    before = snapshot_folder(tmp_path)

    report_df = preflight(spark, record_dir)

    assert sorted(report_df.collect()) == [
        (".AppleDouble", "stray", None, None, None, None),
        ("._copy", "stray", None, None, None, None),
        ("_spare", "other", 1, 0, None, None),
        ("notes", "other", 5, 5, 0, None),
        (TEST, "shard", 5, 0, None, 0),
        ("test-cut.parquet", "unreadable", None, None, None, None),
        ("test-noise.parquet", "unreadable", None, None, None, None),
        (TRAIN, "shard", 13, 1, 12, 1),
        ("validation-00000-of-00001.parquet", "shard", 4, 0, None, 0),
    ]
    assert upload_list(report_df).count() == 7 and snapshot_folder(tmp_path) == before


def test_ingest_shards_builds_queryable_table(spark, tmp_path):
    rows = [*make_small_record(), make_record_row("test-[1].parquet", 0)]
    tables_dir = str(tmp_path / "tables")
    for batch in (rows[:12], rows[12:], []):
        ingest_shards(
            spark, write_shards(tmp_path / "record", batch), tables_dir
        ).awaitTermination()

    np.testing.assert_equal(
        collect_rows(read_table(spark, tables_dir, "record_jets"), *ROW_KEY),
        sorted(rows, key=lambda row: row["shard_file"]),
    )
    assert streams.stream_split_counts(spark, tables_dir).groupBy().sum("jets").first()[
        0
    ] == len(rows)
    with pytest.raises(StreamingQueryException, match="wildcard"):
        streams.stream_split_counts(spark, str(tmp_path / "record"))


def test_shard_with_missing_column_raises(spark, tmp_path):
    record_dir = write_shards(tmp_path / "record", make_small_record())
    shard_path = Path(record_dir, "data", TRAIN)
    pq.write_table(pq.read_table(shard_path).drop_columns("j_mass"), shard_path)

    with pytest.raises(MissingDataError, match=f"{TRAIN} named j_mass"):
        preflight(spark, record_dir)
    with pytest.raises(StreamingQueryException, match=f"{TRAIN} named j_mass"):
        ingest_shards(spark, record_dir, str(tmp_path / "tables")).awaitTermination()
