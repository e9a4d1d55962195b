from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from jetloom import (
    ExportSettings,
    MissingDataError,
    QualityError,
    export_and_prepare,
    export_record,
    read_record,
)
from jetloom.plans import feature_cache
from jetloom.plans.export import read_rejected_jets
from jetloom.queries import archives, publishing
from jetloom.queries.sql import with_definitions
from jetloom.schema import FEATURES, JET_KEY, PROVENANCE, PT, SPLITS
from jetloom.storage.paths import SharedPath
from tests import brute_force
from tests.builders import make_raw_jet, make_small_archives, make_source_name
from tests.comparing import assert_same_rows, snapshot_folder, collect_rows, run_sql


@pytest.fixture
def source(table):
    return [table(name, rows) for name, rows in make_small_archives().items()]


def exportable(tables_dir: str) -> list[dict]:
    """Return the exportable raw jets, read with PyArrow because DuckDB drops the sign of -0.0."""
    jets = pq.read_table(f"{tables_dir}/raw_jets.parquet").to_pylist()
    jets_by_key = {tuple(jet[column] for column in JET_KEY): jet for jet in jets}
    query = f"SELECT {', '.join(JET_KEY)} FROM exportable ORDER BY 1, source_file, 3"
    keys = run_sql(tables_dir, with_definitions(query)).to_pylist()
    return [jets_by_key[tuple(key.values())] for key in keys]


def stored(record_dir: Path) -> dict[str, list[dict]]:
    """Read each split's rows directly from its Parquet shards, without Spark."""
    return {
        split: [
            row
            for shard in sorted(record_dir.glob(f"data/{split}-*.parquet"))
            for row in pq.read_table(shard).to_pylist()
        ]
        for split in SPLITS
    }


def test_export_writes_exportable_jets_in_sampled_order(spark, sample_tables, tmp_path):
    result = publishing.export_record(spark, sample_tables, str(tmp_path))

    np.testing.assert_equal(
        stored(tmp_path), brute_force.export(exportable(sample_tables))
    )
    assert result.count() == len(exportable(sample_tables))
    assert f"{result.count():,} jets" in (tmp_path / "README.md").read_text()


def test_exportable_rows_are_unpadded_and_labelled(spark, awkward_tables):
    rows = collect_rows(
        archives.exportable_rows(spark, awkward_tables), "archive_dir", *PROVENANCE
    )
    expected = [
        {"archive_dir": jet["archive_dir"], **brute_force.to_record_columns(jet)}
        for jet in exportable(awkward_tables)
    ]
    np.testing.assert_equal(rows, expected)


def test_edge_case_jets_are_cached_or_quarantined(
    spark, awkward_tables, limits, tmp_path
):
    limits()
    result = collect_rows(
        publishing.raw_to_features(spark, awkward_tables, str(tmp_path)), "pos"
    )

    record = brute_force.export(exportable(awkward_tables))
    np.testing.assert_equal(stored(tmp_path / "record"), record)
    for rows in record.values():
        rows[:] = [
            row
            for row in rows
            if np.isfinite([row[feature] for feature in FEATURES]).all()
            and all(row[PT])
        ]
    for split, x in brute_force.normalised(record, 32).items():
        assert [row for row in result if row["split"] == split] == [
            dict(split=split, pos=pos, x=x[pos], y=np.eye(5)[row["label"]].tolist())
            | {column: row[column] for column in PROVENANCE}
            for pos, row in enumerate(record[split])
        ]

    rejected_sql = """
        SELECT archive_dir, file_name, source_row,
            CASE WHEN standard IS NULL THEN 'unlisted' WHEN NOT standard THEN 'names'
                WHEN NOT shaped THEN 'shape' WHEN bad_pt THEN 'pt' ELSE 'flags' END AS reason
        FROM judged_jets LEFT JOIN listed_files USING (archive_dir, file_name)
        WHERE (valid AND standard) IS NOT TRUE
    """
    quarantine_df = read_rejected_jets(spark, str(tmp_path / "record"))
    assert_same_rows(
        quarantine_df, run_sql(awkward_tables, with_definitions(rejected_sql))
    )


def test_rerun_with_fewer_shards_archives_old_shards(source, tmp_path):
    plans = export_record(*source, str(tmp_path), ExportSettings(shard_bytes=5000))
    old_rows = stored(tmp_path)
    old_files = snapshot_folder(tmp_path / "data")
    assert all(plan.shards > 1 for plan in plans)

    export_record(*source, str(tmp_path))

    assert (
        stored(tmp_path)
        == old_rows
        == brute_force.export(make_small_archives()["raw_jets"])
    )
    assert len(list(tmp_path.glob("data/*.parquet"))) == 3
    (superseded_dir,) = Path(f"{tmp_path}.superseded").glob("*/data")
    assert snapshot_folder(superseded_dir) == old_files
    assert not list(tmp_path.glob("_publications/**/*.parquet"))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_exports",
        "_publications",
        "data",
    ]


def test_republishing_one_split_leaves_other_files_unchanged(source, table, tmp_path):
    export_record(*source, str(tmp_path), ExportSettings(shard_bytes=5000))
    for non_shard_file in (
        "Test-00000-of-00001.parquet",
        "test-00000-of-00001.parquet.tmp",
    ):
        (tmp_path / "data" / non_shard_file).write_text("not a shard")

    def snapshot_other_files():
        files = snapshot_folder(tmp_path / "data")
        return {
            name: files[name]
            for name in files
            if "test-" not in name or name.endswith("tmp")
        }

    before = snapshot_other_files()
    new_jets = [make_raw_jet("val", make_source_name(2), row, 5) for row in (3, 4)]
    settings = ExportSettings(splits=("test",))
    export_record(table("raw_jets", new_jets), source[1], str(tmp_path), settings)

    assert snapshot_other_files() == before
    assert stored(tmp_path)["test"] == [
        brute_force.to_record_columns(jet) for jet in new_jets
    ]


def test_hashed_split_matches_legacy_jets_and_split_sizes(source, tmp_path):
    export_record(*source, str(tmp_path), ExportSettings(draw="hashed"))
    hashed = stored(tmp_path)
    legacy = brute_force.export(make_small_archives()["raw_jets"])

    def get_train_val(record):
        return sorted(record["train"] + record["validation"], key=repr)

    assert hashed["test"] == legacy["test"] and hashed["train"] != legacy["train"]
    assert len(hashed["validation"]) == 3 and get_train_val(hashed) == get_train_val(
        legacy
    )


def test_failed_export_leaves_record_unchanged(source, table, tmp_path):
    export_record(*source, str(tmp_path))
    before = snapshot_folder(tmp_path)
    invalid_df = table(
        "raw_jets", [make_raw_jet("train", make_source_name(1), 50, flags=[0] * 5)]
    )

    with pytest.raises(QualityError, match=r"row 50 of train/jetImage_1_.* \(flags\)"):
        export_record(
            source[0].union(invalid_df),
            source[1],
            tmp_path,
            ExportSettings(strict=True),
        )
    with pytest.raises(MissingDataError, match="split test"):
        export_record(source[0].filter("archive_dir = 'train'"), source[1], tmp_path)
    assert snapshot_folder(tmp_path) == before


def test_rerun_after_interruption_in_either_stage_builds_same_cache(
    source, tmp_path, monkeypatch
):
    output_dirs = str(tmp_path / "record"), str(tmp_path / "cache")
    original_move = SharedPath.move_to

    def fail_on_test_shard(path, target):
        if target.name.startswith("test-"):
            raise InterruptedError
        original_move(path, target)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", fail_on_test_shard)
        export_and_prepare(*source, *output_dirs)
    with pytest.raises(MissingDataError, match="being exchanged"):
        read_record(source[0].sparkSession, output_dirs[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_cache, "commit_version", raise_interrupted)
        export_and_prepare(*source, *output_dirs)
    record_snapshot = snapshot_folder(tmp_path / "record")
    cache = export_and_prepare(*source, *output_dirs)

    assert snapshot_folder(tmp_path / "record") == record_snapshot
    expected = brute_force.normalised(
        brute_force.export(make_small_archives()["raw_jets"]), 32
    )
    for split in SPLITS:
        assert [row["x"] for row in collect_rows(cache.load(split), "pos")] == expected[
            split
        ]
