from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from jetloom import MissingDataError
from jetloom.frames import MAX_SETTINGS_ROWS, collect_settings, create_local_df
from jetloom.storage import versions, workspace
from jetloom.storage.paths import SharedPath
from jetloom.storage.tables import KeyedTable


def test_workspace_uses_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))

    assert set(checkpoint_dir.glob("*/rdd-*")) - before and checkpointed_df.count() == 3
    assert (
        Path(workspace.resolve_output_folder(spark, None, "job")).parent
        == checkpoint_dir
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_existing_files_are_never_overwritten_or_removed(spark, tmp_path):
    root = SharedPath(spark, tmp_path.as_uri())
    (root / "note").write_text("first é")

    with pytest.raises(FileExistsError), root.temporary_folder() as staging:
        (staging / "note").write_text("second")
        (staging / "note").move_to(root / "note")
    assert root.names() == ["note"] and (root / "note").read_text() == "first é"


def test_latest_version_lookup_avoids_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_GROUP_SIZE", 10)
    root = SharedPath(spark, tmp_path)
    for version in range(1, 60):
        versions.save_document(root, {"number": version})
    (
        versions.new_version_folder(root, versions.find_latest_version(root)) / "half"
    ).write_text("")

    assert versions.load_document(root) == {"number": 59}
    assert len(root.names()) == 9 + 6


def test_keyed_table_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_GROUP_SIZE", 3)
    with pytest.raises(MissingDataError):
        KeyedTable(spark, str(tmp_path)).read()
    expected = {}
    for batch_id, keys in enumerate(["abc", "a", "", "cd", "cd", "e"]):
        table = KeyedTable(spark, str(tmp_path), max_parts=2)
        changes = dict.fromkeys(keys, batch_id if batch_id % 3 else None)
        changes_df = create_local_df(spark, changes.items(), "key string, value int")
        table.open(changes_df.schema, ["key"])
        table.upsert(changes_df)
        expected |= changes

        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_collect_settings_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1))
