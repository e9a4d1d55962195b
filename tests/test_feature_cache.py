from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from jetloom import FeatureCache, LoaderConfig, MissingDataError, QualityError
from jetloom.plans.sweep import REPORTS_DIR, prepare_caches
from jetloom.schema import PT, SPLITS
from jetloom.sources.tables import read_table
from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import load_document
from tests import brute_force
from tests.builders import add_rows, make_record_row, make_small_record
from tests.comparing import snapshot_folder, get_query_plan, collect_rows

CONFIG = LoaderConfig(("j1_costhetarel", PT, "j1_px"), nconstituents=4)
INVALID_RECORD = make_record_row("test-00000-of-00001.parquet", -1, label=7)


@pytest.fixture
def record(table):
    return table("record_jets", [*make_small_record(), INVALID_RECORD])


@pytest.fixture
def cache(spark, tmp_path):
    return FeatureCache(spark, str(tmp_path), CONFIG)


@pytest.mark.parametrize(
    ("count", "slots", "name"), [(4, 4, "nconst_4"), (0, 150, "full")]
)
def test_loaded_splits_match_brute_force_reference(
    spark, record, tmp_path, count, slots, name
):
    cache = FeatureCache(spark, str(tmp_path), LoaderConfig(CONFIG.features, count))
    cache.prepare(record.select("shard_file", "shard_row", "label", *CONFIG.features))

    rows_by_split = brute_force.group_by_split(make_small_record())
    for split, x in brute_force.normalised(
        rows_by_split, slots, CONFIG.features
    ).items():
        assert collect_rows(cache.load(split), "pos") == [
            {"pos": pos, "x": x[pos], "y": np.eye(5)[row["label"]].tolist()}
            for pos, row in enumerate(rows_by_split[split])
        ]
    assert [folder.name for folder in tmp_path.iterdir()] == [name]
    assert tuple(cache.saved_scales) == CONFIG.features
    assert [tuple(row) for row in cache.quarantine().collect()] == [
        (INVALID_RECORD["shard_file"], -1, "bad_label")
    ]


def test_load_prunes_partitions_to_requested_split(cache, record):
    assert cache.saved_scales is None
    with pytest.raises(MissingDataError, match="prepare it first"):
        cache.load("test")
    cache.prepare(record)

    plan = get_query_plan(cache.load("test"))
    assert "= test)" in plan.partition("PartitionFilters")[2] and "Exchange" not in plan
    with pytest.raises(ValueError, match="'val'"):
        cache.load("val")


def test_complete_cache_is_reused_unchanged(cache, record, tmp_path):
    assert cache.prepare(record)
    before = snapshot_folder(tmp_path)

    assert not cache.prepare(record)
    with pytest.raises(QualityError, match="1 unsound rows"):
        cache.prepare(record, strict=True)
    assert snapshot_folder(tmp_path) == before


@pytest.mark.parametrize(
    ("part", "damage"),
    [
        ("rows/split=test/*.parquet", Path.unlink),
        (
            "rows/split=train/*.parquet",
            lambda file: file.write_bytes(file.read_bytes()[:100]),
        ),
        ("scales.json", Path.unlink),
        ("_manifest.json", Path.unlink),
    ],
    ids=["split missing", "split half written", "scales missing", "not committed"],
)
def test_incomplete_cache_is_fully_rebuilt(cache, record, part, damage):
    cache.prepare(record)
    expected = collect_rows(cache.load_all(), "split", "pos")
    old_dir = str(cache.version.folder)
    damage(next(Path(old_dir).glob(part)))

    with pytest.raises(MissingDataError):
        cache.load("validation")
    assert cache.prepare(record)
    assert collect_rows(cache.load_all(), "split", "pos") == expected
    assert str(cache.version.folder) != old_dir


def test_cache_is_invalidated_when_features_or_input_files_change(spark, tmp_path):
    def prepare(config: LoaderConfig) -> bool:
        cache = FeatureCache(spark, str(tmp_path / "cache"), config)
        return cache.prepare(read_table(spark, str(tmp_path), "record_jets"))

    add_rows(tmp_path, "record_jets", make_small_record())
    other_config = LoaderConfig(CONFIG.features[::-1], CONFIG.nconstituents)
    assert [prepare(CONFIG), prepare(other_config), prepare(other_config)] == [
        True,
        True,
        False,
    ]
    add_rows(tmp_path, "record_jets", [INVALID_RECORD])
    assert prepare(other_config)


@pytest.mark.parametrize("split", SPLITS)
def test_empty_split_fails_build_before_writing(cache, table, tmp_path, split):
    with pytest.raises(MissingDataError, match=f"split {split}"):
        cache.prepare(
            table("record_jets", [*make_small_record(**{split: 0}), INVALID_RECORD])
        )
    assert not snapshot_folder(tmp_path)


@pytest.mark.parametrize("slots", [2, 20])
def test_sweep_writes_edge_case_rows_padded_and_sorted(table, tmp_path, slots):
    # Synthetic bad data: a null array, a null label and a duplicate row. Some jets are empty.
    jets = make_small_record()
    shard = "train-00000-of-00001.parquet"
    bad_rows = [
        make_record_row(shard, -1, j1_pt=None),
        make_record_row(shard, -2, label=None),
        jets[1],
    ]
    config = dict(
        nconstituents=slots, max_constituents=150, n_classes=4, features=CONFIG.features
    )
    configs_df = table("loader_configs", [{**config, "config_name": "odd"}])
    cache = prepare_caches(
        table("record_jets", jets + bad_rows), configs_df, str(tmp_path)
    ).caches["odd"]

    valid_by_split = brute_force.group_by_split(
        [row for row in jets if row["label"] < 4]
    )
    for split, x in brute_force.normalised(
        valid_by_split, slots, CONFIG.features
    ).items():
        (file,) = Path(str(cache.version.folder)).glob(f"rows/split={split}/*.parquet")
        assert pq.read_table(file, columns=["pos", "x", "y"]).to_pylist() == [
            {"pos": pos, "x": x[pos], "y": np.eye(4)[row["label"]].tolist()}
            for pos, row in enumerate(valid_by_split[split])
            for _ in range((jets + bad_rows).count(row))
        ]
    assert [row.reason for row in cache.quarantine().collect()] == ["bad_label"] * 3


def test_sweep_reports_rejected_configs_and_rebuilds_only_incomplete_caches(
    spark, table, tmp_path
):
    base_config = dict(
        nconstituents=4, max_constituents=150, n_classes=5, features=[PT]
    )
    configs_df = table(
        "loader_configs",
        [
            {**base_config, "config_name": "usual"},
            {**base_config, "config_name": "..", "n_classes": 4},
            {**base_config, "config_name": "no_jets", "max_constituents": 2},
            {**base_config, "config_name": "unknown", "features": [PT, "j1_charge"]},
        ],
    )
    record_df = table(
        "record_jets", [make_record_row("train-0.parquet", row) for row in range(10)]
    )
    root = tmp_path / "caches"

    sweep = prepare_caches(record_df, configs_df, str(root))
    assert load_document(SharedPath(spark, root / REPORTS_DIR)) == {
        "built": ["..", "usual"],
        "left_out": {"..": 2, "usual": 0},
        "refused": {
            "no_jets": "no usable jets in split train",
            "unknown": "the record has no feature 'j1_charge'",
        },
    }
    assert list(tmp_path.iterdir()) == [root]

    before = snapshot_folder(root / "usual")
    Path(str(sweep.caches[".."].version.folder), "scales.json").unlink()
    assert prepare_caches(record_df, configs_df, str(root)).built == [".."]
    assert snapshot_folder(root / "usual") == before
