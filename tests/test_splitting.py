from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from jetloom.frames import create_local_df
from jetloom.operators import permutation, splitting
from jetloom.queries import archives
from jetloom.queries.sql import with_definitions
from jetloom.schema import JET_KEY
from tests import brute_force
from tests.builders import make_source_name
from tests.comparing import get_query_plan, collect_rows, run_sql

KEYS_SCHEMA = "archive_dir string, file_name string, source_row bigint"


def collect_split_rows(spark, split_fn, keys: list[tuple], **options) -> list[dict]:
    index = splitting.index_archives(create_local_df(spark, keys, KEYS_SCHEMA))
    return collect_rows(
        split_fn(index.addresses("row_id"), index.sizes["train"], **options),
        "split",
        "pos",
    )


@pytest.mark.parametrize(
    ("n", "seed"), [(0, 42), (1, 42), (2, 1), (137, 42), (70_001, 7)]
)
def test_distributed_permutation_matches_numpy(spark, limits, n, seed):
    limits()
    permuted = permutation.seeded_permutation(spark, n, seed).toArrow().sort_by("place")

    assert permuted["place"].to_pylist() == list(range(n))
    assert (
        permuted["row_id"].to_pylist()
        == np.random.RandomState(seed).permutation(n).tolist()
    )


def test_large_legacy_split_never_broadcasts_permutation(spark, limits, monkeypatch):
    limits()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_query_plan(df))
        return df.checkpoint()

    monkeypatch.setattr(permutation, "checkpoint", capture_plan_and_checkpoint)
    jets_df = spark.range(500).selectExpr("'train' AS archive_dir", "id AS row_id")
    plans.append(get_query_plan(splitting.legacy_split(jets_df, 500)))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_legacy_split_matches_published_order_for_137_jets(spark):
    keys = [("train", make_source_name(0), row) for row in range(137)]
    row_ids = [
        row["row_id"] for row in collect_split_rows(spark, splitting.legacy_split, keys)
    ]

    assert row_ids[:5] == [10, 130, 51, 11, 114]
    assert row_ids[-28:][:5] == [105, 104, 12, 26, 123]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_legacy_and_hashed_splits_assign_each_jet_exactly_once(spark, request, tables):
    tables = request.getfixturevalue(tables)
    query = f"SELECT {', '.join(JET_KEY)}, row_id FROM judged_jets"
    jets = run_sql(tables, with_definitions(query))
    expected = [
        {**jet, "split": split, "pos": pos}
        for split, split_jets in sorted(brute_force.draw(jets.to_pylist()).items())
        for pos, jet in enumerate(split_jets)
    ]
    assert (
        collect_rows(archives.legacy_split(spark, tables), "split", "pos") == expected
    )

    def project(rows, *columns, split=None):
        return [
            [row[name] for name in columns]
            for row in rows
            if split in (None, row["split"])
        ]

    hashed = collect_rows(archives.seeded_split_at_scale(spark, tables), "split", "pos")
    assert project(hashed, "split", "pos") == project(expected, "split", "pos")
    assert sorted(project(hashed, *JET_KEY)) == sorted(project(expected, *JET_KEY))
    assert project(hashed, *JET_KEY, split="test") == project(
        expected, *JET_KEY, split="test"
    )


def test_hashed_split_is_well_shuffled_and_depends_only_on_seed_and_keys(
    spark, monkeypatch
):
    sizes = {
        make_source_name(0): 2000,
        make_source_name(1): 600,
        make_source_name(2): 401,
    }
    keys = [("train", name, row) for name, size in sizes.items() for row in range(size)]
    rows = collect_split_rows(spark, splitting.hashed_split, keys)

    validation_counts = Counter(
        row["file_name"] for row in rows if row["split"] == "validation"
    )
    assert validation_counts.total() == 601
    assert all(
        abs(validation_counts[name] - size / 5) < 3 * size**0.5
        for name, size in sizes.items()
    )
    for split in ("train", "validation"):
        row_ids = [row["row_id"] for row in rows if row["split"] == split]
        assert abs(np.corrcoef(row_ids, range(len(row_ids)))[0, 1]) < 5 / math.sqrt(
            len(row_ids)
        )

    assert collect_split_rows(spark, splitting.hashed_split, keys, seed=43) != rows
    monkeypatch.setattr(splitting, "tasks_for", lambda *_: 1000)
    assert (
        collect_split_rows(spark, splitting.hashed_split, keys[::-1] + keys[:50])
        == rows
    )
