from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException

from jetloom import LoaderConfig, QualityError
from jetloom.operators import constituents
from jetloom.operators.block_transform import transform_split
from jetloom.operators.record import scan_splits, read_valid_rows
from jetloom.schema import FEATURES, PT
from tests import brute_force
from tests.builders import make_record_row, make_small_record
from tests.comparing import get_query_plan, collect_rows

SHARD = "train-00000-of-00001.parquet"
TIED_PT_RECORD = make_record_row(
    SHARD, 0, 5, j1_pt=[2, 7, 2, 7, 4], j1_px=[10, 11, 12, 13, 14]
)


@pytest.mark.parametrize(
    ("count", "slots"),
    [(1, 1), (4, 4), (7, 7), (160, 160), (0, 150), (-1, 150), (None, 150)],
)
def test_leading_constituents_keep_ties_in_stored_order(table, count, slots):
    config = LoaderConfig(("j1_px", PT), count)
    jet = constituents.leading_constituents(
        table("record_jets", [TIED_PT_RECORD]), config
    ).first()

    assert (
        jet.x
        == ([[11, 7], [13, 7], [14, 4], [10, 2], [12, 2]] + [[0, 0]] * 155)[:slots]
    )
    assert (jet.kept, jet.dropped) == (min(5, slots), max(0, 5 - slots))


def test_sort_constituents_is_idempotent(table):
    sorted_df = constituents.sort_constituents(table("record_jets", [TIED_PT_RECORD]))

    assert sorted_df.first().moved == 5
    assert collect_rows(constituents.sort_constituents(sorted_df)) == [
        {**collect_rows(sorted_df)[0], "moved": 0}
    ]


def test_per_jet_plan_has_no_shuffle_or_python_udf(table):
    jets = read_valid_rows(table("record_jets", [TIED_PT_RECORD]), ["train"])
    plan = get_query_plan(constituents.leading_constituents(jets))

    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "StringStartsWith(shard_file,train-)" in plan
    assert "j_mass" not in plan


def test_exceeding_max_constituents_raises_with_count(table):
    jets = table(
        "record_jets", [make_record_row(SHARD, 0, 9), make_record_row(SHARD, 1, 11)]
    )

    constituents.validate_max_constituents(jets, LoaderConfig(max_constituents=11))
    with pytest.raises(QualityError, match="11 constituents"):
        constituents.validate_max_constituents(jets, LoaderConfig(max_constituents=8))


def test_scan_prunes_unselected_columns(table):
    plan = get_query_plan(
        scan_splits(table("record_jets", make_small_record()), ["test"], ["j1_phirot"])
    )

    assert "j1_phirot" in plan
    assert not any(column in plan for column in (PT, "j_mass", "label", "source_file"))


def test_block_transform_can_change_shape_and_dtype(table):
    rows = make_small_record()
    result = transform_split(
        table("record_jets", rows),
        "train",
        lambda block: block.sum(axis=1, dtype=np.float32),
        x_type="array<float>",
    )
    assert [row["x"] for row in collect_rows(result, "pos")] == [
        [sum(row[feature]) for feature in FEATURES]
        for row in brute_force.group_by_split(rows)["train"]
    ]


def test_block_size_is_bounded_for_wide_rows(table):
    config = LoaderConfig(max_constituents=40_000)
    result = transform_split(
        table("record_jets", make_small_record()),
        "train",
        lambda block: np.full(len(block), block.nbytes),
        config,
        x_type="bigint",
    )
    sizes = [row.x for row in result.collect()]
    assert len(sizes) == 12 and max(sizes) <= 16 * 1024**2


def test_block_transform_must_preserve_row_count(table):
    result = transform_split(
        table("record_jets", make_small_record()), "train", lambda block: block[1:]
    )
    with pytest.raises(PythonException, match="12 jets into 11"):
        result.collect()
