from __future__ import annotations

import numpy as np
import pytest

from jetloom import LoaderConfig, MissingDataError, QualityError
from jetloom.operators import scales
from jetloom.operators.record import split_rows
from jetloom.operators.scales import Scale
from jetloom.schema import PT
from jetloom.sources.tables import read_table
from tests.builders import make_record_row

SHARD = "train-00000-of-00001.parquet"
JETS = [
    make_record_row(SHARD, 0, 2, j1_pt=[3, 8], j1_eta=[5, 2]),
    make_record_row(SHARD, 1, 3, j1_pt=[6, 1, 4], j1_eta=[3, 9, 4]),
]


def fitted(df, count: int) -> dict[str, Scale]:
    return scales.scales_from_ranges(
        scales.fit_ranges(df, LoaderConfig(("j1_eta", PT), count))
    )


@pytest.mark.parametrize(
    ("count", "half_range"),
    [(1, 0.5), (2, 1.5), (3, 4.5)],
    ids=["hardest only", "cut before the outlier", "padding adds a zero"],
)
def test_scales_are_fitted_after_truncation_and_padding(table, count, half_range):
    assert fitted(table("record_jets", JETS), count) == {
        "j1_eta": Scale("centered", half_range),
        PT: Scale("positive", 8),
    }


def test_scales_are_zero_when_all_jets_are_empty(table):
    df = table("record_jets", [make_record_row(SHARD, 0, 0)])
    assert [scale.value for scale in fitted(df, 4).values()] == [0, 0]


def test_zero_scale_divides_by_epsilon_and_padding_stays_zero(table):
    df = split_rows(
        table("record_jets", [make_record_row(SHARD, 0, 1, j1_pt=[6], j1_eta=[1])])
    )
    feature_scales = {"j1_eta": Scale("centered", 0.0), PT: Scale("positive", 4.0)}
    jet = scales.build_model_input(
        df, feature_scales, LoaderConfig(("j1_eta", PT), 2, n_classes=3)
    ).first()

    assert (jet.x, jet.y, jet.reason) == ([[1e8, 1.5], [0, 0]], [1, 0, 0], None)


def test_serialization_preserves_feature_order_and_casts_to_float32():
    serialized = scales.serialize_scales(
        {PT: Scale("positive", 0.1), "j1_eta": Scale("centered", 2.0)}
    )

    assert serialized["feature_names"] == [PT, "j1_eta"]
    assert scales.deserialize_scales(serialized)[PT] == Scale(
        "positive", float(np.float32(0.1))
    )


def test_invalid_scale_sets_are_reported_with_reasons(spark, awkward_tables, caplog):
    scale_sets = scales.read_scale_sets(
        read_table(spark, awkward_tables, "saved_scales")
    )

    assert len(scale_sets.usable) == 2 and len(scale_sets.refused) == 7
    assert scale_sets.refused["incomplete"] == "j1_px has no entry"
    assert all(
        f"{name} refused: {reason}" in caplog.text
        for name, reason in scale_sets.refused.items()
    )
    with pytest.raises(QualityError, match="unknown kind 'Positive'"):
        scale_sets.require("odd_kind")
    with pytest.raises(MissingDataError):
        scale_sets.require("Frozen")


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        (dict(features=(PT, "j1_charge")), "neither positive nor centered"),
        (dict(features=("j1_eta",)), "must include j1_pt"),
        (dict(max_constituents=0), "must be positive"),
    ],
)
def test_invalid_loader_config_raises(settings, message):
    with pytest.raises(ValueError, match=message):
        LoaderConfig(**settings)
