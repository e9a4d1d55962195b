"""Tests that queries prune unused columns and keep shuffles to a minimum."""

from __future__ import annotations

import re

import pytest

from jetloom.operators.counts import build_class_count_table
from jetloom.queries.catalog import QUERIES
from jetloom.schema import FEATURES, JET_KEY, PT, ROW_KEY
from jetloom.sources.tables import read_table
from tests.comparing import get_query_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_query_plan(df)))
        )
    )


def get_shuffled_columns(df) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("discover_splits", {"shard_file"}),
        ("multiplicity_histogram", {"shard_file", PT}),
        ("fold_class_labels", {*JET_KEY, "jets"}),
        ("unpad_constituents", {*JET_KEY, "constituents"}),
        ("dense_rebuild", {*ROW_KEY, *FEATURES, "label"}),
        ("class_mass_spectrum", {"shard_file", *FEATURES, "j_mass", "label"}),
    ],
)
def test_queries_scan_only_required_columns(spark, sample_tables, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, sample_tables)) == columns


def test_dataset_card_counts_scan_only_shard_file_and_label(spark, sample_tables):
    record_df = read_table(spark, sample_tables, "record_jets")
    assert get_scanned_columns(build_class_count_table(record_df)) == {
        "shard_file",
        "label",
    }


@pytest.mark.parametrize(
    "name",
    [
        "raw_quality_report",
        "raw_file_gate",
        "reconcile_record_with_sources",
        "record_quality_report",
        "round_trip_check",
        "feature_profile",
        "scale_setting_jets",
    ],
)
def test_audits_do_not_shuffle_constituents(spark, sample_tables, name):
    shuffled_columns = get_shuffled_columns(QUERIES[name](spark, sample_tables))
    wide_columns = {
        "constituents",
        "slots",
        "original",
        "leading",
        "entries",
        "numbers",
        *FEATURES,
    }
    assert shuffled_columns and not shuffled_columns & wide_columns


@pytest.mark.parametrize("name", ["verify_downloads", "fetch_resume_plan"])
def test_downloaded_bytes_are_shuffled_once(spark, sample_tables, name):
    plan = get_query_plan(QUERIES[name](spark, sample_tables))
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: .*payload", plan)) == 1
    assert "collect_" not in plan
