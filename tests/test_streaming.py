"""Streaming results are independent of arrival order, batch boundaries, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from jetloom import QualityError
from jetloom.queries import streams
from jetloom.queries.sql import load_statement
from jetloom.sources.tables import stream_table
from jetloom.streaming import intake, shards
from jetloom.streaming.sinks import read_current_rows
from tests.builders import add_rows, make_raw_jet, make_record_row, make_source_name
from tests.comparing import assert_same_rows, run_sql

SOURCES = {
    "stream_hourly_intake": "raw_jets",
    "stream_file_completion": "raw_jets",
    "stream_split_counts": "record_jets",
    "stream_fit_scales": "record_jets",
    "stream_normalise": "record_jets",
}


def remove_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between writing and committing it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward_tables, tmp_path, name):
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "job"
    table = f"{SOURCES[name]}.parquet"
    shutil.copytree(
        Path(awkward_tables, "saved_scales.parquet"), input_dir / "saved_scales.parquet"
    )
    (input_dir / table).mkdir()

    for batch_id, part_file in enumerate(
        sorted(Path(awkward_tables, table).iterdir(), reverse=True)
    ):
        shutil.copy(part_file, input_dir / table)
        result_df = getattr(streams, name)(spark, str(input_dir), str(output_dir))
        if batch_id == 1:
            remove_checkpoint_commit(output_dir, batch_id)

    assert_same_rows(result_df, run_sql(awkward_tables, load_statement(name)))


def test_output_starts_empty_and_is_correct_after_many_batches(spark, tmp_path):
    output_dir = str(tmp_path / "job")
    file_key = ("train", make_source_name(1, 0, 9))
    (tmp_path / "raw_jets.parquet").mkdir()
    assert (
        streams.stream_file_completion(spark, str(tmp_path), output_dir).collect() == []
    )

    for batch_id in range(18):
        add_rows(tmp_path, "raw_jets", [make_raw_jet(*file_key, batch_id // 2)])
    raw_jets_df = stream_table(spark, str(tmp_path), "raw_jets", files_per_batch=1)
    query = intake.track_file_completion(raw_jets_df, output_dir)
    query.awaitTermination()
    assert read_current_rows(spark, output_dir).collect() == [
        (*file_key, 9, 9, "complete", None)
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_running_query_updates_output_as_rows_arrive(spark, tmp_path):
    output_dir = str(tmp_path / "job")
    add_rows(tmp_path, "record_jets", [])
    record_jets_df = stream_table(spark, str(tmp_path), "record_jets")
    query = shards.track_split_counts(
        record_jets_df, output_dir, every="50 milliseconds"
    )
    try:
        for jet_count in (1, 2):
            add_rows(
                tmp_path,
                "record_jets",
                [make_record_row("test-0.parquet", jet_count, jet_count, label=2)],
            )
            query.processAllAvailable()
            (counts,) = read_current_rows(spark, output_dir).collect()
            assert (counts.jets, counts.widest) == (jet_count, jet_count)
    finally:
        query.stop()


def test_invalid_rows_are_quarantined(spark, awkward_tables, tmp_path):
    streams.stream_normalise(spark, awkward_tables, str(tmp_path))
    quarantine_sql = load_statement("quarantine_record_rows")
    expected_sql = f"SELECT shard_file, shard_row, reason FROM ({quarantine_sql}) WHERE reason <> 'no_split'"
    assert_same_rows(
        shards.read_quarantined_rows(spark, tmp_path),
        run_sql(awkward_tables, expected_sql),
    )


def test_normalise_fails_fast_on_invalid_scales(spark, awkward_tables):
    with pytest.raises(QualityError, match="differ in length"):
        streams.stream_normalise(spark, awkward_tables, scale_set="uneven")
