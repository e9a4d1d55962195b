"""Run each streaming job over the available files and return its output table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jetloom.operators.record import build_loader_config
from jetloom.operators.scales import read_scale_sets
from jetloom.sources.tables import Tables, read_table, stream_table
from jetloom.storage.workspace import resolve_output_folder
from jetloom.streaming import intake, shards
from jetloom.streaming.sinks import read_current_rows


def stream_hourly_intake(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Compute hourly ingestion counts, including arbitrarily late data."""
    output_dir = resolve_output_folder(spark, output, "hourly-intake")
    intake.track_hourly_intake(
        stream_table(spark, tables, "raw_jets"), output_dir
    ).awaitTermination()
    return read_current_rows(spark, output_dir)


def stream_file_completion(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Track which source files are fully ingested, to avoid exporting a partial file."""
    output_dir = resolve_output_folder(spark, output, "file-completion")
    intake.track_file_completion(
        stream_table(spark, tables, "raw_jets"), output_dir
    ).awaitTermination()
    return read_current_rows(spark, output_dir)


def stream_split_counts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Incrementally update each split's class counts and maximum constituent count."""
    output_dir = resolve_output_folder(spark, output, "split-counts")
    shards.track_split_counts(
        stream_table(spark, tables, "record_jets"), output_dir
    ).awaitTermination()
    return read_current_rows(spark, output_dir)


def stream_fit_scales(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    counts: Sequence[int] = (8, 32, 150),
) -> DataFrame:
    """Incrementally update the feature scales for each of the given constituent counts."""
    output_dir = resolve_output_folder(spark, output, "current-scales")
    record = stream_table(spark, tables, "record_jets")
    shards.track_scales(
        record, counts, output_dir, config=build_loader_config(record)
    ).awaitTermination()
    return read_current_rows(spark, output_dir)


def stream_normalise(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    scale_set: str = "frozen",
) -> DataFrame:
    """Normalise incoming record rows into model input using a saved scale set."""
    scales = read_scale_sets(read_table(spark, tables, "saved_scales")).require(
        scale_set
    )
    output_dir = resolve_output_folder(spark, output, "normalised")
    record = stream_table(spark, tables, "record_jets")
    shards.normalise_stream(
        record, scales, output_dir, config=build_loader_config(record)
    ).awaitTermination()
    return shards.read_normalised_rows(spark, output_dir)
