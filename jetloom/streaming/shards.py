"""Streaming jobs that compute counts, scales and model input from a record's incoming shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jetloom.frames import aggregate, build_agg_exprs
from jetloom.functions import labels, ragged, sql
from jetloom.operators.record import read_valid_rows, split_rows
from jetloom.operators.scales import Scales, build_model_input, build_range_measures
from jetloom.schema import (
    DEFAULT_CONFIG,
    QUARANTINE,
    ROW_KEY,
    LoaderConfig,
    get_scale_kind,
)
from jetloom.streaming.sinks import (
    start_append_sink,
    start_upsert_sink,
    get_table_folder,
)

_MODEL_INPUT_SCHEMA = (
    "shard_file string, shard_row bigint, x array<array<float>>, y array<float>, reason string,"
    " split string"
)


def track_split_counts(
    record_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track jet counts, constituent counts and maximum multiplicity per split and class.

    Jets without a valid label are counted under class -1.
    """
    multiplicity = f"coalesce({ragged.MULTIPLICITY}, 0)"
    counts_df = aggregate(
        split_rows(record_df),
        ["split", f"if({labels.is_valid_label()}, int(label), -1) AS class_id"],
        "count(*) AS jets",
        f"sum({multiplicity}) AS n_constituents",
        f"max({multiplicity}) AS widest",
    )
    return start_upsert_sink(counts_df, ["split", "class_id"], folder, every)


def track_scales(
    record_df: DataFrame,
    constituent_counts: Sequence[int],
    folder: str,
    every: str | None = None,
    config: LoaderConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Incrementally fit scales on all training jets seen so far, for each constituent count ``k``.

    The state holds one row of min/max values per count, so no shard is read twice.
    """
    top_k_df = (
        read_valid_rows(record_df, ["train"], config)
        .selectExpr(f"{ragged.constituents_sorted_by_pt(config.columns)} AS ordered")
        .selectExpr("ordered", f"explode({sql.array(constituent_counts)}) AS k")
        .selectExpr("k", "slice(ordered, 1, k) AS leading")
    )
    measures = build_range_measures(config.columns, "leading", "k")
    ranges_df = aggregate(
        top_k_df, ["k"], "count(*) AS jets", *build_agg_exprs(measures)
    )
    scales_expr = sql.array(
        f"struct({sql.string(feature)} AS feature, {_scale_expr(feature)} AS scale)"
        for feature in config.columns
    )
    scales_df = ranges_df.selectExpr("*", f"inline({scales_expr})").select(
        "k", "feature", "jets", "scale"
    )
    return start_upsert_sink(scales_df, ["k", "feature"], folder, every)


def _scale_expr(feature: str) -> str:
    padding = "if(padded, 0D, NULL)"
    high = f"greatest(high_{feature}, {padding})"
    low = f"least(low_{feature}, {padding})"
    return high if get_scale_kind(feature) == "positive" else f"({high} - {low}) / 2"


def normalise_stream(
    record_df: DataFrame,
    scales: Scales,
    folder: str,
    every: str | None = None,
    config: LoaderConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Append ``x`` and ``y`` for each valid row using fixed scales, and quarantine invalid rows."""
    model_input_df = build_model_input(split_rows(record_df), scales, config)
    return start_append_sink(
        model_input_df, get_table_folder(folder), folder, every, partition_by=["split"]
    )


def read_normalised_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the model input written by ``normalise_stream`` so far."""
    df = spark.read.schema(_MODEL_INPUT_SCHEMA).parquet(get_table_folder(folder))
    return df.filter(f"split <> '{QUARANTINE}'").select(*ROW_KEY, "split", "x", "y")


def read_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined by ``normalise_stream`` so far, with their rejection reasons."""
    df = spark.read.schema(_MODEL_INPUT_SCHEMA).parquet(get_table_folder(folder))
    return df.filter(f"split = '{QUARANTINE}'").select(*ROW_KEY, "reason")
