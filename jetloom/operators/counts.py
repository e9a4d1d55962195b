"""Jet counts by split, class and number of constituents.

The window functions here run over aggregated counts, so they see only a few rows per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.frames import aggregate
from jetloom.functions import file_names, labels, ragged, sql
from jetloom.operators.record import split_rows
from jetloom.schema import CLASS_NAMES, PT, SPLITS

CLASS_COLUMNS = tuple(name.lower().replace(" ", "_") for name in CLASS_NAMES)


def discover_splits(dataset: DataFrame) -> DataFrame:
    """Count shards and jets per file-name prefix; rank and pattern are null for unknown splits."""
    prefix_counts = aggregate(
        dataset.filter("endswith(shard_file, '.parquet')"),
        [f"{file_names.SHARD_PREFIX} AS prefix"],
        "count(DISTINCT shard_file) AS shards",
        "count(*) AS jets",
    )
    split_position = f"array_position({sql.strings(SPLITS)}, prefix)"
    return prefix_counts.selectExpr(
        "prefix",
        f"if({split_position} > 0, int({split_position} - 1), NULL) AS split_rank",
        f"if({split_position} > 0, {file_names.file_pattern('prefix')}, NULL) AS file_pattern",
        "shards",
        "jets",
    )


def build_class_count_table(dataset: DataFrame) -> DataFrame:
    """Return each split's class counts, also formatted as a Markdown row for the dataset card."""
    counts = aggregate(
        split_rows(dataset),
        ["split"],
        "count(*) AS jets",
        *(
            f"count_if(label = {label}) AS {name}"
            for label, name in enumerate(CLASS_COLUMNS)
        ),
    )
    formatted_counts = ", ".join(
        f"format_number({name}, 0)" for name in ("jets", *CLASS_COLUMNS)
    )
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS splits", "sum(jets) AS record_total"
        )
        .selectExpr("inline(splits)", "record_total")
        .selectExpr(
            "split",
            f"{file_names.file_pattern('split')} AS file_pattern",
            "jets",
            *CLASS_COLUMNS,
            "record_total",
            f"concat('| `', split, '` | ', concat_ws(' | ', {formatted_counts}), ' |') AS card_line",
        )
    )


def compute_class_distribution(dataset: DataFrame) -> DataFrame:
    """Return each class's jet count and share per split, with total rows labelled ``all``."""
    counts = aggregate(
        split_rows(dataset),
        ["split", f"coalesce({labels.CLASS_NAME}, 'other') AS class_name"],
        "count(*) AS jets",
    )
    return (
        counts.cube("split", "class_name")
        .sum("jets")
        .toDF("split", "class_name", "jets")
        .fillna("all")
        .selectExpr("*", "jets / max(jets) OVER (PARTITION BY split) AS share")
    )


def multiplicity_histogram(dataset: DataFrame) -> DataFrame:
    """Count jets per split and multiplicity, with the cumulative share that fits each width."""
    counts = aggregate(
        split_rows(dataset).filter(f"{PT} IS NOT NULL"),
        ["split", f"{ragged.MULTIPLICITY} AS multiplicity"],
        "count(*) AS jets",
    )
    running_total = "sum(jets) OVER (PARTITION BY split ORDER BY multiplicity)"
    total = "sum(jets) OVER (PARTITION BY split)"
    return counts.selectExpr(
        "*",
        f"{total} - {running_total} AS wider_jets",
        f"{running_total} / {total} AS covered_share",
    )
