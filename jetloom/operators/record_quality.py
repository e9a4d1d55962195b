"""Data quality checks on a published record's rows, shard sets and provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.errors import QualityError
from jetloom.frames import aggregate, evaluate_once
from jetloom.functions import file_names, padded, ragged, sql
from jetloom.operators.record import split_rows, stored_layout
from jetloom.operators.unpadding import with_slots
from jetloom.schema import (
    DEFAULT_CONFIG,
    FEATURES,
    HELD_OUT_ARCHIVE,
    PROVENANCE,
    PT,
    SPLITS,
    STANDARD_LAYOUT,
    Layout,
)
from jetloom.storage.workspace import checkpoint

_SHARD_NAME_PATTERN = sql.string(
    rf"\A({'|'.join(SPLITS)})-([0-9]{{5,9}})-of-([0-9]{{5,9}})\.parquet\z"
)


def build_defect_report(
    record: DataFrame, config: ragged.Rules = DEFAULT_CONFIG, strict: bool = False
) -> DataFrame:
    """Count the rows with each defect per split.

    With ``strict``, any invalid row raises ``QualityError``.
    """
    defects = ragged.defect_conditions(config)
    df = split_rows(record)
    array_checks = df.selectExpr(
        "*", f"NOT {ragged.is_valid_row(config)} AS unsound"
    ).selectExpr(
        "split",
        "unsound",
        *(
            f"unsound AND {condition} AS {defect}"
            for defect, condition in defects.items()
        ),
        f"{ragged.max_list_length(config.columns)} AS longest",
    )
    # Scan the observable columns separately: two narrow scans are much faster than one wide scan.
    all_finite = sql.all_finite(sql.columns(stored_layout(record.schema).observables))
    observable_checks = df.selectExpr("split", f"NOT {all_finite} AS bad_observable")
    report = aggregate(
        array_checks.unionByName(observable_checks, allowMissingColumns=True),
        ["split"],
        "count(unsound) AS jets",
        *(
            f"count_if({name}) AS {name}"
            for name in (*defects, "unsound", "bad_observable")
        ),
        "coalesce(max(longest), 0) AS widest",
    )
    if strict:
        report = checkpoint(report)
        errors = [
            f"{row.unsound} unsound rows in split {row.split}"
            for row in report.filter("unsound > 0").collect()
        ]
        if errors:
            raise QualityError("; ".join(sorted(errors)))
    return report


def audit_pt_order(jets: DataFrame, count: int = DEFAULT_CONFIG.slots) -> DataFrame:
    """Count, per shard, the valid jets whose constituents are not in descending pT order.

    Also counts the jets that would lose a leading constituent if truncated to ``count`` without
    sorting, which happens exactly when a dropped pT exceeds a retained one.
    """
    pt_increases = f"size(filter({PT}, (pt, place) -> pt > get({PT}, place - 1)))"
    drops_higher_pt = f"array_max(slice({PT}, {count + 1}, size({PT}))) > array_min(slice({PT}, 1, {count}))"
    return aggregate(
        jets.selectExpr("shard_file", PT, f"{pt_increases} AS rises"),
        ["shard_file"],
        "count(*) AS jets",
        "sum(rises) AS rises",
        "count_if(rises > 0) AS unsorted_jets",
        f"count_if(size(array_distinct({PT})) < size({PT})) AS tied_jets",
        f"count_if({drops_higher_pt}) AS miscut_jets",
    )


def shard_set_audit(record: DataFrame) -> DataFrame:
    """Report present shards, missing shards and conflicting sets per split and declared count.

    The first missing index is either 0 or directly follows an existing index, so only those
    candidates are checked, however large the declared shard count is.
    """
    files = aggregate(record, ["shard_file"], "count(*) AS jets")
    name_parts = sql.array(
        f"regexp_extract(shard_file, {_SHARD_NAME_PATTERN}, {group})"
        for group in (1, 2, 3)
    )
    shards = (
        evaluate_once(files, "fields", name_parts)
        .filter("fields[0] <> ''")
        .selectExpr("fields[0]", "int(fields[1])", "int(fields[2])", "jets")
        .toDF("split", "number", "declared", "jets")
    )
    candidates = shards.selectExpr(
        "split",
        "declared",
        "stack(3, number, 1, jets, number + 1, 0, 0L, 0, 0, 0L) AS (number, shards, jets)",
    )
    counts_by_index = aggregate(
        candidates,
        ["split", "declared", "number"],
        "sum(shards) AS shards",
        "sum(jets) AS jets",
    )
    shard_sets = aggregate(
        counts_by_index,
        ["split", "declared"],
        "sum(shards) AS shards",
        "sum(jets) AS jets",
        "declared - count_if(shards > 0 AND number < declared) AS missing_shards",
        "min(number) FILTER (WHERE shards = 0 AND number < declared) AS first_missing",
    )
    return shard_sets.selectExpr(
        "*", "count(*) OVER (PARTITION BY split) - 1 AS other_sets"
    )


def check_split_partition(record: DataFrame) -> DataFrame:
    """Check, per source file, that each jet appears exactly once across the splits."""
    jet_counts = aggregate(
        split_rows(record),
        PROVENANCE,
        "count(*) AS copies",
        *(f"count_if(split = '{split}') AS {split}" for split in SPLITS),
    )
    file_stats = aggregate(
        jet_counts,
        ["source_file"],
        *(f"sum({split}) AS {split}_rows" for split in SPLITS),
        "count(*) AS jets",
        "count_if(copies > 1) AS repeated_jets",
        f"count_if(copies > greatest({', '.join(SPLITS)})) AS shared_jets",
        "max(source_row) - (count(*) - 1) - min(source_row) AS skipped_jets",
    )
    no_test_leakage = "(test_rows = 0 OR train_rows + validation_rows = 0)"
    return file_stats.selectExpr(
        "*", f"repeated_jets = 0 AND skipped_jets = 0 AND {no_test_leakage} AS clean"
    )


def reconcile(
    record: DataFrame, raw_jets: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Reconcile the published record with the source data, per source file.

    Counts jets found on only one side, and matched jets that differ in held-out status or
    multiplicity. A jet may have duplicate rows on either side. Comparing the minimum and maximum
    across its rows detects any mismatch without a many-to-many join.
    """
    source_df = with_slots(raw_jets, layout).selectExpr(
        f"{file_names.SOURCE_FILE} AS source_file",
        "source_row",
        "false AS published",
        f"archive_dir = '{HELD_OUT_ARCHIVE}' AS held_out",
        f"if({padded.has_valid_jet_shape(layout)}, size(slots), NULL) AS multiplicity",
    )
    published_df = split_rows(record).selectExpr(
        *PROVENANCE,
        "true AS published",
        "split = 'test' AS held_out",
        f"{ragged.MULTIPLICITY} AS multiplicity",
    )
    comparison_df = aggregate(
        source_df.unionByName(published_df),
        PROVENANCE,
        "bool_or(published) AS in_record",
        "bool_or(NOT published) AS in_sources",
        "min(held_out) < max(held_out) AS places_differ",
        "min(multiplicity) < max(multiplicity) AS sizes_differ",
        "bool_or(published AND multiplicity IS NOT NULL) AS sized_in_record",
        "bool_or(NOT published AND multiplicity IS NOT NULL) AS sized_in_sources",
    )
    return aggregate(
        comparison_df,
        ["source_file"],
        "count_if(NOT in_record) AS unpublished",
        "count_if(NOT in_sources) AS unsourced",
        "count_if(in_record AND in_sources) AS matched",
        "count_if(in_record AND in_sources AND places_differ) AS misplaced",
        "count_if(sized_in_record AND sized_in_sources AND sizes_differ) AS resized",
    )


def check_configs(jets: DataFrame, configs: DataFrame) -> DataFrame:
    """Check each loader configuration against valid jets, reporting failures and cache size.

    The jets are scanned once to build a histogram by multiplicity and label. Both are bounded for
    valid jets, so the histogram is safe to collect.
    """
    bins = aggregate(jets, [ragged.MULTIPLICITY, "label"], "count(*)").collect()
    histogram = sql.array(
        f"struct({size}, {label}, {count}L)" for size, label, count in bins
    )
    histogram = f"CAST({histogram} AS array<struct<multiplicity: int, label: int, jets: bigint>>)"

    def count_jets(condition: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.jets, 0))"

    is_unknown = f"array_contains({sql.strings(FEATURES)}, name) IS NOT TRUE"
    check_results = configs.selectExpr("*", f"{histogram} AS cells").selectExpr(
        "*",
        "if(nconstituents > 0, nconstituents, max_constituents) AS slots",
        f"size(filter(features, name -> {is_unknown})) AS unknown_features",
        f"array_contains(features, '{PT}') IS TRUE AS has_pt",
        f"{count_jets('cell.multiplicity > max_constituents')} AS too_wide_jets",
        f"{count_jets('cell.label >= n_classes')} AS bad_label_jets",
    )
    float_column_bytes = 4 * sum(count for *_, count in bins)
    return check_results.selectExpr(
        "config_name",
        "slots",
        "unknown_features",
        "has_pt",
        "too_wide_jets",
        "bad_label_jets",
        "has_pt AND unknown_features + too_wide_jets + bad_label_jets = 0 AS passes",
        f"{float_column_bytes}L * (bigint(slots) * size(features) + n_classes) AS cache_bytes",
    )
