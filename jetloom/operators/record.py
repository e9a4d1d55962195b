"""Select, index and describe the rows of a published record.

A record is represented as a DataFrame of its stored columns plus ``shard_file`` and ``shard_row``.
A row's split is encoded only in the shard file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from jetloom.errors import require_present
from jetloom.frames import aggregate, evaluate_once
from jetloom.functions import file_names, labels, ragged, runs, sql
from jetloom.operators.ordering import RowIndex, running_totals
from jetloom.schema import (
    EXTRA_COLUMNS,
    FEATURES,
    N_CLASSES,
    PROVENANCE,
    PT,
    ROW_KEY,
    SPLITS,
    WIDTH,
    Layout,
    LoaderConfig,
    ValidationRules,
)
from jetloom.storage.workspace import checkpoint

ROW_LOCATION_COLUMNS = ("split", *ROW_KEY)


def split_rows(record: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Filter the record to the given splits and add a ``split`` column."""
    df = record.filter(file_names.in_splits(splits))
    return df.withColumn("split", F.expr(file_names.SHARD_PREFIX))


def get_row_rules(record: DataFrame) -> ValidationRules:
    """Return validation rules for the record's features and stored width (default ``WIDTH``)."""
    layout = stored_layout(record.schema)
    return ValidationRules(layout.features, layout.width or WIDTH)


def build_loader_config(
    record: DataFrame, nconstituents: int | None = 32
) -> LoaderConfig:
    """Build a loader configuration that uses the record's width and all of its features."""
    rules = get_row_rules(record)
    return LoaderConfig(rules.columns, nconstituents, rules.max_constituents)


def read_valid_rows(
    record: DataFrame,
    splits: Sequence[str] = SPLITS,
    config: ragged.Rules | None = None,
) -> DataFrame:
    """Return the rows of the given splits that are valid for the loader.

    A valid row has equal-length arrays of finite values, positive pT and a known class.
    """
    return split_rows(record, splits).filter(
        ragged.is_valid_row(config or get_row_rules(record))
    )


def read_jet_locations(record: DataFrame) -> DataFrame:
    """Return the location, validity flag, provenance, label and pT of each row in the splits."""
    valid_expr = f"{ragged.is_valid_row(get_row_rules(record))} AS sound"
    return split_rows(record).selectExpr(
        *ROW_KEY, "split", valid_expr, *PROVENANCE, "label", "j_pt", PT
    )


def read_flattened_valid_rows(
    record: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Like ``read_valid_rows``, but concatenate the feature arrays into one ``entries`` column.

    Intended for jobs that read many observables, where scanning separate arrays is up to four
    times slower.
    """
    config = get_row_rules(record)._replace(columns=FEATURES)
    df = evaluate_once(
        split_rows(record, splits), "_lists", ragged.flatten_features(config.columns)
    )
    valid_df = df.filter(ragged.is_valid_row(config, "_lists"))
    return valid_df.selectExpr("*", "_lists.entries").drop("_lists", *config.columns)


def scan_splits(
    record: DataFrame, splits: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select columns from entire splits, adding each row's ``pos`` in the concatenated shards."""
    df = split_rows(record, splits)
    index = RowIndex(df, ROW_LOCATION_COLUMNS)
    require_present(splits, index.sizes, "shards of split")
    return index.numbered().select("split", "pos", *map(sql.name, columns))


def compute_constituent_offsets(jets: DataFrame) -> DataFrame:
    """Compute each valid jet's start offset in the concatenated constituents of its split.

    Running totals are computed across runs of at most 64 jets, then continued within each run.
    """
    run_totals = checkpoint(
        aggregate(
            jets.selectExpr(
                *ROW_LOCATION_COLUMNS, f"{ragged.MULTIPLICITY} AS multiplicity"
            ),
            ["split", "shard_file", f"{runs.run_index('shard_row')} AS run"],
            "count(*) AS jets",
            "sum(multiplicity) AS constituents",
            "sort_array(collect_list(struct(shard_row, multiplicity))) AS members",
        )
    )
    run_offsets = running_totals(
        run_totals,
        ["split"],
        ["shard_file", "run"],
        {"run_pos": "jets", "run_offset": "constituents"},
        rows=run_totals.selectExpr("coalesce(sum(jets), 0)").first()[0],
    )
    offset_expr = "aggregate(slice(members, 1, place), run_offset, (at, past) -> at + past.multiplicity)"
    jet_expr = f"struct(run_pos + place AS pos, jet, {offset_expr} AS first_offset)"
    return run_offsets.selectExpr(
        "*", f"inline(transform(members, (jet, place) -> {jet_expr}))"
    ).select(
        "split",
        "pos",
        "shard_file",
        "jet.shard_row",
        "jet.multiplicity",
        "first_offset",
    )


def one_hot_encode_labels(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return each row's label and its one-hot encoding ``y``, which is null for invalid labels."""
    return df.selectExpr(
        *ROW_KEY, "split", "label", f"{labels.one_hot(n_classes)} AS y"
    )


def get_record_fields(schema: StructType) -> list[StructField]:
    """Return the fields that are stored in the shards."""
    return [field for field in schema if field.name not in ROW_LOCATION_COLUMNS]


def column_role(field: StructField) -> str:
    if field.name in EXTRA_COLUMNS:
        return "extra"
    return "constituent" if isinstance(field.dataType, ArrayType) else "jet"


def stored_layout(schema: StructType) -> Layout:
    """Infer a written record's columns and stored width, if any, from its schema."""
    roles = {field.name: column_role(field) for field in get_record_fields(schema)}
    return Layout(
        features=tuple(name for name, role in roles.items() if role == "constituent"),
        observables=tuple(name for name, role in roles.items() if role == "jet"),
        width=schema[PT].metadata.get("width") if PT in roles else None,
    )


def get_observable_columns(jets: DataFrame) -> tuple[str, ...]:
    """Return the names of the jet-level columns, inferred from the schema."""
    return stored_layout(jets.schema).observables


def column_catalog(record: DataFrame) -> DataFrame:
    """List each stored column with its ordinal position, role, data type and null count."""
    fields = get_record_fields(record.schema)
    metadata_expr = sql.array(
        f"struct({sql.string(field.name)} AS column_name, {ordinal} AS ordinal,"
        f" '{column_role(field)}' AS column_role,"
        f" {sql.string(field.dataType.simpleString())} AS data_type)"
        for ordinal, field in enumerate(fields)
    )
    non_null_counts = sql.array(f"count({sql.name(field.name)})" for field in fields)
    return (
        record.selectExpr("count(*) AS all_rows", f"{non_null_counts} AS filled")
        .selectExpr("*", f"inline({metadata_expr})")
        .withColumn("null_rows", F.expr("all_rows - filled[ordinal]"))
        .drop("all_rows", "filled")
    )
