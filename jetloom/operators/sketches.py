"""Estimate column quantiles and distinct counts in one pass using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from jetloom.frames import aggregate
from jetloom.functions import ragged, sql
from jetloom.operators.record import get_record_fields
from jetloom.schema import FEATURES

# Gives a rank error of about 0.0001 at 99% confidence.
_KLL_K = 32768
# Gives a standard error of about 0.6%.
_HLL_LG_K = 15
# Per-partition sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 512


def estimate_feature_quantiles(
    jets: DataFrame, permilles: Sequence[int], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's quantiles over all constituents, with an exact value count."""
    constituents = jets.selectExpr(
        f"inline({ragged.constituents_in_stored_order(features)})"
    )
    sketches = aggregate(
        _sketch_columns(constituents, f"kll_sketch_agg_float({{0}}, {_KLL_K})"),
        ["column_name AS feature"],
        "sum(n_values) AS n_values",
        f"kll_merge_agg_float(sketch, {_KLL_K}) AS sketch",
    )
    ranks = sql.doubles(permille / 1000 for permille in permilles)
    quantiles = f"kll_sketch_get_quantile_float(sketch, {ranks})"
    return sketches.selectExpr(
        "*", f"posexplode({quantiles}) AS (place, estimate)"
    ).selectExpr(
        "feature",
        f"{sql.array(permilles)}[place] AS permille",
        "n_values",
        "double(estimate) AS estimate",
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the value count and approximate distinct count of each record column.

    Array columns are counted by element. Spark's hash treats all NaNs as one value, and likewise
    0.0 and -0.0.
    """
    fields = get_record_fields(df.schema)
    array_cols = [
        field.name for field in fields if isinstance(field.dataType, ArrayType)
    ]
    scalar_cols = [
        sql.name(field.name) for field in fields if field.name not in array_cols
    ]
    sketch_template = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_HLL_LG_K})"
    )
    placeholder_df = df.sparkSession.sql(
        f"SELECT explode({sql.strings(field.name for field in fields)}), 0L, binary(NULL)"
    )
    coalesce_exprs = sql.aliased(
        {name: f"coalesce({sql.name(name)}, array())" for name in array_cols}
    )
    exploded_df = df.selectExpr(*coalesce_exprs).selectExpr(
        f"inline({ragged.constituents_in_stored_order(array_cols)})"
    )
    sketches = (
        _sketch_columns(exploded_df, sketch_template)
        .union(_sketch_columns(df.selectExpr(*scalar_cols), sketch_template))
        .union(placeholder_df)
    )
    return aggregate(
        sketches,
        ["column_name"],
        "sum(n_values) AS n_values",
        "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS approx_distinct",
    )


def _sketch_columns(df: DataFrame, sketch_template: str) -> DataFrame:
    """Return one ``(column_name, n_values, sketch)`` row per column and merge group."""
    summaries_expr = sql.array(
        f"struct({sql.string(column)} AS column_name, count({sql.name(column)}) AS n_values,"
        f" {sketch_template.format(sql.name(column))} AS sketch)"
        for column in df.columns
    )
    grouped_df = df.selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
    partial_sketches = aggregate(
        grouped_df, ["_group"], f"{summaries_expr} AS summaries"
    )
    return partial_sketches.selectExpr("inline(summaries)")
