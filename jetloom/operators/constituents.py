"""Sort, truncate, pad and explode the constituents of valid jets without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.errors import QualityError
from jetloom.functions import ragged, sql
from jetloom.schema import DEFAULT_CONFIG, FEATURES, PT, ROW_KEY, LoaderConfig


def with_leading_constituents(
    jets: DataFrame, config: LoaderConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``leading``: up to ``config.slots`` constituents as structs, sorted by descending pT."""
    return jets.withColumn(
        "leading",
        F.expr(ragged.constituents_sorted_by_pt(config.columns, config.slots)),
    )


def explode_constituents(
    jets: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per constituent, with its stored-order ``slot`` and one column per feature."""
    return jets.selectExpr("*", f"posexplode({PT}) AS (slot, _pt)").selectExpr(
        *ROW_KEY,
        "slot",
        "split",
        "label",
        *(f"{feature}[slot] AS {feature}" for feature in map(sql.name, features)),
    )


def sort_constituents(jets: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Stable-sort the feature arrays by descending pT; ``moved`` counts reordered constituents."""
    return jets.selectExpr(
        *ROW_KEY, f"{ragged.constituents_sorted_by_pt(features)} AS ordered"
    ).selectExpr(
        *ROW_KEY,
        f"{ragged.count_reordered('ordered')} AS moved",
        *(f"ordered.{feature} AS {feature}" for feature in map(sql.name, features)),
    )


def leading_constituents(
    jets: DataFrame, config: LoaderConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the leading constituents as a zero-padded, unscaled ``x[slot][feature]`` array."""
    padded_expr = ragged.to_padded_array(
        "leading", ragged.item_values(config.features), config.slots, "float"
    )
    return with_leading_constituents(jets, config).selectExpr(
        *ROW_KEY,
        f"least({ragged.MULTIPLICITY}, {config.slots}) AS kept",
        f"greatest({ragged.MULTIPLICITY} - {config.slots}, 0) AS dropped",
        f"{padded_expr} AS x",
    )


def with_dense_block(jets: DataFrame, features: Sequence[str], width: int) -> DataFrame:
    """Add ``x``: a block of doubles with constituents in stored order, zero-padded at the end."""
    padded_expr = ragged.to_padded_array(
        "_stored", ragged.item_values(features), width, "double"
    )
    with_structs = jets.withColumn(
        "_stored", F.expr(ragged.constituents_in_stored_order(features))
    )
    return with_structs.withColumn("x", F.expr(padded_expr)).drop("_stored")


def dense_blocks(jets: DataFrame, config: LoaderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return each jet's constituent count and its padded block in the source file layout."""
    blocks = with_dense_block(jets, config.features, config.max_constituents)
    return blocks.selectExpr(*ROW_KEY, f"{ragged.MULTIPLICITY} AS multiplicity", "x")


def validate_max_constituents(
    df: DataFrame, config: LoaderConfig = DEFAULT_CONFIG
) -> None:
    """Raise ``QualityError``, reporting the maximum count, if a jet has too many constituents."""
    max_length = (
        df.selectExpr(f"max({ragged.max_list_length(config.columns)})").first()[0] or 0
    )
    if max_length > config.max_constituents:
        raise QualityError(
            f"the widest jet has {max_length} constituents; only {config.max_constituents} fit"
        )
