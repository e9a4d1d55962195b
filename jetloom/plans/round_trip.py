"""Check that publishing and reloading reproduces the source's padded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jetloom.frames import aggregate
from jetloom.functions import padded, sql
from jetloom.operators.constituents import with_dense_block
from jetloom.operators.joins import join_by_file
from jetloom.operators.source_files import filter_standard_files
from jetloom.operators.unpadding import FLOAT_SLOTS, with_slots
from jetloom.schema import FILE_KEY, JET_KEY, STANDARD_LAYOUT, Layout
from jetloom.storage.tables import SnapshotTable


def check_round_trip(
    raw_jets: DataFrame,
    raw_files: DataFrame,
    folder: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Count per source file the exportable jets that reload identical, shifted or rounded.

    Each exportable jet is written to ``folder`` once, as ragged lists, and its block is rebuilt
    from there. A digest of the source block is stored with each jet to avoid a join when comparing.
    """
    is_valid = f"{sql.first_matching_rule(padded.rejection_rules(layout))} IS NULL"
    valid = with_slots(raw_jets, layout).filter(is_valid)
    valid = valid.selectExpr(
        *JET_KEY,
        FLOAT_SLOTS,
        f"{_digest_expr('constituents')} AS digest",
        f"{padded.HAS_INTERIOR_PADDING} AS shifted",
        f"{padded.loses_precision_as_float('flatten(slots)')} AS rounded",
    )
    files = filter_standard_files(raw_files, layout)
    jets = join_by_file(valid, files, FILE_KEY, "source_row", "left_semi")
    jets = jets.dropDuplicates(list(JET_KEY)).selectExpr(
        "*", *padded.feature_lists(layout)
    )
    table = SnapshotTable(raw_jets.sparkSession, folder)
    table.replace(jets.drop("slots"))
    return aggregate(
        with_dense_block(table.read(), layout.features, layout.width),
        FILE_KEY,
        "count(*) AS jets",
        f"count_if({_digest_expr('x')} = digest) AS identical_jets",
        "count_if(shifted) AS shifted_jets",
        "count_if(rounded) AS rounded_jets",
    )


def _digest_expr(block: str) -> str:
    """Build a 128-bit hash of a block of doubles. Spark hashes -0.0 as 0, and all NaNs alike."""
    return f"array(xxhash64(1, {block}), xxhash64(2, {block}))"
