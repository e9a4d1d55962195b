"""Validate a dataset's rows against the loader's rules and quarantine the invalid ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from jetloom.functions import file_names, ragged
from jetloom.schema import DEFAULT_CONFIG, QUARANTINE
from jetloom.storage.tables import SnapshotTable


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    refused: DataFrame


def quarantine_invalid_rows(
    record: DataFrame, folder: str, config: ragged.Rules = DEFAULT_CONFIG
) -> QuarantineResult:
    """Write each row unchanged to its split, or to the quarantine with a rejection reason.

    Both are partitions of a single write, so an interruption or rerun cannot lose a row or put it
    in both.
    """
    reason_expr = (
        f"if({file_names.in_splits()}, {ragged.first_defect(config)}, 'no_split')"
    )
    validated_rows = record.selectExpr("*", f"{reason_expr} AS reason").selectExpr(
        "*", f"if(reason IS NULL, {file_names.SHARD_PREFIX}, '{QUARANTINE}') AS split"
    )
    table = SnapshotTable(record.sparkSession, folder)
    table.replace(validated_rows, partition_by=["split"])
    rows = table.read()
    return QuarantineResult(
        accepted=rows.filter(f"split <> '{QUARANTINE}'").drop("reason"),
        refused=rows.filter(f"split = '{QUARANTINE}'").drop("split"),
    )
