"""Versioned Parquet tables that expose only committed data to readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jetloom.storage.paths import SharedPath
from jetloom.storage.versions import (
    Version,
    commit_version,
    get_current_version,
    find_latest_version,
    new_version_folder,
    get_version_folder,
)

_ROWS_DIR = "rows"


class SnapshotTable:
    """A table that is fully replaced on each write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = SharedPath(spark, folder)

    @property
    def versions(self) -> int:
        """The number of committed versions."""
        latest = find_latest_version(self._root)
        return latest.number if latest else 0

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        folder = new_version_folder(self._root, find_latest_version(self._root))
        rows.write.partitionBy(*partition_by).parquet(str(folder / _ROWS_DIR))
        commit_version(folder, {"schema": rows.schema.toDDL()})

    def read(self) -> DataFrame:
        version = get_current_version(self._root)
        reader = self._root.spark.read.schema(version.manifest["schema"])
        return reader.parquet(str(version.folder / _ROWS_DIR))


class KeyedTable:
    """A merge-on-read table with one current row per key, for small upserts from a single writer.

    Each upsert writes only the changed rows as a new part, and readers select the latest row per
    key. Once there are ``max_parts`` parts, the next upsert compacts them into one.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 16):
        self._root = SharedPath(spark, folder)
        self._max_parts = max_parts
        self._written: Version | None = None

    def open(self, schema: StructType, keys: Sequence[str]) -> None:
        """Open the table for writing, creating an empty one if it does not exist."""
        initial_manifest = {
            "keys": list(keys),
            "schema": f"{schema.toDDL()}, _part string",
            "parts": [],
        }
        latest = find_latest_version(self._root)
        self._written = latest or commit_version(
            new_version_folder(self._root, None), initial_manifest
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. This operation is idempotent."""
        previous = self._written or get_current_version(self._root)
        keys = previous.manifest["keys"]
        parts = previous.manifest["parts"]
        folder = new_version_folder(self._root, previous)
        df = updates_df.withColumn("_part", F.lit(folder.name))
        if len(parts) >= self._max_parts:
            df = _get_latest_rows(df.unionByName(self._read_parts(previous)), keys)
            parts = []
        df.write.parquet(str(folder / _ROWS_DIR))
        manifest = {**previous.manifest, "parts": [*parts, folder.name]}
        self._written = commit_version(folder, manifest)

    def read(self) -> DataFrame:
        version = get_current_version(self._root)
        df = self._read_parts(version)
        if len(version.manifest["parts"]) > 1:
            df = _get_latest_rows(df, version.manifest["keys"])
        return df.drop("_part")

    def _read_parts(self, version: Version) -> DataFrame:
        parts = version.manifest["parts"]
        folders = [
            str(get_version_folder(self._root, part) / _ROWS_DIR) for part in parts
        ]
        return self._root.spark.read.schema(version.manifest["schema"]).parquet(
            *folders
        )


def _get_latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.expr("max_by(struct(*), _part) AS row"))
        .select("row.*")
    )
