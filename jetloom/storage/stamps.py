"""Fingerprint inputs from their query plans and file metadata, so derived outputs can be reused."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame

from jetloom.storage.paths import SharedPath

_PLAN_NODE_PATTERN = re.compile(r'"class":"[\w.]*\.(?:plans|execution)\.[\w.]*?(\w+)"')
_SIMPLE_SCAN_NODES = {"LogicalRelation", "Project", "Filter", "SubqueryAlias"}
# Expressions whose values the plan does not determine: UDFs, subqueries and the current time.
_OPAQUE_EXPR_PATTERN = re.compile(
    r'"class":"[\w.]*\.(\w*(UDF|Subquery)\w*|Exists|Current\w+|Now|LocalTimestamp)"'
)
_COLUMN_ID_PATTERN = re.compile(r'"id":\d+,"jvmId":"[-\w]+"')
_BINARY_FORMAT = (
    "org.apache.spark.sql.execution.datasources.binaryfile.BinaryFileFormat"
)


def get_canonical_scan_plan(df: DataFrame) -> str | None:
    """Return the canonical logical plan of a single file scan with only projections and filters.

    The result is stable across sessions. Return None for any other DataFrame, such as one that is
    persisted, in-memory, joined, limited or sampled, or that depends on UDFs, nondeterministic
    expressions or the current time.
    """
    execution = df.select("*")._jdf.queryExecution()
    leaf_node_name = execution.withCachedData().collectLeaves().head().nodeName()
    if leaf_node_name != "LogicalRelation" or not execution.analyzed().deterministic():
        return None
    plan = execution.analyzed().toJSON()
    if not _SIMPLE_SCAN_NODES.issuperset(
        _PLAN_NODE_PATTERN.findall(plan)
    ) or _OPAQUE_EXPR_PATTERN.search(plan):
        return None
    canonical_ids: dict[str, int] = {}
    return _COLUMN_ID_PATTERN.sub(
        lambda match: str(canonical_ids.setdefault(match[0], len(canonical_ids))), plan
    )


def fingerprint_inputs(*dfs: DataFrame) -> str | None:
    """Hash the DataFrames' plans and file metadata, or return None if any has no canonical plan."""
    plans = [get_canonical_scan_plan(df) for df in dfs]
    if None in plans:
        return None
    # A filtered scan must read rows to find the matching files. Otherwise, use the full listing.
    scans = (
        df if "Filter" in _PLAN_NODE_PATTERN.findall(plan) else _list_scan_files(df)
        for df, plan in zip(dfs, plans)
    )
    return hashlib.sha256(repr([*plans, *map(files_stamp, scans)]).encode()).hexdigest()


def files_stamp(scan: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files that contribute rows to a scan.

    The hash is computed on the executors, so the file list is never collected to the driver.
    """
    metadata_fields = ["file_path", "file_size", "file_modification_time"]
    files_df = scan.select(
        *(f"_metadata.{field}" for field in metadata_fields)
    ).distinct()
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, {', '.join(metadata_fields)}))" for seed in (1, 2)
    )
    return repr(tuple(files_df.selectExpr("count(*)", *hash_exprs).first()))


def fingerprint_folder(directory: SharedPath) -> str | None:
    """Return the ``files_stamp`` of all files under a directory, or None if it does not exist."""
    if not directory.exists():
        return None
    reader = directory.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    return files_stamp(reader.load(str(directory)))


def _list_scan_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input files as a ``binaryFile`` DataFrame with one row per file.

    This reuses the scan's file index, since a new listing could include files it does not read.
    """
    jvm = scan.sparkSession._jvm
    session = scan.sparkSession._jsparkSession
    relation = scan._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    binary_format = getattr(jvm, _BINARY_FORMAT)
    no_buckets = getattr(jvm, "scala.Option").empty()
    listing = relation.location(), relation.partitionSchema()
    binary_relation = relation.copy(
        *listing,
        binary_format.schema(),
        no_buckets,
        binary_format(),
        relation.options(),
        session,
    )
    return DataFrame(
        session.baseRelationToDataFrame(binary_relation), scan.sparkSession
    )
