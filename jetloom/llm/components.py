"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetloom.batches import Batches, map_batches
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.storage.workspace import checkpoint, get_shared_folder, stage_to_parquet

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` must have two non-null bigint columns. Each iteration points every node at its
    smallest neighbour's smallest neighbour and moves its other edges to its parent, halving long
    paths. The edge count never grows. Iterations are staged in the shared folder to truncate
    lineage.
    """
    edges = edges.toDF("node", "root")
    with get_shared_folder(edges.sparkSession).temporary_folder() as folder:
        for iteration in count():
            contracted = map_batches(edges.distinct(), _contract_edges, EDGE_SCHEMA)
            edges = stage_to_parquet(contracted, folder / f"pass-{iteration}")
            if _is_star_forest(edges):
                roots = edges.select(F.col("root").alias("node"), "root").distinct()
                return checkpoint(edges.union(roots))
            edges = _compress_paths(edges)


def compute_spanning_edges(edge_arrays: Iterable[np.ndarray]) -> Batches:
    """Reduce edge arrays of shape ``(2, n)`` to a smaller edge set with the same connectivity."""
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _contract_edges(batches: Batches) -> Batches:
    return compute_spanning_edges(
        np.stack([batch["node"], batch["root"]]) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    role_counts = endpoints.groupBy("id").agg(
        F.expr("sum(as_node) + max(as_root) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    parents = LookupTable(edges.groupBy("node").agg(F.min("root").alias("parent")))
    builder = ProjectionBuilder(edges)
    parent = builder.look_up(parents, spread_by=root, node=node)["parent"]
    dst = F.coalesce(
        builder.look_up(parents, spread_by=node, node=root)["parent"], root
    )
    src = F.when(root == parent, node).otherwise(parent)
    return builder.finish(
        where=src != dst, node=F.greatest(src, dst), root=F.least(src, dst)
    )
