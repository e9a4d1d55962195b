"""Exact maximum inner product search, with pruning by vector norm and direction.

Spark range-partitions the candidates by norm into bands. The highest-norm band gives each query a
score threshold, and the query then probes only the bands whose norms can reach that threshold. Each
task searches one band for one block of queries, bucket by bucket (Teflioudi et al. 2015, "LEMP:
Fast Retrieval of Large Entries in a Matrix Product").
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from jetloom.functions import sql
from jetloom.llm.tasks import list_lengths, prepare_tasks
from jetloom.llm.worksheet import ProjectionBuilder
from jetloom.session import tasks_for
from jetloom.storage.workspace import checkpoint

_VECTORS_PER_BUCKET = 512
_QUERY_BATCH_SIZE = 512
_FOCUS_COORDINATES = 3
_INT64_MAX = 2**63 - 1
# Safety margin for the pruning bounds, well above floating-point rounding error.
_MARGIN = 1e-6


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    values_per_task: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and ``score``. If both
    inputs hold integers, scores are exact bigints that saturate on overflow; otherwise doubles.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Duplicate candidates are ranked separately. Queries are deduplicated by id,
    keeping the lexicographically smallest vector. If either input is empty, so is the result. Each
    task holds about ``values_per_task`` values from each input.
    """
    spark = candidates.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    kind = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    candidates, queries = _filter_valid_vectors(
        candidates, kind
    ), _filter_valid_vectors(queries, kind)
    queries = queries.groupBy("vec_id").agg(
        F.min(F.struct("embedding", "norm")).alias("first")
    )
    queries = checkpoint(queries.select("vec_id", "first.*"))
    (n_queries, query_width), (n_candidates, width) = (
        df.select(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    )
    width = max(width or 1, query_width or 1)
    vectors_per_task = max(1, values_per_task // width)
    n_blocks = max(1, -(-n_queries // vectors_per_task))
    queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))

    # Range boundaries are sampled, so checkpoint to give all downstream reads the same bands.
    n_bands = tasks_for(spark, n_candidates, vectors_per_task)
    bands = candidates.repartitionByRange(n_bands, F.desc("norm"), "vec_id")
    bands = checkpoint(bands.withColumn("band", F.spark_partition_id()))
    max_norms = dict(bands.groupBy("band").max("norm").collect())
    top_band = min(max_norms, default=0)

    def search_bands(
        probes: DataFrame, probed_bands: DataFrame, n_probed: int
    ) -> DataFrame:
        replicated = probed_bands.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        n_tasks = tasks_for(spark, n_blocks * n_probed, 1)
        left, right = (
            df.repartition(n_tasks, "block", "band").groupBy("block", "band")
            for df in (probes, replicated)
        )
        prepare_tasks(spark)
        return left.cogroup(right).applyInArrow(
            lambda query_block, band: _search_band(
                query_block, band, k, width, skip_own_id
            ),
            f"query_id bigint, vec_id bigint, score {kind}",
        )

    min_score = F.lit(-_INT64_MAX if kind == "bigint" else -np.inf)
    defaults = {
        "band": F.lit(top_band),
        "bar_score": min_score,
        "bar_id": F.lit(_INT64_MAX),
    }
    is_top_band = F.col("band") == top_band
    initial_top_k = search_bands(
        queries.withColumns(defaults), bands.filter(is_top_band), 1
    )
    initial_top_k = checkpoint(_rank_top_k(initial_top_k, k))

    thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left").withColumns(
        {name: F.coalesce(name, defaults[name]) for name in ("bar_score", "bar_id")}
    )
    remaining_bands = sql.array(
        f"struct({band}, {sql.double(norm)})"
        for band, norm in max_norms.items()
        if band > top_band
    )
    eligible = F.filter(
        F.expr(remaining_bands).cast("array<struct<band: int, norm: double>>"),
        lambda band: band["norm"] * F.col("norm") * (1 + _MARGIN) >= F.col("bar_score"),
    )
    last_band = (
        bounded_queries.select(F.max(F.array_max(eligible["band"]))).first()[0]
        or top_band
    )
    probes = bounded_queries.withColumn("band", F.explode(eligible["band"]))
    probed_bands = bands.filter(~is_top_band & (F.col("band") <= last_band))
    return _rank_top_k(
        search_bands(probes, probed_bands, last_band).unionByName(
            initial_top_k.drop("rank")
        ),
        k,
    )


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    """Return the id, vector and norm of rows with a non-null id and only finite components."""
    builder = ProjectionBuilder(
        rows.select(F.col("vec_id").cast("bigint"), "embedding")
    )
    vector = builder.let(F.col("embedding").cast(f"array<{kind}>"))
    sum_squares = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    norm = builder.let(F.sqrt(sum_squares))
    is_valid = F.col("vec_id").isNotNull() & (norm < np.inf)
    return builder.finish(where=is_valid, embedding=vector, norm=norm)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Vectors:
        embeddings = table["embedding"].combine_chunks()
        flat = embeddings.flatten().to_numpy()
        values = np.zeros((len(table), width), flat.dtype)
        values[np.arange(width) < list_lengths(embeddings)[:, None]] = flat
        return cls(table["vec_id"].to_numpy(), values, table["norm"].to_numpy())

    def take(self, indexer: np.ndarray | slice) -> _Vectors:
        return _Vectors(self.ids[indexer], self.values[indexer], self.norms[indexer])

    def directions(self) -> np.ndarray:
        return np.clip(
            self.values / np.where(self.norms > 0, self.norms, 1)[:, None], -1, 1
        )


def _search_band(
    query_block: pa.Table, band: pa.Table, k: int, width: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates in one band, among those that beat its threshold."""
    candidates = _Vectors.of(
        band.sort_by([("norm", "descending"), ("vec_id", "ascending")]), width
    )
    queries = _Vectors.of(query_block, width)
    thresholds, threshold_ids = (
        query_block[name].to_numpy()[:, None] for name in ("bar_score", "bar_id")
    )
    scores = thresholds.repeat(k, axis=1)
    ids = threshold_ids.repeat(k, axis=1)
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        _scan_buckets(
            queries.take(batch), candidates, scores[batch], ids[batch], skip_own_id
        )
    is_hit = (scores != thresholds) | (ids != threshold_ids)
    query_ids = queries.ids[is_hit.nonzero()[0]]
    return pa.table(
        {"query_id": query_ids, "vec_id": ids[is_hit], "score": scores[is_hit]}
    )


def _scan_buckets(
    queries: _Vectors,
    band: _Vectors,
    scores: np.ndarray,
    ids: np.ndarray,
    skip_own_id: bool,
) -> None:
    """Update each query's top ``scores`` and ``ids`` in place, scanning by descending norm."""
    max_coords = np.abs(queries.directions()).max(axis=1)
    for start in range(0, len(band.ids), _VECTORS_PER_BUCKET):
        bucket = band.take(slice(start, start + _VECTORS_PER_BUCKET))
        thresholds = scores[:, -1]
        upper_bounds = queries.norms * bucket.norms[0] * (1 + _MARGIN)
        is_active = thresholds <= upper_bounds
        if not is_active.any():
            return
        # Minimum cosine for the bucket's highest-norm vector to reach the threshold. Coordinate
        # pruning pays off if it is high enough to fix the sign of the query's largest coordinate.
        cosines = np.divide(
            thresholds,
            upper_bounds,
            out=np.zeros(len(thresholds)),
            where=is_active & (thresholds > 0),
        )
        use_coords = cosines**2 + max_coords**2 > 1
        for mask, prune in (
            (use_coords, _prune_by_coordinates),
            (is_active & ~use_coords, _prune_by_norm),
        ):
            rows = np.flatnonzero(mask)
            if not len(rows):
                continue
            active_queries = queries.take(rows)
            candidates = bucket.take(prune(active_queries, bucket, cosines[rows]))
            products = _products(active_queries, candidates)
            allowed = (candidates.ids != active_queries.ids[:, None]) | (
                not skip_own_id
            )
            _update_top_k(scores, ids, rows, products, candidates.ids, allowed)


def _prune_by_norm(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates whose norm is large enough to reach some query's threshold."""
    return bucket.norms >= cosines.min() * bucket.norms[0]


def _prune_by_coordinates(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates close enough to some query in each of its largest coordinates.

    The angles of two vectors to an axis differ by at most the angle between the vectors.
    """
    query_dirs = queries.directions()
    candidate_angles = np.arccos(bucket.directions()).T
    max_angles = np.arccos(cosines)[:, None] + _MARGIN
    feasible = np.ones((len(query_dirs), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES].T:
        query_angles = np.arccos(query_dirs[np.arange(len(query_dirs)), axes])
        feasible &= np.abs(candidate_angles[axes] - query_angles[:, None]) <= max_angles
    return feasible.any(axis=0)


def _products(queries: _Vectors, candidates: _Vectors) -> np.ndarray:
    """Compute inner products, preferring doubles: fastest, and exact for integers below 2 ** 53."""
    products = (
        queries.values.astype(np.float64) @ candidates.values.astype(np.float64).T
    )
    if queries.values.dtype == np.float64:
        return products
    if queries.norms.max() * candidates.norms.max(initial=0) < 2**52:
        return products.astype(np.int64)
    limits = np.where(products < 0, -_INT64_MAX, _INT64_MAX)
    return np.where(
        np.abs(products) < _INT64_MAX, queries.values @ candidates.values.T, limits
    )


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    products: np.ndarray,
    new_ids: np.ndarray,
    allowed: np.ndarray,
) -> None:
    thresholds = scores[rows, -1:]
    threshold_ids = ids[rows, -1:]
    is_better = allowed & (
        (products > thresholds) | ((products == thresholds) & (new_ids < threshold_ids))
    )
    changed = is_better.any(axis=1)
    rows = rows[changed]
    is_better = is_better[changed]
    all_scores = np.hstack(
        [scores[rows], np.where(is_better, products[changed], thresholds[changed])]
    )
    all_ids = np.hstack(
        [ids[rows], np.where(is_better, new_ids, threshold_ids[changed])]
    )
    top_indices = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_indices, axis=1)
    ids[rows] = np.take_along_axis(all_ids, top_indices, axis=1)
