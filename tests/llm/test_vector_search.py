from __future__ import annotations

import numpy as np
import pytest

from jetloom.frames import create_local_df
from jetloom.llm import queries, vector_search
from jetloom.llm.vector_search import top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns


def make_embeddings_df(spark, rows, element_type="bigint"):
    return create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def generate_skewed_vectors(count: int, dim: int, norm_sigma: float) -> np.ndarray:
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(count, dim))
    norms = 100 * rng.lognormal(0, norm_sigma, (count, 1))
    return np.rint(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * norms
    ).astype(int)


def test_nearest_embeddings_matches_duckdb(spark, corpus):
    expected = run_duckdb_query(corpus, "nearest_embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, corpus), expected)


@pytest.mark.parametrize(("width", "spread"), [(2, 0), (4, 0.05), (16, 1.5)])
@pytest.mark.parametrize("per_task", [60, 100_000])
def test_pruning_and_tiling_return_exact_top_k(spark, width, spread, per_task):
    vectors = generate_skewed_vectors(1500 if per_task == 60 else 12_000, width, spread)
    vectors[::3], vectors[20] = vectors[0], 0
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = top_inner_products(
        embeddings.filter("vec_id % 10 = 0"),
        embeddings,
        4,
        skip_own_id=True,
        values_per_task=per_task * width,
    )
    expected = []
    for query_id in range(0, len(vectors), 10):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:5]
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(result.collect()) == expected


@pytest.mark.parametrize(
    ("width", "spread"), [(3, 0), (16, 1.5)], ids=["coordinates", "length"]
)
def test_pruning_skips_most_inner_products(monkeypatch, width, spread):
    values = generate_skewed_vectors(20_000, width, spread)
    norms = np.linalg.norm(values, axis=1)
    vectors = vector_search._Vectors(np.arange(len(values)), values, norms)
    original_products = vector_search._products
    candidate_counts = []

    def spy_on_products(query_vectors, candidates):
        candidate_counts.append(len(candidates.ids))
        return original_products(query_vectors, candidates)

    monkeypatch.setattr(vector_search, "_products", spy_on_products)
    scores = np.full((1, 3), -(2**62))
    ids = np.zeros((1, 3), int)
    sorted_by_norm = vectors.take(np.argsort(-norms))
    vector_search._scan_buckets(
        vectors.take(slice(1)), sorted_by_norm, scores, ids, False
    )
    assert scores[0].tolist() == sorted(values @ values[0], reverse=True)[:3]
    assert sum(candidate_counts) < len(values) / 5


def test_handles_duplicate_rows_null_ids_and_floats(spark):
    embeddings = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [9.0, 9.0]), (2, [-1.0])]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, embeddings, "float")
    )
    result = top_inner_products(
        embeddings.filter("vec_id = 1"), embeddings, 5
    ).collect()
    assert sorted(result) == [(1, 1, 1, 0.3125), (1, 2, 1, 0.3125), (1, 3, 2, -0.5)]


def test_integer_scores_are_exact_beyond_double_precision_up_to_int64_max(spark):
    embeddings = make_embeddings_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [2**62, 0])]
    )
    result = top_inner_products(
        embeddings.filter("vec_id = 0"), embeddings, 3
    ).collect()
    assert sorted(result) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 3),
        (0, 3, 1, 2**60 + 2),
    ]
