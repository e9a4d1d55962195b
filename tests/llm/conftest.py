from __future__ import annotations

import math

import pytest

from tests.llm.corpus import make_edge_case_rows, write_tables


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request, limits):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        limits()


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    rows = make_edge_case_rows()
    vectors = [
        [1, 0],
        [1, 0],
        [0, 0],
        None,
        [math.nan, 1],
        [None, 1],
        [-0.3, math.inf],
        [],
        [2.0],
    ]
    vectors += [[-1e-9, 0.7], [1, 0, 5], [-3e5, 7e5]]
    pages = [
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        None,
        "",
        "\r\n\r\nWARC/1.1",
        "é" * 500,
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        documents=rows,
        labels=[
            (row[0], *[(1, 0), (1, None), (None, 1)][i % 3])
            for i, row in enumerate(rows)
        ],
        embeddings=[(25 * i - 50, vector) for i, vector in enumerate(vectors)],
        pages=[
            (i - 2, [None, "http://é/a b\r\n"][i % 2], html)
            for i, html in enumerate(pages)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def corpus(request, limits) -> str:
    """Run a test on each corpus directory, forcing large-data code paths for the edge-case corpus."""
    if request.param == "odd_corpus":
        limits()
    return request.getfixturevalue(request.param)
