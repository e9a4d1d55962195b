from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from jetloom.frames import create_local_df
from jetloom.llm import mixing, queries
from tests.comparing import collect_rows
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.corpus import collect_by_doc_id, read_column

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_targets_are_met(
    rows: list[dict], weights: dict, budget_share: float = 1.0
) -> None:
    sizes = {row["source"]: 0 for row in rows}
    for row in rows:
        sizes[row["source"]] += row["size"]
    for source, target in compute_mix_targets(
        sizes, weights, budget_share * sum(sizes.values())
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_source_mix_meets_per_source_targets(spark, corpus):
    texts = read_column(corpus, "documents", "text")
    rows = collect_rows(queries.source_mix(spark, corpus), "doc_id")
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    sources = sorted(
        {row["source"] for row in rows}, key=lambda name: (name is None, name)
    )
    assert_targets_are_met(rows, dict(zip(sources, cycle((5, 2, 1)))))


@pytest.mark.parametrize("budget_share", [0.01, 1.0, 5.0])
def test_redistributes_excess_budget_from_capped_sources(spark, budget_share):
    rng = random.Random(0)
    counts = {
        "tiny": 2,
        "small": 700,
        "middle": 1100,
        "hot": 12_000,
        None: 40,
        "unwanted": 9,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randrange(400)) for doc_id, source in enumerate(sources)
    ]
    sizes = create_local_df(spark, [*rows, (-1, "wordless", 0)], SIZES_SCHEMA)
    weights = {
        "tiny": 30.0,
        "small": 3.0,
        "middle": 2.0,
        "hot": 3.0,
        None: 0.01,
        "wordless": 1.0,
    }
    mixture = mixing.plan_mixture(
        sizes, create_local_df(spark, weights.items(), WEIGHTS_SCHEMA), budget_share
    )
    assert_targets_are_met(
        collect_rows(mixing.count_copies(sizes, mixture)), weights, budget_share
    )


def test_sampling_depends_only_on_seed(spark, limits, monkeypatch):
    sizes = create_local_df(
        spark, [(i, "ab"[i % 2], 10 + i % 7) for i in range(400)], SIZES_SCHEMA
    )
    weights = create_local_df(spark, [("a", 3.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    mixture, reseeded_mixture = (
        mixing.plan_mixture(sizes, weights, seed=seed) for seed in (1, 2)
    )
    copies = collect_by_doc_id(mixing.count_copies(sizes, mixture), "copies")
    assert (
        collect_by_doc_id(mixing.count_copies(sizes, reseeded_mixture), "copies")
        != copies
    )

    limits()
    monkeypatch.setattr(mixing, "_DIGIT_BITS", 2)
    rerun_df = mixing.mix_documents(
        sizes, mixing.plan_mixture(sizes.repartition(7), weights, seed=1)
    )
    assert rerun_df.columns == sizes.columns
    assert Counter(row.doc_id for row in rerun_df.collect()) == Counter(copies)
