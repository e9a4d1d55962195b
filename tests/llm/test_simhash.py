from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jetloom.frames import create_local_df
from jetloom.llm import queries, simhash
from jetloom.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, generate_text, read_column


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    texts = read_column(corpus, "documents", "text")
    expected = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    result = queries.near_duplicate_groups(spark, corpus)
    assert collect_by_doc_id(result, "fingerprint") == {
        key: f"{value:016x}" for key, value in expected.items()
    }
    assert collect_by_doc_id(
        result, "component_id"
    ) == brute_force.group_near_duplicates(expected)


def test_masks_cover_every_three_bit_difference():
    masks = [mask % 2**64 for mask in simhash.build_covering_masks(-1, 3)]
    assert min(mask.bit_count() for mask in masks) >= 32
    for positions in combinations(range(64), 3):
        assert any(not mask & sum(1 << pos for pos in positions) for mask in masks)


@given(
    st.lists(st.integers(0, 62), min_size=5, max_size=30, unique=True),
    st.integers(0, 4),
)
def test_sparse_bit_sets_yield_nonempty_covering_masks(positions, distance):
    bits, flipped = (
        sum(1 << pos for pos in subset) for subset in (positions, positions[:distance])
    )
    masks = simhash.build_covering_masks(bits, distance)
    assert all(mask and not mask & ~bits for mask in masks)
    assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize("bucket_size", [16, 2048])
def test_oversized_buckets_preserve_connectivity(spark, either_size, bucket_size):
    rng = random.Random(0)
    bit_flips = (rng.sample(range(0, 63, 2), rng.randrange(7)) for _ in range(400))
    fingerprints = {
        -12345678987654321 ^ sum(1 << pos for pos in positions)
        for positions in bit_flips
    }
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, simhash.SimHashSettings(bucket_size=bucket_size)
    )
    expected = brute_force.group_near_duplicates(dict(zip(fingerprints, fingerprints)))
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        brute_force.find_connected_components(fingerprints, edges.collect()) == expected
    )


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, either_size
):
    nodes = random.Random(0).sample(range(-1000, 1000), 260)
    edges = [*pairwise(nodes[:150]), *((node, 2000) for node in nodes[150:])] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        roots = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(roots) == sorted(
        brute_force.find_connected_components([*nodes, 2000], edges).items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper() + " more"),
        (None, text_a),
        (9, text_b),
        (9, text_b),
    ]
    rows += [(9, text_c), (None, "alone"), (None, "alone"), (2, None), (1, " ")]
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    deduped_rows = simhash.drop_near_duplicates(docs).collect()
    assert len(deduped_rows) == 5
    assert set(map(tuple, deduped_rows)) == {
        rows[1],
        (9, text_b),
        (9, text_c),
        (None, "alone"),
        (1, " "),
    }
