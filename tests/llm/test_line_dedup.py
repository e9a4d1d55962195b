from __future__ import annotations

import numpy as np
import pytest

from jetloom.frames import create_local_df
from jetloom.llm import queries
from jetloom.llm.line_dedup import build_line_index, deduplicate_lines
from jetloom.llm.perfect_hash import PerfectHash
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.brute_force import remove_shared_lines
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    run_duckdb_query,
)


def test_shared_line_removal_matches_duckdb(spark, corpus):
    expected = run_duckdb_query(corpus, "shared_line_removal")
    assert_same_rows(queries.shared_line_removal(spark, corpus), expected)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 512


def test_line_keys_ignore_only_ascii_case_and_surrounding_whitespace(
    spark, either_size
):
    lines = [
        "Ten chars.",
        " TEN CHARS.\r",
        "ten  chars.",
        "nine char",
        "ééééééééé",
        "éééééééééé",
    ]
    lines += ["ÉÉÉÉÉÉÉÉÉÉ", "\xa0ten chars.", "", "😀" * 9, "😀" * 10, "a" + "😀" * 10]
    texts = {
        40
        - i: "\n".join(
            [lines[i % 12], generate_text(i % 30, 5), "always the same", lines[i % 5]]
        )
        for i in range(60)
    }
    docs = documents(spark, texts)
    result = deduplicate_lines(docs, build_line_index(docs, lines_per_task=3))
    assert collect_by_doc_id(result, "text") == remove_shared_lines(texts)


def test_handles_duplicate_and_null_doc_ids(spark, either_size):
    line = "a line that is shared"
    rows = [
        (2, line),
        (2, f"{line}\n{line}"),
        (3, f"{line}\nown"),
        (3, "own"),
        (None, line),
    ]
    docs = create_local_df(spark, [*rows, rows[2]], "doc_id bigint, text string")
    result = (
        deduplicate_lines(docs, build_line_index(docs))
        .select("doc_id", "text")
        .collect()
    )
    expected = [*rows[:2], *[(3, "own")] * 3, (None, "")]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_index_is_reusable_across_thresholds_and_documents(spark):
    docs = documents(
        spark, ["in two of them\nin all three", "in two of them\nin all three"]
    )
    docs = docs.union(documents(spark, {2: "in all three\nonly in this"}))
    index = build_line_index(docs, min_documents=1)
    high_threshold_df = deduplicate_lines(docs, index, min_documents=3)
    assert collect_by_doc_id(high_threshold_df, "dropped_lines") == {
        0: [],
        1: [1],
        2: [0],
    }
    new_docs = documents(spark, {9: "never seen before\nonly in this"})
    assert collect_by_doc_id(
        deduplicate_lines(new_docs, index, min_documents=1), "dropped_lines"
    ) == {9: [1]}
    assert "Exchange" not in get_query_plan(high_threshold_df)
