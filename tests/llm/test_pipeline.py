from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jetloom.frames import create_local_df
from jetloom.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import (
    SCHEMAS,
    collect_by_doc_id,
    make_edge_case_rows,
    read_column,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    result = corpus_pipeline.run(spark, corpus, str(tmp_path / "stages"))
    *tables, tokens = map(pq.read_table, sorted((tmp_path / "stages").iterdir()))
    assert all(table.column_names == corpus_pipeline.COLUMNS for table in tables)
    filtered, line_deduped, doc_deduped, mixed = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )

    passed_quality = collect_by_doc_id(queries.quality_verdicts(spark, corpus), "kept")
    texts = read_column(corpus, "documents", "text")
    assert filtered == {
        doc_id: text for doc_id, text in texts.items() if passed_quality[doc_id]
    }
    assert line_deduped == brute_force.remove_shared_lines(filtered)
    assert all(row["n_chars"] == len(row["text"]) for row in tables[1].to_pylist())
    groups = brute_force.group_near_duplicates(
        {doc_id: brute_force.simhash(text) for doc_id, text in line_deduped.items()}
    )
    assert doc_deduped == {doc_id: line_deduped[doc_id] for doc_id in groups.values()}

    copies = Counter(tables[3]["doc_id"].to_pylist())
    assert mixed.items() <= doc_deduped.items() and set(copies.values()) <= {1, 2, 3}
    assert (
        Counter(tokens["doc_id"].to_pylist()) == copies
        and result.count() == copies.total()
    )
    for row in tokens.to_pylist():
        assert row["token_ids"] == brute_force.tokenizer().encode_ordinary(
            mixed[row["doc_id"]]
        )
        assert (
            row["decoded_sha256"] == sha256(mixed[row["doc_id"]].encode()).hexdigest()
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows()
    docs = create_local_df(
        spark, [*rows, rows[-1], (None,) * 5, (None,) * 5], SCHEMAS["documents"]
    )
    baseline_df, actual_df = (
        stage(spark, df, odd_corpus) for df in (docs, with_conflicting_columns(docs))
    )
    assert (
        Counter(map(str, actual_df.collect()))
        == Counter(map(str, baseline_df.collect()))
        != Counter()
    )


def test_unlabeled_corpus_falls_back_to_heuristic_filters(spark, tmp_path):
    docs = create_local_df(spark, make_edge_case_rows(), SCHEMAS["documents"])
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    expected_ids = {
        row[0]
        for row in make_edge_case_rows()
        if not brute_force.compute_quality_counts(row[1])["base_failed"]
    }
    assert collect_by_doc_id(filtered_df, "text").keys() == expected_ids
