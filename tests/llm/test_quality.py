from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jetloom.frames import aggregate
from jetloom.llm import quality, queries
from tests.comparing import get_query_plan, collect_rows
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, read_column


def test_quality_counts_match_python_reference(spark, corpus):
    texts = read_column(corpus, "documents", "text")
    rows = collect_rows(queries.quality_verdicts(spark, corpus), "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        assert compute_quality_counts(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_repetition_threshold_boundaries(spark):
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        boundary_text,
        boundary_text.replace(" 39", ""),
        "a b c d e",
        "a " * 6,
        "a b\n \n \na b\na b\r\nA b",
    ]
    rows = collect_rows(
        quality.evaluate_quality(documents(spark, texts), [0.0]), "doc_id"
    )
    assert [row["kept"] for row in rows] == [True, False, False, False, False]
    assert all(
        compute_quality_counts(row["text"]).items() <= row.items() for row in rows
    )


def test_score_is_mean_ngram_log_ratio(spark):
    raw_df = documents(spark, ["a b", "a b", "a c"])
    ratios = quality.fit_log_ratios(raw_df, documents(spark, ["a b"]), smoothing=1)
    # "a" appears in every text. Each text has three other n-grams, including the end-of-text one.
    expected = [3 * math.log(2 / (2 / 3 + 1)) / 4] * 2 + [
        3 * math.log(1 / (1 / 3 + 1)) / 4
    ]
    scores = collect_by_doc_id(quality.evaluate_quality(raw_df, ratios), "score")
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-3)


def test_trusted_predicate_and_trusted_dataframe_give_same_ratios(spark):
    texts = [
        generate_text(1),
        None,
        "",
        generate_text(2),
        generate_text(3),
        *[generate_text(4)] * 9,
    ]
    raw_df = documents(spark, texts).withColumns(
        {"raw": F.lit("x"), "weight": F.lit(0)}
    )
    # Null for some rows, and true for only some copies of the heavily duplicated text.
    condition = F.nullif(F.col("doc_id") % 3, F.lit(2)) == 0
    ratios = quality.fit_log_ratios(raw_df, condition)
    assert ratios == quality.fit_log_ratios(raw_df, raw_df.filter(condition)) and any(
        ratios
    )


def test_classifies_held_out_documents_correctly(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    scored_df = queries.evaluate_quality_with_labels(
        docs, labels.filter("doc_id % 2 = 0")
    )
    held_out_df = scored_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
        labels, "doc_id"
    )
    pass_rates = dict(aggregate(held_out_df, ["quality"], "avg(int(kept))").collect())
    assert pass_rates[1] == 1 and pass_rates[0] < 0.1
    assert "Exchange" not in get_query_plan(
        scored_df
    ) and "Python" not in get_query_plan(scored_df)


def test_empty_trusted_corpus_falls_back_to_heuristic_filters(spark):
    docs = documents(
        spark, [generate_text(1), generate_text(2).replace(" ", "### "), "short"]
    )
    scored_df = quality.evaluate_quality(
        docs, quality.fit_log_ratios(docs, docs.limit(0))
    )
    assert collect_by_doc_id(scored_df, "kept") == {0: True, 1: True, 2: False}


@pytest.mark.parametrize("copies_are_trusted", [False, True])
def test_heavily_duplicated_clean_text_does_not_change_predictions(
    spark, sample_tables, copies_are_trusted
):
    texts = read_column(sample_tables, "documents", "text")
    labels = read_column(sample_tables, "labels", "quality")
    high_quality_texts = [
        texts[doc_id] for doc_id, label in labels.items() if label == 1
    ]

    def fit_and_predict(duplicates: list[str]) -> dict:
        raw_df = documents(spark, [*texts.values(), *duplicates])
        trusted_df = documents(
            spark, high_quality_texts + duplicates * copies_are_trusted
        )
        ratios = quality.fit_log_ratios(raw_df, trusted_df)
        return collect_by_doc_id(
            quality.evaluate_quality(documents(spark, texts), ratios), "kept"
        )

    before = fit_and_predict([])
    clean_doc_id = min(
        doc_id for doc_id, passed in before.items() if passed and doc_id not in labels
    )
    after = fit_and_predict([texts[clean_doc_id]] * (len(texts) // 2))
    assert after[clean_doc_id]
    assert after == before
