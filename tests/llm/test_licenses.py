from __future__ import annotations

import pytest

from jetloom.llm import licenses, queries
from jetloom.llm.license_notices import NOTICES, Notice
from tests.comparing import get_query_plan, collect_rows
from tests.llm.brute_force import find_base_licenses
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_column,
    write_tables,
)


def collect_license_matches(spark, texts, notices=NOTICES) -> list[list[dict]]:
    docs_df = documents(spark, texts)
    result_df = licenses.scan_licenses(
        docs_df, licenses.compute_license_word_idf(docs_df, notices), notices
    )
    return [
        matches
        for _, matches in sorted(collect_by_doc_id(result_df, "matches").items())
    ]


def assert_base_plan_has_no_shuffle_or_udf(spark, tables_dir):
    texts = read_column(tables_dir, "documents", "text")
    result_df = queries.license_labels(spark, tables_dir)
    rows = collect_rows(result_df, "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        assert find_base_licenses(texts[row["doc_id"]]).items() <= row.items()
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert "Exchange" not in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)


def test_base_phrase_search_matches_brute_force(spark, corpus):
    assert_base_plan_has_no_shuffle_or_udf(spark, corpus)


def test_base_phrase_search_handles_boundaries_and_repeats(spark, tmp_path):
    texts = ["CC-BY", "by cc", "cc cc_by by", "cc\xa0by", "public license"]
    texts += [
        "All\nRights, reserved general public license",
        "all the rights reserved",
        "ÇC by",
    ]
    texts += ["cc by " * 3000, "reserved", "all rights", "license general public"]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    assert_base_plan_has_no_shuffle_or_udf(
        spark, write_tables(spark, tmp_path, documents=rows)
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 30)} {notice.wording.upper()} {generate_text(2, 30)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, collect_license_matches(spark, texts)):
        expected = {
            "label": notice.label,
            "first_word": 30,
            "score": 1,
            "exact": not notice.slack,
        }
        assert expected in matches


def test_fuzzy_match_allows_small_edits_but_requires_key_phrases(spark):
    notice = Notice(
        "made-up", "you may {copy and share} this fine work if you {give credit}"
    )
    texts = [
        "you may copy and share this truly fine work if you give credit",
        "you may copy and share this poor work if you give credit",
        "you may copy and sell this fine work if you give credit",
        f"you may copy and share this fine work {generate_text(0, 9)} if you give credit",
        "copy and share 1 2 3 4 5 give credit",
    ]
    insertion_matches, substitution_matches, *other_matches = collect_license_matches(
        spark, texts, [notice]
    )
    assert (
        insertion_matches[0]["score"] == 1
        and 0.8 < substitution_matches[0]["score"] < 1
    )
    assert other_matches == [[], [], []]


def test_rarer_words_have_higher_idf(spark):
    idf = licenses.compute_license_word_idf(
        documents(spark, ["the MIT", "the the license", "license the"])
    )
    assert idf["apache"] > idf["mit"] > idf["license"] > idf["the"] > 0


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        collect_license_matches(spark, ["text"], [Notice("vague", "some words")])
