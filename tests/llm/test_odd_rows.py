"""Contract tests for how all operators handle nulls, duplicate rows and extra input columns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jetloom.frames import create_local_df
from jetloom.llm import (
    language,
    licenses,
    line_dedup,
    mixing,
    queries,
    simhash,
    toxicity,
)
from tests.llm.corpus import (
    SCHEMAS,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labels(docs):
    return docs.select(
        "doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).alias("toxic")
    )


def mixed(docs):
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_round_robin_weights(docs, [2, 1])
    return mixing.count_copies(docs, mixing.plan_mixture(sizes, weights))


OPERATORS = {
    "bpe": queries.tokenize,
    "quality": lambda docs: queries.evaluate_quality_with_labels(
        docs, make_labels(docs)
    ),
    "fingerprints": simhash.add_fingerprints,
    "groups": simhash.group_near_copies,
    "licenses": lambda docs: licenses.scan_licenses(
        docs, licenses.compute_license_word_idf(docs)
    ),
    "language": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "lines": lambda docs: line_dedup.deduplicate_lines(
        docs, line_dedup.build_line_index(docs)
    ),
    "mixing": mixed,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.learn_lexicon(docs, make_labels(docs))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_is_unaffected_by_extra_columns(spark, name):
    rows = make_edge_case_rows()
    rows += [
        rows[-1],
        rows[-1],
        (None,) * 5,
        (None,) * 5,
        (None, generate_text(3), "aa", "a", 1),
    ]
    docs = create_local_df(spark, rows, SCHEMAS["documents"])
    # Add a document whose text is deliberately invalid UTF-8.
    docs = docs.union(
        spark.sql("SELECT 999L, string(unhex('61FF2062C3')), 'aa', 'a', 5L")
    )
    wide_docs = with_conflicting_columns(docs)
    baseline_df = OPERATORS[name](docs)
    actual_df = OPERATORS[name](wide_docs)

    expected = baseline_df.collect()
    actual = actual_df.collect()
    assert Counter(row.doc_id for row in expected) == Counter(
        [999, *(row[0] for row in rows)]
    )
    assert Counter(
        str([row[column] for column in baseline_df.columns]) for row in actual
    ) == Counter(str(list(row)) for row in expected)
    extra_columns = set(actual_df.columns) - set(baseline_df.columns)
    assert all(row[column] == "own" for row in actual for column in extra_columns)
    assert name == "groups" or {"_work0", "_WORK1", "a.b c"} <= extra_columns <= set(
        wide_docs.columns
    )
