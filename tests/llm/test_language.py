from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from jetloom.frames import create_local_df
from jetloom.llm import crf, language, queries
from jetloom.llm.sampling import sample_per_class
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_column,
    write_tables,
)


def compute_path_probabilities(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    path_scores = [
        sum(scores[index] for index in enumerate(path))
        + sum(transitions[pair] for pair in pairwise(path))
        for path in paths
    ]
    return dict(zip(paths, np.exp(path_scores) / np.exp(path_scores).sum()))


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(scores)
    expected_pair_counts = np.zeros_like(transitions)
    for start, stop in pairwise([0, *lengths.cumsum()]):
        for path, probability in compute_path_probabilities(
            scores[start:stop], transitions
        ).items():
            expected_marginals[np.arange(start, stop), path] += probability
            for pair in pairwise(path):
                expected_pair_counts[pair] += probability
    actual_marginals, actual_pair_counts = crf.forward_backward(
        scores, lengths, transitions
    )
    np.testing.assert_allclose(actual_marginals, expected_marginals)
    np.testing.assert_allclose(actual_pair_counts, expected_pair_counts)


def test_log_likelihood_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    labels = (0, 1, 1, 0)
    lexicon = crf.Lexicon(pa.array(["ab"]), np.array([7], np.int32))
    features = crf.extract_features(pa.array(["Ab,", "cdefgh", "42", "ab"]), lexicon)
    params, direction = rng.normal(size=(2, 2**crf.FEATURE_HASH_BITS + 2, 2)) / 5
    params[0] = direction[0] = 0

    def log_likelihood(weights: np.ndarray) -> float:
        return np.log(
            compute_path_probabilities(
                crf.compute_emission_scores(features, weights[:-2]), weights[-2:]
            )[labels]
        )

    gradient = crf.compute_gradients(
        features, np.array(labels), np.array([4]), params[:-2], params[-2:]
    )
    delta = log_likelihood(params + 1e-6 * direction) - log_likelihood(
        params - 1e-6 * direction
    )
    assert (np.vstack(gradient) * direction).sum() == pytest.approx(
        delta / 2e-6, rel=1e-5
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    texts, languages = (
        read_column(corpus, "documents", name) for name in ("text", "lang")
    )
    rows = collect_rows(queries.document_languages(spark, corpus), "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    is_correct = []
    for doc_id, held_out, predicted, score, _ in (row.values() for row in rows):
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        )
        assert (predicted != "und") == any(map(str.isalpha, texts[doc_id] or ""))
        if held_out and predicted != "und" and languages[doc_id]:
            is_correct.append(predicted == languages[doc_id])
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = [
        "cc" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else "aa"
        for doc_id in range(40)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang, "", 0)
        for doc_id, lang in enumerate(languages)
    ]
    result_df = queries.document_languages(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert {row.lang_pred for row in result_df.collect()} == {"aa"}


def test_detects_language_span_boundaries(spark):
    rows = [
        (seed, lang, generate_text(seed, 150, lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    train_df = create_local_df(spark, rows, "doc_id bigint, lang string, text string")
    model = language.fit_language_model(train_df)
    text = f" {generate_text(91, 5, 'bb')} 1984 {generate_text(92, 20, 'bb')}\n{generate_text(93, 6, 'cc')} {generate_text(94, 9)} "
    prediction = language.identify_languages(documents(spark, [text]), model).first()
    assert prediction.spans == [("bb", 0, 26), ("cc", 26, 6), ("aa", 32, 9)]
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(25 / 40, abs=0.02),
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_sample_per_class_downsamples_only_common_classes(spark, either_size):
    labels = ["common"] * 3000 + ["rare"] * 30 + [None] * 30
    df = create_local_df(spark, enumerate(labels), "id bigint, kind string")
    sample_df = sample_per_class(df, "kind", 100)
    counts = dict(sample_df.groupBy("kind").count().collect())
    assert counts.keys() == {"common", "rare"} and counts["rare"] == 30
    assert 70 < counts["common"] < 130
    repartitioned_sample_df = sample_per_class(df.repartition(5), "kind", 100)
    assert set(repartitioned_sample_df.collect()) == set(sample_df.collect())
