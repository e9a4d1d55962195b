from __future__ import annotations

import zlib

import pytest

from jetloom.frames import create_local_df
from jetloom.llm import queries
from jetloom.llm.toxicity import (
    INSULTS,
    Lexicon,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_column,
    write_tables,
)

# The offensive text in this file is synthetic test data.
LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 1.0, "trash": 0.5, "stupid*": 0.8, "shut up": 0.3}
)


def test_detects_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    cases = {
        "You IDIOT!": ["idiot"],
        "1d10t": ["idiot"],
        "id!ot": ["idiot"],
        "іdіоt": ["idiot"],
        "ｉｄｉｏｔ": ["idiot"],
        "id\u200biot": ["idiot"],
        "İDIOT": ["idiot"],
        "i\u0336diot": ["idiot"],
        "ıԁiot": ["idiot"],
        "TRAS\N{GREEK CAPITAL LETTER ETA}": ["trash"],
        "10$er$$$": ["loser"],
        "$tupidest, tr@sh": ["stupid*", "trash"],
        "shut\n  up": ["shut up"],
        "idiotic closer 1337": [],
        "an idiot-proof trash can": [],
        "trash bags for you, trash": ["trash"],
    }
    matched_terms = collect_by_doc_id(
        score_toxicity(documents(spark, list(cases)), LEXICON), "terms"
    )
    assert matched_terms == dict(enumerate(cases.values()))


def test_normalize_words_casefolds_non_ascii_words_without_splitting():
    assert normalize_words("ΝΌΜΟΣ ДОМ") == normalize_words("νόμος дом")
    assert normalize_words("がっこう 한국 schön") == ["がっこう", "한국", "schön"]


def test_term_weights_are_summed_and_normalized_by_length(spark):
    texts = [
        f"idiot idiot trash {generate_text(0, 97)}",
        f"idiot {generate_text(0, 899)}",
        None,
    ]
    scored_df = score_toxicity(documents(spark, texts), LEXICON)
    assert collect_by_doc_id(scored_df, "density") == pytest.approx(
        {0: 1.25, 1: 0.1, 2: 0}
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        {0: 1.25 / 1.75, 1: 0.1 / 0.6, 2: 0}
    )
    assert score_toxicity(documents(spark, texts), Lexicon({}, ())).first().score == 0


def test_scores_every_document(spark, corpus):
    rows = collect_rows(queries.toxicity_scores(spark, corpus), "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(
        read_column(corpus, "documents", "text")
    )
    for doc_id, held_out, score, predicted in (row.values() for row in rows):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_tables):
    tables_dir = sample_tables.replace("sf0.01", "sf0.1")
    labels = read_column(tables_dir, "labels", "toxic")
    predicted = collect_by_doc_id(
        queries.toxicity_scores(spark, tables_dir).filter("held_out"), "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted[doc_id])
        for doc_id in labels.keys() & predicted.keys()
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(100)]
    rows = [
        (i, generate_text(i) + " grokk" * 5 * toxic, "", "", 0)
        for i, toxic in enumerate(held_out)
    ]
    labels = [(i, 1, int(toxic)) for i, toxic in enumerate(held_out)]
    tables_dir = write_tables(spark, tmp_path, documents=rows, labels=labels)
    assert set(
        collect_by_doc_id(queries.toxicity_scores(spark, tables_dir), "score").values()
    ) == {0}


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark, either_size):
    toxic_texts = [f"{generate_text(i)} grokk" for i in range(30)]
    toxic_texts += [f"{generate_text(999, 80, 'bb')} grokk {i}" for i in range(60)]
    texts = toxic_texts + [generate_text(i) for i in range(100, 400)]
    labels = [(i, None, int(i < len(toxic_texts))) for i in range(len(texts))]
    lexicon = learn_lexicon(
        documents(spark, texts), create_local_df(spark, labels, SCHEMAS["labels"])
    )
    learned_terms = lexicon.weights.keys() - INSULTS
    assert {"grokk", "grokk*"} & learned_terms and len(learned_terms) <= 3


def test_learning_a_stem_requires_variants_in_two_documents(spark):
    toxic_texts = [
        f"{generate_text(0)} grokka grokke grokki grokko",
        f"{generate_text(1)} grokku grokky grokkan grokken",
        f"{generate_text(2)} zulpha zulphe zulphi zulpho zulphu zulphy zulphan zulphen",
    ]
    texts = toxic_texts + [generate_text(i) for i in range(100, 200)]
    labels = [(i, None, int(i < len(toxic_texts))) for i in range(len(texts))]
    lexicon = learn_lexicon(
        documents(spark, texts), create_local_df(spark, labels, SCHEMAS["labels"])
    )
    unseen_docs = documents(spark, ["such grokkest", "such zulphest"])
    assert collect_by_doc_id(score_toxicity(unseen_docs, lexicon), "terms") == {
        0: ["grokk*"],
        1: [],
    }


def test_lexicon_from_small_training_set_generalizes_to_larger_corpus(
    spark, sample_tables
):
    train_docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    lexicon = learn_lexicon(train_docs, queries.training_labels(spark, sample_tables))
    tables_dir = sample_tables.replace("sf0.01", "sf0.1")
    labels = read_column(tables_dir, "labels", "toxic")
    unseen_docs = spark.read.parquet(f"{tables_dir}/documents.parquet").join(
        train_docs, "text", "left_anti"
    )
    scores = collect_by_doc_id(score_toxicity(unseen_docs, lexicon), "score")
    outcomes = [
        (labels[doc_id], scores[doc_id] >= 0.5)
        for doc_id in labels.keys() & scores.keys()
    ]
    true_pos, false_neg, false_pos = map(
        outcomes.count, [(1, True), (1, False), (0, True)]
    )
    assert true_pos >= 0.8 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )
