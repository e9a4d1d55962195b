"""Word-level language identification with a linear-chain conditional random field (CRF).

Training needs only document-level labels. Spark splits sampled documents into short runs of words
and partitions them into shards, where runs in different languages are concatenated into
code-switched sequences. One CRF is fitted per shard and the weights are averaged (Mann et al. 2009,
"Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models").
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jetloom.llm import crf
from jetloom.llm.sampling import sample_per_class
from jetloom.llm.tasks import (
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    list_lengths,
    lengths_to_offsets,
    prepare_tasks,
)
from jetloom.llm.words import find_all, sanitized_text
from jetloom.llm.worksheet import ProjectionBuilder
from jetloom.storage.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_RUN_LENGTH = 32
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 256
_RUNS_PER_SHARD = 16_384
_TRAINING_STEPS = 64
_LEARNING_RATE = 0.3
_RESULT_SCHEMA = (
    "lang_pred string, score double,"
    " spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Uses about 0.5 MB per language, regardless of corpus size."""

    languages: list[str]
    lexicon: crf.Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    examples: DataFrame, docs_per_language: int = 500, lexicon_words: int = 1000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``docs_per_language`` full documents per language.

    Rows with no language or no letters are ignored, and duplicates count once. If no rows remain,
    the model has no languages. The lexicon holds the ``lexicon_words`` most frequent words per
    language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = examples.sparkSession
    sample = sample_per_class(
        examples.select("doc_id", "lang", "text"), "lang", docs_per_language
    )
    runs = checkpoint(_runs(sample.filter(F.col("text").rlike(r"\p{L}"))))
    counts = dict(runs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    parameters = np.zeros(
        (2**crf.FEATURE_HASH_BITS + len(counts), len(counts)), np.float32
    )
    model = LanguageModel(
        sorted(counts), _lexicon(runs, lexicon_words), *_split_parameters(parameters)
    )
    if not counts:
        return model

    prepare_tasks(spark)
    n_shards = -(-sum(counts.values()) // _RUNS_PER_SHARD)
    shards = runs.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    shard_params = (
        shards.repartition(n_shards * 2, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, model), "place bigint, value float"
        )
    )
    mean_params = (
        shard_params.groupBy("place")
        .agg((F.sum("value") / n_shards).alias("value"))
        .toArrow()
    )
    parameters.flat[mean_params["place"].to_numpy()] = mean_params["value"].to_numpy()
    weights, transitions = _split_parameters(parameters)
    return replace(model, weights=weights, transitions=transitions)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each word's language with forward-backward over the full text, without a shuffle.

    Adds ``spans`` (single-language ranges of whitespace-separated words, zero-based), ``lang_pred``
    (the language with the highest expected count among words containing a letter, with ties broken
    alphabetically) and ``score`` (its fraction of those words). Texts that are null or have no
    letters get ``und``, score 0 and no spans, as do all texts if the model has no languages. IDs
    and duplicates do not affect the result. Empty input returns no rows, and existing columns with
    the output names are overwritten.
    """
    if not model.languages:
        default = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
        return docs.withColumns(
            {name: default[name] for name in ("lang_pred", "score", "spans")}
        )
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _predict_languages(texts, model),
        _RESULT_SCHEMA,
    )
    builder = ProjectionBuilder(docs)
    prediction = builder.let(predict_udf(sanitized_text()))
    return builder.finish(
        lang_pred=prediction["lang_pred"],
        score=prediction["score"],
        spans=prediction["spans"],
    )


def _runs(sample: DataFrame) -> DataFrame:
    """Split each text into runs of words, using a hash-derived run length per text."""
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    builder = ProjectionBuilder(
        sample.select("lang", "text").repartition(n_partitions, "text").distinct()
    )
    words = builder.let(find_all(F.col("text")))
    seed = builder.let(F.xxhash64("lang", "text"))
    run_length = (F.pmod(seed, F.lit(_MAX_RUN_LENGTH - 3)) + 4).cast("int")
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words), run_length),
        lambda start: F.struct(
            F.xxhash64(seed, start).alias("draw"),
            F.slice(words, start, run_length).alias("words"),
        ),
    )
    return builder.frame.select("lang", F.inline(runs))


def _lexicon(runs: DataFrame, words_per_language: int) -> crf.Lexicon:
    words = runs.select("lang", F.explode("words").alias("word"))
    words = words.withColumn(
        "word", F.regexp_replace(F.lower("word"), crf.NOT_A_LETTER, "")
    )
    counts = (
        words.filter("word <> ''").groupBy("lang", "word").count().filter("count > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(
        F.col("rank") <= words_per_language
    )
    entries = top_words.groupBy("word").agg(
        F.bit_xor(F.hash("lang")).alias("languages")
    )
    entries = entries.toArrow().sort_by("word")
    return crf.Lexicon(
        entries["word"].combine_chunks(), entries["languages"].to_numpy()
    )


def _split_parameters(parameters: np.ndarray) -> list[np.ndarray]:
    """Split the parameter matrix into views of the feature weights and the transitions."""
    return np.split(parameters, [2**crf.FEATURE_HASH_BITS])


def _fit_shard(shard: pa.Table, model: LanguageModel) -> pa.Table:
    """Maximize a shard's log-likelihood with AdaGrad and return the non-zero parameters."""
    shard = shard.sort_by("draw")
    runs = shard["words"].combine_chunks()
    language_ids = pc.index_in(shard["lang"], pa.array(model.languages)).to_numpy()
    parameters = np.vstack([model.weights, model.transitions])
    squared_grad_sum = np.ones_like(parameters)
    for step in range(_TRAINING_STEPS):
        batch_indices = (
            step * _RUNS_PER_STEP + np.arange(min(_RUNS_PER_STEP, len(runs)))
        ) % len(runs)
        batch = runs.take(batch_indices)
        run_lengths = list_lengths(batch)
        gradient = np.vstack(
            crf.compute_gradients(
                crf.extract_features(batch.flatten(), model.lexicon),
                np.repeat(language_ids[batch_indices], run_lengths),
                np.add.reduceat(
                    run_lengths, np.arange(0, len(run_lengths), _RUNS_PER_SEQUENCE)
                ),
                *_split_parameters(parameters),
            )
        )
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    nonzero_indices = np.flatnonzero(parameters)
    return pa.table(
        {"place": nonzero_indices, "value": parameters.flat[nonzero_indices]}
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    # A blank text splits into a single empty word, so no sequence is empty.
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    lengths = list_lengths(words)
    doc_starts = lengths_to_offsets(lengths)[:-1]
    features = crf.extract_features(words.flatten(), model.lexicon)
    scores = crf.compute_emission_scores(features, model.weights)
    marginals, _ = crf.forward_backward(scores, lengths, model.transitions)

    has_letter = features.has_letter[features.distinct]
    votes = np.add.reduceat(
        marginals * has_letter[:, None], doc_starts, dtype=np.float64
    )
    is_determined = np.logical_or.reduceat(has_letter, doc_starts)
    label_names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    span_starts = np.union1d(doc_starts, np.flatnonzero(np.diff(labels)) + 1)
    doc_indices = np.searchsorted(doc_starts, span_starts, "right") - 1
    spans = to_struct_array(
        lang=label_names.take(labels[span_starts]),
        first_word=span_starts - doc_starts[doc_indices],
        n_words=np.diff(span_starts, append=len(labels)),
    )
    return to_struct_array(
        lang_pred=label_names.take(
            np.where(is_determined, votes.argmax(axis=1), len(model.languages))
        ),
        score=votes.max(axis=1) / np.where(is_determined, votes.sum(axis=1), 1),
        spans=to_list_array(
            spans.filter(is_determined[doc_indices]),
            np.bincount(doc_indices) * is_determined,
        ),
    )
