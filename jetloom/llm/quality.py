"""Filter documents by heuristic quality rules and by their similarity to trusted text.

Unigrams and bigrams are hashed into buckets to fit one multinomial for the trusted corpus and one
for the raw corpus. A document's score is the mean log-likelihood ratio of its n-grams (Xie et al.
2023, "Data Selection for Language Models via Importance Resampling"). Uses only Spark SQL, no UDFs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.llm.words import BARE_WORD, PUNCTUATION, WORD, find_all, sanitized_text
from jetloom.llm.worksheet import ProjectionBuilder
from jetloom.storage.workspace import checkpoint

# Tokenize punctuation separately so that markup is detected regardless of the adjacent word.
_TOKEN = f"{BARE_WORD}|{PUNCTUATION}"
_SYMBOL = "[#*$%&|<>]"
_UNITS_PER_NAT = 1000
_UNITS_PER_ROW = 100_000
_ROWS_PER_COPY = 1000
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: minimum word count.
        window: size, in words, of the sliding window used to detect repetition.
        max_repeat_percent: maximum percentage of words covered by repeated windows.
        min_score: minimum mean log-likelihood ratio, in nats per n-gram. Text that is equally
            likely under the trusted and raw distributions scores 0.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.4


def fit_log_ratios(
    raw_df: DataFrame,
    trusted: DataFrame | Column,
    n_buckets: int = 2**14,
    smoothing: float = 2.0,
) -> list[float]:
    """Compute the trusted-to-raw log-likelihood ratio for each n-gram hash bucket.

    ``trusted`` is either a separate corpus or a predicate on the raw rows (null means untrusted).
    A predicate avoids tokenizing those texts twice. A corpus only needs a ``text`` column, and all
    its rows are used. Partial aggregation limits each task's output to ``n_buckets`` rows. Both
    multinomials are smoothed with the same proportion of the uniform distribution, equivalent to
    ``smoothing`` trusted n-grams per bucket. All ratios are 0 if either corpus has no text.

    The total weight of a text's duplicates is capped at two rows plus 0.1% of the raw corpus.
    Otherwise, heavy duplication would penalize that text or, if it is trusted, every other text.
    """
    raw_counts = [0.0] * n_buckets
    trusted_counts = [0.0] * n_buckets
    counts_df = _count_ngrams_by_bucket(
        _with_corpus_flags(raw_df, trusted),
        _frequent_duplicate_weights(raw_df),
        n_buckets,
    )
    for bucket, n_raw, n_trusted in counts_df.collect():
        raw_counts[bucket], trusted_counts[bucket] = n_raw, n_trusted
    if not any(raw_counts):
        return [0.0] * n_buckets
    scale = sum(trusted_counts) / sum(raw_counts)
    return [
        math.log((n_trusted + smoothing) / (n_raw * scale + smoothing))
        for n_trusted, n_raw in zip(trusted_counts, raw_counts)
    ]


def evaluate_quality(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag over each full text, without a shuffle.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line), ``n_repeat_words`` (words covered by
    repeated windows), ``base_failed`` (too short or too repetitive), ``score`` and ``kept``.

    Null or empty text gets zero for every metric and fails as too short. The score threshold is
    inclusive. Ratios are summed as integer thousandths, so identical texts always get the same
    result regardless of id. Empty input gives empty output, and existing columns with these names
    are overwritten.
    """
    text = sanitized_text()
    builder = ProjectionBuilder(docs)
    score = builder.let(_mean_log_ratio(builder, text, log_ratios))
    lines = builder.let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    n_dup_lines = builder.let(F.size(lines) - F.size(F.array_distinct(lines)))
    words = builder.let(find_all(text))
    n_words = F.size(words).cast("bigint")
    n_repeat_words = _count_repeated_words(builder, words, rules.window)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return builder.finish(
        n_words=n_words,
        word_chars=F.length(F.concat_ws("", words)).cast("bigint"),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint"),
        n_dup_lines=n_dup_lines.cast("bigint"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        score=score,
        kept=~base_failed & (score >= rules.min_score),
    )


def _frequent_duplicate_weights(raw_df: DataFrame) -> DataFrame:
    """Return the per-row ``weight`` of each text over the duplicate cap, keyed by ``text_hash``.

    Fewer than ``_ROWS_PER_COPY`` texts can exceed the cap, so the result is safe to broadcast.
    Weights are integers so that their sums do not depend on aggregation order.
    """
    max_copies = 2 + raw_df.count() // _ROWS_PER_COPY
    counts_df = raw_df.groupBy(F.xxhash64("text").alias("text_hash")).count()
    weight = F.ceil(max_copies * _UNITS_PER_ROW / F.col("count")).alias("weight")
    return checkpoint(
        counts_df.filter(F.col("count") > max_copies).select("text_hash", weight)
    )


def _with_corpus_flags(raw_df: DataFrame, trusted: DataFrame | Column) -> DataFrame:
    """Return ``text`` with the 0/1 corpus membership flags ``raw`` and ``trusted``."""
    if isinstance(trusted, Column):
        is_trusted = F.when(trusted, 1).otherwise(0)
        return raw_df.select("text", F.lit(1).alias("raw"), is_trusted.alias("trusted"))
    return raw_df.selectExpr("text", "1 AS raw", "0 AS trusted").union(
        trusted.selectExpr("text", "0 AS raw", "1 AS trusted")
    )


def _count_ngrams_by_bucket(
    texts_df: DataFrame, weights_df: DataFrame, n_buckets: int
) -> DataFrame:
    """Return weighted unigram and bigram counts per hash bucket for the raw and trusted corpora."""
    corpus_cols = ["raw", "trusted"]
    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    weight = F.coalesce("weight", F.lit(_UNITS_PER_ROW))
    weighted_df = hashed_df.join(F.broadcast(weights_df), "text_hash", "left")
    builder = ProjectionBuilder(
        weighted_df.withColumns({name: F.col(name) * weight for name in corpus_cols})
    )
    tokens = builder.let(find_all(sanitized_text(), _TOKEN))
    pairs_df = builder.frame.select(
        *corpus_cols, F.inline(_zip_with_next(tokens))
    ).select(
        *corpus_cols,
        _token_hash(F.col("value")).alias("first"),
        _token_hash(F.coalesce("next", F.lit(""))).alias("second"),
    )
    unigram = F.col("first")
    bigram = _bigram_hash(F.col("first"), F.col("second"))
    bucket = F.explode(F.array(unigram % n_buckets, bigram % n_buckets)).alias("bucket")
    sums = (F.sum(name) / _UNITS_PER_ROW for name in corpus_cols)
    return pairs_df.select(*corpus_cols, bucket).groupBy("bucket").agg(*sums)


def _zip_with_next(values: Column) -> Column:
    """Pair each array element with its successor, or with null for the last element."""
    return F.arrays_zip(
        values.alias("value"), F.slice(values, 2, F.size(values)).alias("next")
    )


def _token_hash(token: Column) -> Column:
    """Return the unsigned CRC-32 of a token. The empty token padding the last bigram hashes to 0."""
    return F.crc32(token.cast("binary"))


def _bigram_hash(first: Column, second: Column) -> Column:
    return F.shiftright(first, 14).bitwiseXOR(second)


def _mean_log_ratio(
    builder: ProjectionBuilder, text: Column, log_ratios: list[float]
) -> Column:
    """Return the mean log-likelihood ratio of a text's unigrams and bigrams.

    Spark evaluates lambdas without codegen, so each token is hashed only once.
    """
    # Catalyst constant-folds this string into one array; a literal per entry would slow planning.
    ratios_csv = ",".join(str(round(ratio * _UNITS_PER_NAT)) for ratio in log_ratios)
    ratio_lookup = F.split(F.lit(ratios_csv), ",").cast("array<bigint>")
    zero = F.lit(0).cast("bigint")
    unigrams = builder.let(F.transform(find_all(text, _TOKEN), _token_hash))
    successors = builder.let(
        F.slice(F.array_append(unigrams, zero), 2, F.size(unigrams))
    )
    ngrams = builder.let(
        F.concat(unigrams, F.zip_with(unigrams, successors, _bigram_hash))
    )
    total = F.aggregate(
        ngrams, zero, lambda acc, ngram: acc + ratio_lookup[ngram % len(log_ratios)]
    )
    return total / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT


def _candidate_duplicate_windows(
    builder: ProjectionBuilder, words: Column, window_size: int
) -> Column:
    """Return the windows with a non-unique hash, or null if there are none (the common case).

    Each window is packed into a bigint for fast sorting: the hash in the high 32 bits and the
    position in the low 32 bits.
    """
    n_windows = F.greatest(F.size(words) - (window_size - 1), F.lit(0))
    shifted = (F.slice(words, 1 + offset, n_windows) for offset in range(window_size))
    hashes = builder.let(
        F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))
    )
    keys = F.transform(
        hashes,
        lambda window_hash, pos: F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(
            pos
        ),
    )
    sorted_keys = builder.let(
        F.when(F.size(F.array_distinct(hashes)) < n_windows, F.sort_array(keys))
    )

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(F.get(sorted_keys, index + offset)) for offset in (-1, 1)
        )
        return (F.shiftright(prev_xor, _POSITION_BITS) == 0) | (
            F.shiftright(next_xor, _POSITION_BITS) == 0
        )

    return F.filter(sorted_keys, has_duplicate_hash)


def _count_repeated_words(
    builder: ProjectionBuilder, words: Column, window_size: int
) -> Column:
    """Count the words covered by repeated windows, comparing text to rule out hash collisions."""

    def decode_window(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window_text = F.array_join(F.slice(words, pos + 1, window_size), " ")
        return F.struct(
            F.shiftright(key, _POSITION_BITS),
            window_text.alias("words"),
            pos.alias("at"),
        )

    candidates = _candidate_duplicate_windows(builder, words, window_size)
    sorted_windows = builder.let(F.sort_array(F.transform(candidates, decode_window)))

    def is_duplicate_window(entry: Column, index: Column) -> Column:
        prev_text, next_text = (
            F.get(sorted_windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (entry["words"] == prev_text) | (entry["words"] == next_text)

    starts = builder.let(
        F.sort_array(F.filter(sorted_windows, is_duplicate_window)["at"])
    )
    n_covered = F.aggregate(
        _zip_with_next(starts),
        F.lit(0),
        lambda acc, start: acc
        + F.least(start["next"] - start["value"], F.lit(window_size)),
    )
    return builder.let(F.coalesce(n_covered, F.lit(0)).cast("bigint"))
