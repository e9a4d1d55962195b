"""Detect licence notices in pure Spark SQL using a positional index of their rarest words.

Each notice is indexed by an anchor word: the word in its required phrases with the highest inverse
document frequency (IDF). Every match must contain the anchor, so looking up only anchors causes no
false negatives. Each hit gives a candidate start position. The remaining words are then checked at
their relative offsets, and the required phrases must match exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetloom.functions import sql
from jetloom.llm.license_notices import NOTICES, Notice
from jetloom.llm.words import BARE_WORD, find_all, sanitized_text
from jetloom.llm.worksheet import ProjectionBuilder

_ALL_DOCUMENTS_KEY = ""


def compute_license_word_idf(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> dict[str, float]:
    """Compute each notice word's IDF over all ``docs``, collecting one row per word to the driver."""
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize_notice(notice.wording)}
    )
    matched_words = F.array_intersect(_tokenize_text(), F.expr(sql.strings(vocabulary)))
    words = docs.select(
        F.explode(F.array_append(matched_words, _ALL_DOCUMENTS_KEY)).alias("word")
    )
    doc_freqs = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: math.log(1 + (doc_freqs[_ALL_DOCUMENTS_KEY] + 1) / (doc_freqs[word] + 1))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    idf: Mapping[str, float],
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, which lists every notice occurrence in the full text.

    Each match has a ``label``, ``first_word`` (zero-based start position), ``score`` (IDF-weighted
    fraction of notice words found in position, at least ``min_score``) and ``exact`` (whether the
    notice has zero slack). Matching ignores case and punctuation, and matches may overlap. Null or
    empty texts have no words or matches. The index is a literal in the query plan, so rows are
    scanned independently and IDs and duplicates do not affect the result. Empty input returns no
    rows, and existing columns with the output names are overwritten.
    """
    postings = defaultdict(list)
    for notice in notices:
        anchor_word, entry = _build_index_entry(notice, idf)
        postings[anchor_word].append(entry)
    pairs = (
        f"{sql.string(word)}, {sql.array(entries)}"
        for word, entries in postings.items()
    )
    index = F.expr(f"map({', '.join(pairs)})")

    builder = ProjectionBuilder(docs)
    words = builder.let(_tokenize_text())
    anchors = builder.let(F.array_intersect(words, F.expr(sql.strings(postings))))
    positions = F.transform(
        words, lambda word, pos: F.when(F.array_contains(anchors, word), pos)
    )
    hits = F.when(F.size(anchors) > 0, F.array_compact(positions)).otherwise(F.array())

    def find_matches_at(hit: Column) -> Column:
        verified = F.filter(
            index[words[hit]], lambda entry: _has_required_phrases(words, hit, entry)
        )
        return F.transform(
            verified,
            lambda entry: F.struct(
                entry["label"].alias("label"),
                F.greatest(hit - entry["offset"], F.lit(0))
                .cast("bigint")
                .alias("first_word"),
                _weighted_match_score(words, hit, entry).alias("score"),
                (entry["slack"] == 0).alias("exact"),
            ),
        )

    candidates = F.flatten(F.transform(hits, find_matches_at))
    matches = builder.let(
        F.filter(candidates, lambda match: match["score"] >= min_score)
    )
    return builder.finish(n_words=F.size(words).cast("bigint"), matches=matches)


def _tokenize_text() -> Column:
    """Tokenize the text. Unicode lowercasing is faster than ASCII-only and preserves word boundaries."""
    return find_all(F.lower(sanitized_text()), BARE_WORD)


def _tokenize_notice(wording: str) -> list[str]:
    return re.findall(BARE_WORD, wording.lower())


def _build_index_entry(notice: Notice, idf: Mapping[str, float]) -> tuple[str, str]:
    """Return a notice's rarest required word and its index entry as a SQL struct."""
    words, phrases, required_positions = [], [], []
    for i, segment in enumerate(
        map(_tokenize_notice, re.split("[{}]", notice.wording))
    ):
        if i % 2 and segment:
            phrases.append(f" {' '.join(segment)} ")
            required_positions += range(len(words), len(words) + len(segment))
        words += segment
    if not required_positions:
        raise ValueError(f"a notice for {notice.label} has no mandatory phrase")
    offset = max(required_positions, key=lambda pos: idf[words[pos]])
    fields = {
        "label": sql.string(notice.label),
        "offset": offset,
        "slack": notice.slack,
        "words": sql.strings(words),
        "weights": sql.array(round(1000 * idf[word]) for word in words),
        "phrases": sql.strings(phrases),
    }
    return words[offset], f"struct({', '.join(sql.aliased(fields))})"


def _context_window(
    words: Column, start: Column, length: Column | int, slack: Column
) -> Column:
    """Return ``length`` words from ``start`` plus ``slack`` on each side, clipped to the text."""
    window_start = F.greatest(start - slack, F.lit(0))
    return F.slice(
        words,
        window_start + 1,
        F.greatest(start + length + slack - window_start, F.lit(0)),
    )


def _has_required_phrases(words: Column, hit: Column, entry: Column) -> Column:
    context = _context_window(
        words, hit - entry["offset"], F.size(entry["words"]), entry["slack"]
    )
    padded = F.concat(F.lit(" "), F.array_join(context, " "), F.lit(" "))
    return F.forall(entry["phrases"], lambda phrase: padded.contains(phrase))


def _weighted_match_score(words: Column, hit: Column, entry: Column) -> Column:
    def get_matched_weight(word: Column, offset: Column) -> Column:
        context = _context_window(
            words, hit - entry["offset"] + offset, 1, entry["slack"]
        )
        return F.when(
            F.array_contains(context, word), entry["weights"][offset]
        ).otherwise(0)

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0), lambda acc, weight: acc + weight)

    return sum_weights(F.transform(entry["words"], get_matched_weight)) / sum_weights(
        entry["weights"]
    )
