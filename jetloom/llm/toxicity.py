"""Score text toxicity with a weighted lexicon, optionally learned from labelled documents.

Texts and terms go through the same normalization, so homoglyphs and leetspeak do not evade matching.
One Aho-Corasick automaton then finds all terms and exception phrases in a single pass over a text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jetloom.frames import aggregate
from jetloom.llm.sampling import sample_per_class
from jetloom.llm.tasks import to_struct_array, make_arrow_udf
from jetloom.llm.words import sanitized_text
from jetloom.llm.worksheet import LookupTable, ProjectionBuilder
from jetloom.storage.workspace import checkpoint

# Common English insults, and harmless phrases that contain one.
INSULTS = (
    "asshole* bastard bitch dumbass idiot idiots imbecile* jackass moron morons scumbag* stupid"
).split()
EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "keep it simple stupid",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
)

# Translation tables for Cyrillic, Greek and rare Latin homoglyphs of ASCII letters, Greek capitals
# that look different from their lowercase forms, and leetspeak substitutions.
_HOMOGLYPHS = {
    **str.maketrans("авеікјмнорѕстух", "abeikjmhopsctyx"),
    **str.maketrans("һӏԁԛԝ", "hidqw"),
    **str.maketrans("αβεικνορτυχ", "abeikvoptux"),
    **str.maketrans("ıɑɡ", "iag"),
}
_UPPERCASE_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")
_LEETSPEAK_MAP = str.maketrans("0134578@$!", "oieastbasi")
# Soft hyphens, combining accents and zero-width characters.
_INVISIBLE = re.compile(r"[\xad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_LOOKALIKES = re.compile(r"[\u0131\u0250-\u052f]+")
_GREEK = re.compile(r"[\u0370-\u03ff]+")
_LATIN = re.compile("[A-Za-z]")
_LEETSPEAK_CHARS = re.compile("[0-9@$!]+")
_WORD = re.compile(r"[^\W_]+")

# Added to the word count so that a single match does not inflate a short text's score.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = (5, 7)
# Prior: 1 in 200 terms is toxic, and toxic terms are 50 times as frequent in toxic documents.
_PRIOR_ODDS = 0.005
_LIFT = 50
_MIN_ODDS = 0.25
_MIN_TOXIC_DOCUMENTS = 2
_TERMS_PER_DOCUMENT = 3
_THRESHOLDS = [2 ** (step / 4) for step in range(-16, 13)]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exceptions and decision threshold for toxicity scoring.

    Attributes:
        weights: weight of each word or phrase. A trailing ``*`` matches any suffix.
        exceptions: allowlisted phrases; matches inside them are ignored.
        threshold: weight per 100 words at which a text scores 0.5.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.5


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Score each full text against the lexicon, without a shuffle.

    Adds ``terms`` (matched terms by descending weight), ``density`` (matched weight per 100 words)
    and ``score``, which ranges from 0 towards 1 and is 0.5 at the threshold. If several terms start
    at the same word, only the highest-weighted one counts. Null or empty text has no terms and
    scores 0. Ids and duplicate rows do not affect scores. Empty input gives empty output, and
    existing columns with these names are overwritten.
    """
    return_type = "terms array<string>, density double"
    match_udf = make_arrow_udf(
        docs.sparkSession, _Matcher(lexicon).match_all, return_type
    )
    builder = ProjectionBuilder(docs)
    result = builder.let(match_udf(sanitized_text()))
    density = result["density"]
    score = density / (density + lexicon.threshold)
    return builder.finish(terms=result["terms"], density=density, score=score)


def learn_lexicon(
    docs: DataFrame,
    labels_df: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    docs_per_class: int = 10_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with words and stems that predict the label ``toxic = 1``.

    Trains on a sample of ``docs_per_class`` labelled ids per class, deduplicated by text. A stem is
    counted once per distinct word it matches in a text, so a few examples suffice for insults with
    many variants. A term's weight is its probability of being toxic. It must occur in at least two
    toxic documents and be among the top-ranked terms in one, which excludes ordinary words from
    texts with many near-duplicates. The threshold minimizes classification errors on the sample.

    Null labels and ids are ignored. Returns ``seed_lexicon`` if either class has no words.
    """
    toxic_labels = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    toxic_labels = sample_per_class(toxic_labels, "toxic", docs_per_class)
    builder = ProjectionBuilder(docs.select("doc_id", "text"))
    toxic_labels = LookupTable(
        toxic_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    is_toxic = builder.look_up(toxic_labels, doc_id=F.col("doc_id"))["toxic"]
    train_df = builder.finish(where=is_toxic.isNotNull(), toxic=is_toxic).drop("doc_id")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    train_df = checkpoint(train_df.distinct().repartition(n_partitions))

    candidates = {row.term: row for row in _select_candidate_terms(train_df, max_terms)}
    if not candidates:
        return seed_lexicon
    ranking_scores = {term: row.standing for term, row in candidates.items()}
    matched_df = score_toxicity(
        train_df.filter("toxic"), replace(seed_lexicon, weights=ranking_scores)
    )
    top_terms_df = matched_df.select(
        F.explode(F.slice("terms", 1, _TERMS_PER_DOCUMENT))
    ).distinct()
    learned_weights = {
        term: 1 / (1 + math.exp(-candidates[term].margin) / _MIN_ODDS)
        for (term,) in sorted(top_terms_df.collect())
    }
    lexicon = replace(seed_lexicon, weights={**learned_weights, **seed_lexicon.weights})
    return replace(
        lexicon, threshold=_find_best_threshold(score_toxicity(train_df, lexicon))
    )


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with ASCII letters.

    Accented letters are preserved because they distinguish words in many languages.
    """
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
        text = _GREEK.sub(_replace_greek_capitals, text).replace("İ", "I").lower()
        text = _LOOKALIKES.sub(lambda match: match[0].translate(_HOMOGLYPHS), text)
    return _WORD.findall(_LEETSPEAK_CHARS.sub(_decode_leetspeak, text.lower()))


def _replace_greek_capitals(greek: re.Match) -> str:
    """Replace Greek capitals with Latin homoglyphs if the match is adjacent to a Latin letter.

    All-Greek words are left unchanged so that their normalization is case-insensitive.
    """
    text, (start, end) = greek.string, greek.span()
    is_mixed_script = _LATIN.search(text[start - 1 : start] + text[end : end + 1])
    return greek[0].translate(_UPPERCASE_HOMOGLYPHS) if is_mixed_script else greek[0]


def _decode_leetspeak(signs: re.Match) -> str:
    """Decode leetspeak digits and symbols before a letter. At a word's end, drop trailing symbols."""
    text, (start, end) = signs.string, signs.span()
    if text[end : end + 1].isalpha():
        is_punctuation = signs[0].startswith("!!")
        return signs[0] if is_punctuation else signs[0].translate(_LEETSPEAK_MAP)
    if text[start - 1 : start].isalpha():
        return signs[0].rstrip("@$!").translate(_LEETSPEAK_MAP)
    return signs[0]


class _Matcher:
    """Per-task lexicon matcher that builds its automaton lazily on the executor."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon

    def match_all(self, texts: pa.Array) -> pa.Array:
        results = [self._match(text) for text in texts.to_pylist()]
        return to_struct_array(
            terms=pa.array([terms for terms, _ in results], pa.list_(pa.string())),
            density=pa.array([density for _, density in results], pa.float64()),
        )

    def _match(self, text: str) -> tuple[list[str], float]:
        words = normalize_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        sorted_matches = sorted(
            (end - length, -weight, end, term)
            for end, (length, weight, term) in matches
        )
        best_by_start, exception_end = {}, -1
        for start, negative_weight, end, term in sorted_matches:
            if negative_weight == -math.inf:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_by_start.setdefault(start, (negative_weight, term))
        total_weight = sum(
            -negative_weight for negative_weight, _ in best_by_start.values()
        )
        terms = [term for _, term in sorted(set(best_by_start.values()))]
        return terms, 100 * total_weight / (len(words) + _SMOOTHING_WORDS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the Aho-Corasick automaton for the lexicon.

        Patterns are padded with spaces to match on word boundaries. Exceptions get infinite weight.
        """
        automaton = ahocorasick.Automaton()
        lexicon = self._lexicon
        weights = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions, math.inf)}
        for term in sorted(weights, key=weights.get):
            if words := normalize_words(term):
                pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
                # The digit 1 normalizes to "i" but is also leetspeak for "l", so add both variants.
                for variant in (pattern.replace("l", "i"), pattern):
                    automaton.add_word(variant, (len(variant), weights[term], term))
        automaton.make_automaton()
        return automaton


def _select_candidate_terms(train_df: DataFrame, max_terms: int) -> list[Row]:
    """Return the top candidate toxic terms, each with its log-odds ``margin`` over the minimum.

    Terms are ranked by ``standing``, the margin normalized to one word form per document.
    Otherwise, a stem with several forms in a heavily duplicated text would outrank the term that
    makes the text toxic.
    """
    term_counts_type = pa.map_(pa.string(), pa.int32())
    extract_terms_udf = make_arrow_udf(
        train_df.sparkSession,
        lambda texts: pa.array(
            map(_extract_terms, texts.to_pylist()), term_counts_type
        ),
        "map<string, int>",
    )
    builder = ProjectionBuilder(train_df)
    terms = builder.let(extract_terms_udf(sanitized_text()))
    counts_df = checkpoint(
        aggregate(
            builder.frame.select("toxic", F.explode(terms).alias("term", "forms")),
            ["term"],
            "sum(if(toxic, forms, 0)) AS n_toxic",
            "sum(if(toxic, 0, forms)) AS n_other",
            "count_if(toxic) AS toxic_documents",
        )
    )
    total_toxic, total_other = counts_df.select(
        F.sum("n_toxic"), F.sum("n_other")
    ).first()
    if not total_toxic or not total_other:
        return []
    # The odds that an occurrence is in a toxic document are total_toxic : total_other for a
    # neutral term, and _LIFT times that for a toxic term.
    log_normalizer = math.log(
        (_LIFT * total_toxic + total_other) / (total_toxic + total_other)
    )
    log_likelihood_ratio = (
        F.col("n_toxic") * (math.log(_LIFT) - log_normalizer)
        - F.col("n_other") * log_normalizer
    )
    margin = log_likelihood_ratio + math.log(_PRIOR_ODDS / _MIN_ODDS)
    frequent_df = counts_df.filter(F.col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS)
    candidates_df = frequent_df.withColumn("margin", margin).filter("margin > 0")
    ranked_df = candidates_df.selectExpr(
        "term", "margin", "margin * toxic_documents / n_toxic AS standing"
    )
    return ranked_df.orderBy(F.desc("standing"), "term").take(max_terms)


def _extract_terms(text: str) -> list[tuple[str, int]]:
    """Return a text's words and stems, each with the number of distinct words it matches."""
    words = set(normalize_words(text))
    stems = [
        f"{word[:length]}*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    ]
    return list(Counter([*words, *stems]).items())


def _find_best_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the fewest classification errors, taking the median on ties."""
    error_counts = scored_df.select(
        *(
            F.count_if((F.col("density") >= threshold) != F.col("toxic"))
            for threshold in _THRESHOLDS
        )
    ).first()
    best_thresholds = [
        threshold
        for threshold, count in zip(_THRESHOLDS, error_counts)
        if count == min(error_counts)
    ]
    return best_thresholds[len(best_thresholds) // 2]
