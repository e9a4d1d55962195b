"""Vectorized linear-chain conditional random field (CRF) for labelling words in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jetloom.llm.tasks import lengths_to_offsets

NOT_A_LETTER = r"[^\p{L}\p{M}]+"
FEATURE_HASH_BITS = 17

_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (4, 5)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Lexicon(NamedTuple):
    """Frequent words, each with a class ID for the set of languages in which it is frequent."""

    words: pa.Array
    classes: np.ndarray


class Features(NamedTuple):
    """Hashed features for a batch of words, computed once per distinct word.

    Attributes:
        distinct: each word's index into the distinct words.
        has_letter: whether each distinct word contains a letter.
        sizes: character count of each distinct word, including its two boundary markers.
        of_characters: per n-gram length, the feature index of the n-gram starting at each character.
        of_words: per affix and lexicon feature, the feature index for each distinct word.
    """

    distinct: np.ndarray
    has_letter: np.ndarray
    sizes: np.ndarray
    of_characters: list[np.ndarray]
    of_words: list[np.ndarray]


def extract_features(words: pa.Array, lexicon: Lexicon) -> Features:
    """Extract hashed features from each word's lowercased letters. Index 0 marks a missing feature."""
    encoded = words.dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), NOT_A_LETTER, ""
    )
    delimited = "<" + "><".join(letters.to_pylist()) + ">"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    sizes = pc.utf8_length(letters).to_numpy() + 2
    offsets = lengths_to_offsets(sizes)
    remaining_chars = np.repeat(offsets[1:], sizes) - np.arange(len(code_points))

    char_features = []
    word_features = []
    hashes = np.zeros_like(code_points)
    for length in range(1, max(_AFFIX_LENGTHS) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, 1 - length)
        ) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            char_features.append(
                _to_feature_indices(hashes) * (remaining_chars >= length)
            )
        if length in _AFFIX_LENGTHS:
            for starts in (offsets[:-1], np.maximum(offsets[1:] - length, 0)):
                word_features.append(
                    _to_feature_indices(hashes[starts]) * (sizes >= length)
                )
    lexicon_ids = pc.index_in(letters, lexicon.words).fill_null(-1).to_numpy()
    for ids in (lexicon_ids, ~np.append(lexicon.classes, 0)[lexicon_ids]):
        word_features.append(
            _to_feature_indices(ids.astype(np.uint32) * _HASH_MULTIPLIER)
            * (lexicon_ids >= 0)
        )
    has_letter = pc.match_substring_regex(letters, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return Features(
        encoded.indices.to_numpy(), has_letter, sizes, char_features, word_features
    )


def compute_emission_scores(features: Features, weights: np.ndarray) -> np.ndarray:
    """Return each word's label scores, shifted to a maximum of 0. Words without letters get all 0s."""
    char_scores = sum(
        weights.take(indices, axis=0) for indices in features.of_characters
    )
    scores = np.add.reduceat(char_scores, lengths_to_offsets(features.sizes)[:-1])
    scores += sum(weights.take(indices, axis=0) for indices in features.of_words)
    scores = (scores - scores.max(axis=1, keepdims=True)) * features.has_letter[:, None]
    return scores.take(features.distinct, axis=0)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected label transition counts.

    ``scores`` holds concatenated sequences of the given ``lengths``. They are packed in time-major
    order (all first words, then all second words) so each step is vectorized across sequences.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, lengths)
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores)
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(transitions)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current step's slices for the sequences active at ``step``."""
        prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    forward = emissions / (emissions @ ones)
    later_steps = range(1, len(step_offsets) - 1)
    for prev, curr in map(get_step_slices, later_steps):
        unnormalized = (forward[prev] @ exp_transitions) * emissions[curr]
        np.divide(unnormalized, unnormalized @ ones, out=forward[curr])

    marginals = forward.copy()
    predicted = forward @ exp_transitions
    ratios = np.zeros_like(forward)
    for prev, curr in map(get_step_slices, reversed(later_steps)):
        ratios[prev] = ratio = marginals[curr] / predicted[prev]
        marginals[prev] *= ratio @ exp_transitions.T
    marginals /= marginals @ ones
    return marginals.take(packed_indices, axis=0), exp_transitions * (
        forward.T @ ratios
    )


def compute_gradients(
    features: Features,
    labels: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients: observed minus expected feature counts."""
    marginals, expected_transitions = forward_backward(
        compute_emission_scores(features, weights), lengths, transitions
    )
    one_hot = np.eye(len(transitions), dtype=weights.dtype)[labels]
    has_next = np.delete(np.arange(len(labels)), lengths_to_offsets(lengths)[1:] - 1)
    observed_transitions = one_hot[has_next].T @ one_hot[has_next + 1]

    errors = _sum_by_group(features.distinct, one_hot - marginals, len(features.sizes))
    errors *= features.has_letter[:, None]
    char_errors = np.repeat(errors, features.sizes, axis=0)
    feature_indices = np.concatenate(features.of_characters + features.of_words)
    values = [char_errors] * len(features.of_characters) + [errors] * len(
        features.of_words
    )
    weight_gradients = _sum_by_group(
        feature_indices, np.concatenate(values), len(weights)
    )
    weight_gradients[0] = 0
    return weight_gradients, observed_transitions - expected_transitions


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - FEATURE_HASH_BITS)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    columns = [np.bincount(groups, column, n_groups) for column in rows.T]
    return np.stack(columns, axis=1, dtype=rows.dtype)
