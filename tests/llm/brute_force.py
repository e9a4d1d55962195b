"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from jetloom.llm.bpe import SPLIT_PATTERN
from jetloom.llm.queries import RANK_FILE

WHITE_SPACE = " \t\n\v\f\r"
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def get_rank_file_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)


@cache
def tokenizer() -> tiktoken.Encoding:
    lines = map(str.split, Path(get_rank_file_path()).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    }


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {id(c): c for c in components.values()}.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}


def group_near_duplicates(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    similar_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return find_connected_components(
        ids, [(ids[left], ids[right]) for left, right in similar_pairs]
    )


def find_base_licenses(text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min((start for start, _ in matches), default=None),
        "last_word": max((start for start, _ in matches), default=None),
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def remove_shared_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    first_doc_by_line, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            key = lower_ascii(line.strip(WHITE_SPACE))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        result[doc_id] = text and "\n".join(retained_lines)
    return result


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    capped_targets = {}
    while uncapped := [
        source
        for source in sizes
        if source not in capped_targets and weights.get(source)
    ]:
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped
        )
        targets = {source: budget_per_weight * weights[source] for source in uncapped}
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return dict.fromkeys(sizes, 0) | capped_targets | targets
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return dict.fromkeys(sizes, 0) | capped_targets
