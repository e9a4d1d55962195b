"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes. So of the tokens ending at a given byte, exactly one is compatible
with the last token of the preceding prefix. A table of these last tokens, one per byte, holds the
encoding of every prefix. Appending bytes only extends the table, and an edit leaves all earlier
entries unchanged.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property, partial
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetloom.llm.tasks import (
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    list_lengths,
)
from jetloom.llm.words import sanitized_text
from jetloom.llm.worksheet import ProjectionBuilder
from jetloom.storage.paths import SharedPath

# Pre-tokenization pattern used to train the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The public tokenizers treat them as unassigned, and
# so group them with symbols. The first character class is a fast path that skips most alphabets.
_NEWER_LETTER = re.compile(
    r"[^\x00-\u0557](?<=["
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    r"])"
)

_NUM_BYTE_TOKENS = 256
_MAX_CACHE_BYTES = 96 * 1024**2
_CACHE_ENTRY_BYTES = 160


class Vocabulary:
    """Tokens in rank order: the 256 single bytes, followed by merges of two earlier tokens."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        if sorted(tokens[:_NUM_BYTE_TOKENS]) != [
            bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)
        ]:
            raise ValueError("a vocabulary must begin with the 256 single bytes")
        self.tokens, self.pattern = list(tokens), pattern
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        ids = {token: rank for rank, token in enumerate(tokens[:_NUM_BYTE_TOKENS])}
        for rank, token in enumerate(tokens[_NUM_BYTE_TOKENS:], _NUM_BYTE_TOKENS):
            splits = (
                (ids.get(token[:i]), ids.get(token[i:])) for i in range(1, len(token))
            )
            merge_pair = next(
                (pair for pair in splits if None not in pair and self.may_adjoin(pair)),
                None,
            )
            if merge_pair is None:
                raise ValueError(f"token {rank} is not a merge of two earlier tokens")
            ids[token], self._merged[merge_pair], self._halves[rank] = (
                rank,
                rank,
                merge_pair,
            )

    def may_adjoin(self, pair: tuple[int, int]) -> bool:
        """Return whether a token pair is the BPE encoding of its concatenated bytes.

        Merges along the token boundary are undone in reverse order. No merge across the boundary
        may take priority over the one just undone; ties go to the leftmost merge.
        """
        (left, right), rank_limit = pair, len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file, with a base64 token and its rank on each line.

    A path without a scheme is local to the driver. Executors do not need access to it.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    lines = (
        line.split() for line in SharedPath(spark, uri).read_text().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count from 0 without gaps")
    return Vocabulary([tokens[rank] for rank in range(len(tokens))], pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text, without special tokens.

    Each match of the vocabulary's pattern is encoded independently, in linear time. A null or empty
    text has no tokens. Encoding is per row with no shuffle, so ids and duplicates have no effect
    and an empty input produces an empty output. An existing ``token_ids`` column is overwritten.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, _Encoder(vocabulary).encode, "array<int>"
    )
    builder = ProjectionBuilder(docs)
    return builder.finish(token_ids=builder.let(encode_udf(sanitized_text())))


def encode_incremental(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally encode appended or edited texts, recomputing only around the changes.

    Adds ``token_ids`` as ``encode`` does, ``prefix_table`` (the text and the last token of each of
    its byte prefixes) and ``n_computed`` (the number of entries that were not reused). Update
    ``text`` in the result and pass it in again. A row with no ``prefix_table`` is fully encoded.
    """
    table_type = "struct<text:string,last_tokens:array<int>>"
    has_prefix_table = ("prefix_table", table_type) in docs.dtypes
    previous = (
        F.col("prefix_table") if has_prefix_table else F.lit(None).cast(table_type)
    )
    update_udf = make_arrow_udf(
        docs.sparkSession,
        _Encoder(vocabulary).revise,
        "token_ids array<int>, last_tokens array<int>, n_computed bigint",
    )
    builder = ProjectionBuilder(docs)
    updated = builder.let(
        update_udf(sanitized_text(), previous["text"], previous["last_tokens"])
    )
    return builder.finish(
        token_ids=updated["token_ids"],
        prefix_table=F.struct(sanitized_text(), updated["last_tokens"]).cast(
            table_type
        ),
        n_computed=updated["n_computed"],
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    decode_batch = partial(_join_tokens, pa.array(vocabulary.tokens, pa.binary()))
    builder = ProjectionBuilder(df)
    decoded = make_arrow_udf(df.sparkSession, decode_batch, "binary")(
        F.col("token_ids")
    )
    return builder.finish(decoded=builder.let(decoded))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task rather than two."""
    encoder = _Encoder(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return to_struct_array(token_ids=ids, decoded=_join_tokens(tokens, ids))

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, round_trip, "token_ids array<int>, decoded binary"
    )
    builder = ProjectionBuilder(docs)
    result = builder.let(round_trip_udf(sanitized_text()))
    return builder.finish(token_ids=result["token_ids"], decoded=result["decoded"])


def _join_tokens(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    joined = pc.binary_join(
        to_list_array(tokens.take(masked_ids), list_lengths(lists)), b""
    )
    return pc.if_else(lists.is_valid(), joined, None)


class _BoundedCache(dict):
    """A memoization cache that is cleared whenever its estimated size exceeds the memory limit."""

    def __init__(self, func: Callable):
        self._function, self._bytes = func, 0

    def __missing__(self, key: Hashable):
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 8 * len(key)
        self[key] = value = self._function(key)
        return value


class _Encoder:
    """A per-task encoder. Its automaton and caches are initialized lazily inside the task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._longest = max(self._sizes)
        self._pattern = regex.compile(vocabulary.pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_piece = self._piece_ids.__getitem__
        packed = [
            b"".join(map(encode_piece, self._pieces(text)))
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(p) // 4 for p in packed]
        )

    def revise(
        self, texts: pa.Array, old_texts: pa.Array, old_tables: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), old_texts.to_pylist(), old_tables.to_pylist())
        updated = [
            self._revise(text, old_text or "", table or [])
            for text, old_text, table in rows
        ]
        list_type = pa.list_(pa.int32())
        return to_struct_array(
            token_ids=pa.array(
                [self._walk_back(table) for table, _ in updated], list_type
            ),
            last_tokens=pa.array([table for table, _ in updated], list_type),
            n_computed=pa.array([n_computed for _, n_computed in updated], pa.int64()),
        )

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize a text, classifying letters and digits according to Unicode 16.0."""
        if text.isascii() or not _NEWER_LETTER.search(text):
            return self._pattern.findall(text)
        masked = _NEWER_LETTER.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Complete a piece's prefix table in place, given the entries for its leading bytes."""
        is_valid_pair = self._may_adjoin
        n_filled = len(last_tokens)
        matches = self._automaton.iter(
            piece.decode("latin-1"), max(0, n_filled - self._longest)
        )
        for end, (token, size) in matches:
            if end == n_filled and (
                size > end or is_valid_pair[last_tokens[end - size], token]
            ):
                last_tokens.append(token)
                n_filled += 1
        return last_tokens

    def _walk_back(self, last_tokens: list[int]) -> list[int]:
        ids = []
        end = len(last_tokens)
        sizes = self._sizes
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= sizes[token]
        return ids[::-1]

    def _revise(
        self, text: str, old_text: str, old_table: list[int]
    ) -> tuple[list[int], int]:
        """Return the updated prefix table and the number of newly computed entries.

        Each piece reuses entries from the old piece at the same offset from the text's start or end.
        """
        new_bytes = text.encode()
        old_bytes = old_text.encode()
        old_ends = dict(self._piece_bounds(old_text))
        table = []
        n_computed = 0
        for start, end in self._piece_bounds(text):
            piece, reused = new_bytes[start:end], []
            for offset in (start, start + len(old_bytes) - len(new_bytes)):
                prefix_len = len(
                    os.path.commonprefix(
                        [piece, old_bytes[offset : old_ends.get(offset, offset)]]
                    )
                )
                reused = max(reused, old_table[offset : offset + prefix_len], key=len)
            n_computed += len(piece) - len(reused)
            table += (
                reused if len(reused) == len(piece) else self._extend(reused, piece)
            )
        return table, n_computed

    def _piece_bounds(self, text: str) -> pairwise:
        sizes = (len(piece.encode()) for piece in self._pieces(text))
        return pairwise(accumulate(sizes, initial=0))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self._vocabulary.tokens):
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_adjoin(self) -> _BoundedCache:
        return _BoundedCache(self._vocabulary.may_adjoin)

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        return _BoundedCache(
            lambda piece: array(
                "i", self._walk_back(self._extend([], piece.encode()))
            ).tobytes()
        )
