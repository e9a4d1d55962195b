from __future__ import annotations

import random
from hashlib import sha256
from itertools import batched

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from jetloom.frames import create_local_df
from jetloom.llm import bpe, queries
from tests.comparing import get_query_plan, collect_rows
from tests.llm.brute_force import get_rank_file_path, tokenizer
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, read_column

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(spark, get_rank_file_path())


def generate_random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    fragments = [
        *"aaeethns  \n\t'019.-éя漢😀\xa0\x1c\u0301",
        "'s",
        "'ll",
        "ing",
        "  ",
        "the",
        "===",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def test_token_round_trip_matches_tiktoken(spark, corpus):
    expected = []
    for doc_id, text in sorted(read_column(corpus, "documents", "text").items()):
        token_ids = tokenizer().encode_ordinary(text or "")
        hash_inputs = [",".join(map(str, token_ids)).encode(), (text or "").encode()]
        expected.append(
            [
                doc_id,
                len(token_ids),
                *(sha256(value).hexdigest() for value in hash_inputs),
            ]
        )
    result_df = queries.token_round_trip(spark, corpus)
    assert [list(row.values()) for row in collect_rows(result_df, "doc_id")] == expected
    assert "Exchange" not in get_query_plan(result_df)


def test_encode_matches_tiktoken_on_random_texts(spark, vocabulary):
    texts = generate_random_texts(0, 3000)
    encoded = collect_by_doc_id(
        bpe.encode(documents(spark, texts), vocabulary), "token_ids"
    )
    assert encoded == dict(enumerate(map(tokenizer().encode_ordinary, texts)))


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark):
    # These merges apply only if a character is in the same pre-token as the preceding "a" or "1".
    tokens = [
        *SINGLE_BYTES,
        *(prefix + byte for prefix in (b"a", b"1") for byte in SINGLE_BYTES),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "few", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        "".join(f"a{char} 1{char} " for char in batch)
        for batch in batched(assigned_chars, 500)
    ]
    encoded = collect_by_doc_id(
        bpe.encode(documents(spark, texts), bpe.Vocabulary(tokens)), "token_ids"
    )
    assert [
        i
        for i, text in enumerate(texts)
        if encoded[i] != reference.encode_ordinary(text)
    ] == []


def test_overlapping_merges_apply_left_to_right(spark):
    tokens = [*SINGLE_BYTES, b"aa", b"ab", b"aaa", b"ba", b"aaaa", b"abab", b"baa"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "few", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        f"{number:b}"[1:].translate({48: "a", 49: "b"}) for number in range(2, 2048)
    ]
    encoded = collect_by_doc_id(
        bpe.encode(documents(spark, texts), bpe.Vocabulary(tokens, ".+")), "token_ids"
    )
    assert encoded == dict(enumerate(map(reference.encode_ordinary, texts)))


def test_incremental_encoding_matches_full_encoding_after_edits(spark, vocabulary):
    docs_df = documents(spark, [None, *generate_random_texts(1, 600)]).withColumn(
        "prefix_table", F.lit("own")
    )
    initial_df = bpe.encode_incremental(docs_df, vocabulary)
    edited_text = F.expr(
        "overlay(text, substr('e \\'s  é', doc_id % 7), doc_id % 70 + 1, doc_id % 4)"
    )
    updated_df = bpe.encode_incremental(
        initial_df.withColumn("text", edited_text), vocabulary
    )
    for row in initial_df.collect() + updated_df.collect():
        assert row.token_ids == tokenizer().encode_ordinary(row.text or "")


@pytest.mark.parametrize(
    ("text", "change"),
    [
        (generate_text(0, 2000), "concat(text, ' more')"),
        (generate_text(0, 2000), "overlay(text, 'new', 5000, 1)"),
        ("ab" * 3000, "concat(text, 'bba')"),
    ],
    ids=["append", "edit", "append to a long word"],
)
def test_incremental_encoding_recomputes_only_bytes_near_edit(
    spark, vocabulary, text, change
):
    initial_df = bpe.encode_incremental(documents(spark, [text]), vocabulary)
    updated_row = bpe.encode_incremental(
        initial_df.withColumn("text", F.expr(change)), vocabulary
    ).first()
    assert initial_df.first().n_computed == len(text)
    assert 0 < updated_row.n_computed < 20
    assert updated_row.token_ids == tokenizer().encode_ordinary(updated_row.text)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [
        tokenizer().encode_ordinary("déjà"),
        [],
        None,
        [1, None],
        [-1],
        [10**6],
    ]
    df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    expected = ["déjà".encode(), b"", None, None, None, None]
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("tokens", [SINGLE_BYTES[1:], [*SINGLE_BYTES, b"abc"]])
def test_vocabulary_rejects_missing_bytes_and_unreachable_tokens(tokens):
    with pytest.raises(ValueError):
        bpe.Vocabulary(tokens)
