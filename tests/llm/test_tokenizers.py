"""Tests for the BPE encoder and token counter against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heliospark.llm import byte_bpe, queries
from heliospark.llm.memo import MemoCache
from heliospark.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import create_documents_df, generate_rows_with_duplicates

BYTE_RANKS_PATH = queries.get_tokenizer_path(queries.BYTE_RANKS)
WORD_TOKENIZER_PATH = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
TOKEN_BOUNDARY_FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "1",
    "é",
    "the",
    "aaaa",
    "!",
    "\x85",
    "日本",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TOKEN_BOUNDARY_FRAGMENTS), max_size=60).map(
    "".join
) | st.text(st.characters(max_codepoint=0x52F))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = byte_bpe.read_ranks(BYTE_RANKS_PATH)
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tiny_leaves() -> list[byte_bpe.TreeEncoder]:
    ranks = byte_bpe.read_ranks(BYTE_RANKS_PATH)
    return [
        byte_bpe.TreeEncoder(ranks, size, piece_leaf_size=size) for size in (1, 3, 8)
    ]


@pytest.fixture(scope="module")
def word_count():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(
        json.loads(Path(WORD_TOKENIZER_PATH).read_text(encoding="utf-8"))
    )


@settings(max_examples=400, deadline=None)
@given(text=TEXT_STRATEGY)
def test_chunk_boundaries_do_not_affect_token_ids(library, tiny_leaves, text):
    for encoder in tiny_leaves:
        assert np.frombuffer(
            encoder.encode(text), "<u4"
        ).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("lead", ["", " x"])
@pytest.mark.parametrize("unit", ["a", "ha", "abc", " ", "\n", ".", "日"])
def test_long_repeats_across_chunk_boundaries_match_tiktoken(
    library, tiny_leaves, lead, unit
):
    text = lead + unit * 3001
    ids = np.frombuffer(tiny_leaves[-1].encode(text), "<u4")
    assert ids.tolist() == library.encode_ordinary(text)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, library):
    rows = generate_rows_with_duplicates()
    result = byte_bpe.round_trip(
        create_documents_df(spark, rows), BYTE_RANKS_PATH, leaf_size=7
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, library):
    rows = [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64],)]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), BYTE_RANKS_PATH
    )
    expected = [None] * 4 + [b"", library.decode_bytes([64])]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_invalid_utf8_bytes_are_replaced(spark, library, word_count):
    docs_df = spark.sql("select cast(x'61ff62' as string) as text")
    row = count_tokens(
        byte_bpe.encode(docs_df, BYTE_RANKS_PATH), WORD_TOKENIZER_PATH
    ).first()
    assert row.token_ids == library.encode_ordinary("a�b")
    assert row.n_tokens == word_count("a�b")


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.bpe_round_trip(spark, sample_dir)
        .join(docs_df, "doc_id", "full")
        .collect()
    )
    for row in rows:
        ids = np.array(library.encode_ordinary(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


@settings(max_examples=400, deadline=None)
@given(text=TEXT_STRATEGY | st.text())
def test_token_counts_match_reference_tokenizer(counter, word_count, text):
    assert counter.count(text.encode()) == word_count(text)


def test_edge_case_token_counts_match_reference_tokenizer(spark, word_count):
    rows = generate_rows_with_duplicates()
    result = count_tokens(
        create_documents_df(spark, rows), WORD_TOKENIZER_PATH
    ).collect()
    assert len(result) == len(rows)
    assert [row.n_tokens for row in result] == [word_count(row.text) for row in result]


def test_token_count_query_flags_texts_exceeding_context_length(
    spark, sample_dir, word_count
):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    for row in (
        queries.token_counts(spark, sample_dir)
        .join(docs_df, "doc_id", "full")
        .collect()
    ):
        count = word_count(row.text)
        assert row[1:4] == (len(row.text.encode()), count, count > 2048)


def test_rejects_tokenizer_without_end_of_word_suffix(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            create_documents_df(spark, []),
            queries.get_tokenizer_path("byte_bpe_50k.json"),
        )


def test_memo_cache_stays_within_capacity():
    cache = MemoCache(str.upper, capacity=3)
    assert [cache[letter] for letter in "abcdea"] == list("ABCDEA") and len(cache) <= 3
