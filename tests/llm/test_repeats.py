"""Tests for repeated passage and byte removal against brute-force reference implementations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.llm import queries
from heliospark.llm.definitions import SUBSTRING_DEDUP_SQL
from heliospark.llm.repeated_bytes import (
    _find_cross_shard_repeats,
    remove_repeated_bytes,
)
from heliospark.llm.repeated_passages import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_edges,
)
from heliospark.llm.suffix_arrays import build_lcp_array, build_suffix_array
from heliospark.llm.word_graph import POSITION_BITS, ShardGraph
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    index_documents_by_id,
    create_documents_df,
    generate_rows_with_duplicates,
)


def reference_word_coverage(
    documents: dict[int, bytes], window: int
) -> dict[int, np.ndarray]:
    ngrams_by_doc = {
        doc_id: [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in zip(documents, map(bytes.split, documents.values()))
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    covered = {
        doc_id: np.zeros(len(text.split()), bool) for doc_id, text in documents.items()
    }
    for doc_id, ngrams in ngrams_by_doc.items():
        for start, ngram in enumerate(ngrams):
            covered[doc_id][start : start + window] |= counts[ngram] > 1
    return covered


def reference_byte_coverage(
    documents: dict[int, bytes], length: int
) -> dict[int, np.ndarray]:
    seen, covered = set(), {}
    for doc_id, text in documents.items():
        substrings = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        covered[doc_id] = np.zeros(len(text), bool)
        for start, substring in enumerate(substrings):
            if substring in seen:
                covered[doc_id][start : start + length] = True
        seen.update(substrings)
    return covered


def build_expected_row(
    doc_id: int, covered: np.ndarray, deduplicated_text: bytes
) -> tuple:
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    return (
        doc_id,
        len(covered),
        covered.sum(),
        list(zip(boundaries[::2], boundaries[1::2])),
        deduplicated_text,
    )


@pytest.mark.parametrize(
    ("window", "options"),
    [(35, {}), (8, {"shard_bytes": 2000, "hash_bits": 12}), (1, {})],
    ids=["production", "split shards and colliding hashes", "single words"],
)
def test_remove_repeated_passages_matches_brute_force(spark, window, options):
    rows = generate_rows_with_duplicates()
    documents = index_documents_by_id(rows)
    expected = [
        build_expected_row(
            i,
            repeat_mask,
            b" ".join(np.array(documents[i].split(), object)[~repeat_mask]),
        )
        for i, repeat_mask in reference_word_coverage(documents, window).items()
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, **options
    )
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(50, 1 << 19), (50, 2000), (7, 9000), (1, 9000)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, shard_bytes):
    rows = generate_rows_with_duplicates()
    documents = index_documents_by_id(rows)
    expected = [
        build_expected_row(
            i,
            repeat_mask,
            np.frombuffer(documents[i], np.uint8)[~repeat_mask].tobytes(),
        )
        for i, repeat_mask in reference_byte_coverage(documents, length).items()
    ]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), length, shard_bytes=shard_bytes
    )
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("block_bytes", [1 << 22, 4000])
def test_cross_shard_repeats_yield_one_span_per_later_occurrence(spark, block_bytes):
    passage = bytes(range(200, -1, -1))
    texts = {
        -1: passage,
        2: passage,
        3: passage + b"own ending",
        4: passage[:-1] + b"\xff",
    }
    rows = [(doc_id, 7, 7 + len(text), text) for doc_id, text in texts.items()]
    spans_df = spark.createDataFrame(
        rows, "doc_id long, start long, end long, undecided binary"
    )
    repeats_df = _find_cross_shard_repeats(spans_df, 50, block_bytes)
    assert collect_sorted_rows(repeats_df) == [(2, 7, 208), (3, 7, 208), (4, 7, 207)]


def test_duplicate_doc_id_keeps_lexicographically_smallest_text(spark):
    docs_df = create_documents_df(spark, [(1, "x y z"), (2, "x y z"), (2, "a b c")])
    for result in remove_repeated_passages(docs_df, 2), remove_repeated_bytes(
        docs_df, 3
    ):
        assert collect_sorted_rows(result.select("doc_id", "kept")) == [
            (1, b"x y z"),
            (2, b"a b c"),
        ]


@pytest.mark.parametrize("shards", [1, 4])
def test_compacted_paths_end_at_branch_nodes(spark, shards):
    texts = [b"a b c d e", b"a b c d e", b"x c d y", b"f f f"]
    segments = [
        {
            "shard": n % shards,
            "is_split": shards > 1,
            "doc_id": n,
            "start": 0,
            "text": text,
        }
        for n, text in enumerate(texts)
    ]
    graphs = (
        ShardGraph(pa.Table.from_pylist(segments[n::shards]), 1, 64)
        for n in range(shards)
    )
    edges_df = spark.createDataFrame(
        pa.concat_tables(graph.edges() for graph in graphs)
    )
    paths = collect_sorted_rows(
        compact_paths(find_repeated_edges(edges_df)).select("at", "length")
    )
    assert paths == [
        (0, 2),
        (2, 2),
        (4, 1),
        (14 if shards == 1 else 3 << POSITION_BITS, 1),
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=90).map(bytes), st.integers(1, 30)
)
def test_suffix_array_is_sorted_and_lcp_array_matches_brute_force(data, depth):
    suffix_array = build_suffix_array(data, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\x00") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(data))) and padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_substring_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )


def test_suffix_array_query_matches_brute_force(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    covered = reference_byte_coverage(index_documents_by_id(docs_df.collect()), 50)
    expected = [
        build_expected_row(i, repeat_mask, b"") for i, repeat_mask in covered.items()
    ]
    result = queries.suffix_array_dedup(spark, sample_dir).drop("kept_sha256")
    assert sorted(map(tuple, result.collect())) == [
        (*row[:3], len(row[3])) for row in expected
    ]
