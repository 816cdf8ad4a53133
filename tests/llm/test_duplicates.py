"""Test exact and near-duplicate detection against brute-force implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heliospark.llm import golomb, queries
from heliospark.llm.definitions import EXACT_DEDUP_SQL, NEAR_DEDUP_SQL
from heliospark.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from heliospark.llm.minhash import MinHash
from heliospark.llm.near_duplicates import PartitionSizes, find_near_duplicates
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    index_documents_by_id,
    apply_random_edits,
    create_documents_df,
    generate_text,
    generate_rows_with_duplicates,
)


@given(st.sets(st.integers(0, 2**40), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_encoded_bits_per_fingerprint_are_close_to_entropy():
    fingerprints = np.unique(
        np.random.default_rng(0).integers(10_000 << 10, size=10_000)
    )
    assert 8 * len(golomb.encode(fingerprints)) / len(fingerprints) < 11.7


@pytest.mark.parametrize("false_suspects", [0.001, 5.0])
def test_exact_duplicates_match_brute_force(spark, either_join, false_suspects):
    rows = generate_rows_with_duplicates()
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        ids_by_text[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), false_suspects=false_suspects
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_keeps_one_copy_of_duplicate_rows(spark):
    rows = [
        (1, "a  b"),
        (1, "a  b"),
        (2, "a b"),
        (2, "other"),
        (3, "a\nb"),
        (None, "a b"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.fillna(0).collect()) == [
        (0, "a b"),
        rows[0],
        rows[3],
    ]


def reference_duplicate_clusters(
    documents: dict[int, bytes], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in documents.items():
        words = text.lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(clusters[i]), i == min(clusters[i])) for i in shingles
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(5, PartitionSizes()), (2, PartitionSizes(members=12, crowd=3, tile_weight=4000))],
    ids=["production", "hot halves, many pivots and small tiles"],
)
def test_near_duplicates_match_brute_force(spark, width, sizes):
    rng = random.Random(1)
    edit_chain = [generate_text(rng, 400)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 7))
    rows = [
        *generate_rows_with_duplicates(),
        *zip(rng.sample(range(1000, 1016), 16), edit_chain),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(width), sizes
    )
    assert sorted(map(tuple, result_df.collect())) == reference_duplicate_clusters(
        index_documents_by_id(rows), width
    )


def test_jaccard_threshold_is_inclusive_and_exact(spark, either_join):
    words = [f"w{i}" for i in range(1000)]
    texts = (
        words[:5],
        words[:4],
        words[100:200],
        words[100:180],
        words[300:400],
        words[300:379],
    )
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    result_df = find_near_duplicates(docs_df, MinHash(shingle_words=1)).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    words_by_pair = [
        [f"{pair_id}-{word_id}" for word_id in range(100)] for pair_id in range(500)
    ]
    texts = [
        " ".join(words[span]).encode()
        for words in words_by_pair
        for span in (np.s_[:90], np.s_[10:])
    ]
    signatures = b"".join(minhash.sign(pa.array(texts)).field("signature").to_pylist())
    first, second = (
        np.frombuffer(signatures, np.uint16).reshape(500, 2, -1).swapaxes(0, 1)
    )
    agreement = (first == second).mean(axis=1)
    assert (minhash.hashes, minhash.halves**2) == (120, 400)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 120) ** 0.5, rel=0.15)


def test_exact_dedup_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), EXACT_DEDUP_SQL, sample_dir
    )


def test_near_dedup_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_dedup(spark, sample_dir), NEAR_DEDUP_SQL, sample_dir
    )
