"""Test benchmark item search against a reference edit distance. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heliospark.llm import queries
from heliospark.llm.decontamination import drop_contaminated, find_benchmark_items
from heliospark.llm.edit_search import ItemIndex, MatchTolerance, find_closest_passage
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_text,
    generate_rows_with_duplicates,
)


def reference_closest_match(item_words: list, doc_words: list) -> tuple[int, int]:
    prev_row = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        row = [i]
        for j, doc_word in enumerate(doc_words):
            row.append(
                min(
                    prev_row[j] + (doc_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row), prev_row.index(min(prev_row))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_vector_search_matches_reference_edit_distance(item_words, doc_words):
    assert find_closest_passage(item_words, doc_words) == reference_closest_match(
        item_words, doc_words
    )


@pytest.mark.parametrize(
    ("share", "least_recall"), [(0, 1), (0.1, 0.995), (0.2, 0.99), (0.3, 0)]
)
def test_search_meets_recall_target_without_false_positives(share, least_recall):
    rng = random.Random(2)
    items = [generate_text(rng, rng.choice([*range(3, 70), 150])) for _ in range(600)]
    passages = [
        apply_random_edits(rng, item, int(share * len(item.split()))) for item in items
    ]
    texts = [
        f"{generate_text(rng, n % 20)} {p} {generate_text(rng, n % 7)}"
        for n, p in enumerate(passages)
    ]
    index = ItemIndex(
        range(len(items)), [item.encode() for item in items], MatchTolerance()
    )
    results = index.search(pa.array([text.encode() for text in texts])).to_pylist()
    for item_id, matches in enumerate(results):
        item_words = items[item_id].split()
        edits, end = reference_closest_match(item_words, texts[item_id].split())
        expected = [{"item_id": item_id, "edits": edits, "end_word": end}] * (
            5 * edits <= len(item_words)
        )
        assert matches in (expected, [])
    assert sum(map(len, results)) >= least_recall * len(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_injected_items_among_edge_case_rows(spark, block_bytes):
    rng = random.Random(3)
    first_item = generate_text(rng, 30)
    second_item = generate_text(rng, 20)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, second_item),
        (3, None),
        (4, "?!"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    words = first_item.split()
    contaminated_rows = [
        (1001, first_item.upper().replace(" ", ",\n")),
        (
            1002,
            f"{generate_text(rng, 20_000)} {' '.join(words[:10] + words[12:])}. {second_item}",
        ),
    ]
    split_item_rows = [(1003, " ".join(words[:15])), (1003, " ".join(words[15:]))]
    docs_df = create_documents_df(
        spark, [*generate_rows_with_duplicates(), *split_item_rows, *contaminated_rows]
    )

    result = find_benchmark_items(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    matches_by_doc = {
        row.doc_id: set(map(tuple, row.matches)) for row in result if row.matches
    }
    assert matches_by_doc == {
        1001: {(1, 0, 30)},
        1002: {(1, 2, 20_028), (2, 0, 20_048), (None, 0, 20_048)},
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(result) - 2 == docs_df.count() - 2
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_query_finds_all_verbatim_items(spark, sample_dir):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    docs_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.decontamination(spark, sample_dir)
        .join(docs_df, "doc_id", "full")
        .collect()
    )
    for row in rows:
        verbatim_ids = {str(item.item_id) for item in items if item.text in row.text}
        assert verbatim_ids <= set(row["items"].split(","))
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 10
