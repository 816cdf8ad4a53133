"""End-to-end pipeline tests on a corpus with a case for each stage. Toxic texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from heliospark.llm import queries
from tests.llm.corpora import apply_random_edits, create_documents_df, generate_text

QUERIES = [
    queries.bpe_round_trip,
    queries.toxicity_scores,
    queries.lm_scores,
    queries.near_dedup,
    queries.token_counts,
    queries.substring_dedup,
    queries.exact_dedup,
    queries.suffix_array_dedup,
    queries.hilbert_sharding,
    queries.decontamination,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, rows: list, labels: list, items: list) -> str:
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'en' as lang", "string(null) as source"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(4)
    benchmark_item = generate_text(rng, 40)
    clean_rows = [(i, generate_text(rng, 200)) for i in range(100)] + [
        (100, None),
        (None, "no id"),
    ]
    dropped_by_stage = {
        "toxicity": [
            (i, f"{generate_text(rng, 30)} you blockhead") for i in range(200, 240)
        ],
        "exact_dedup": [
            (300, clean_rows[0][1].replace(" ", "\n ")),
            (301, ""),
            clean_rows[1],
        ],
        "near_dedup": [
            (400, apply_random_edits(rng, clean_rows[2][1], 2)),
            (401, clean_rows[3][1].title()),
        ],
        "decontamination": [
            (
                500,
                f"{generate_text(rng, 90)} {apply_random_edits(rng, benchmark_item, 3)}",
            )
        ],
        "tokenization": [],
    }
    rows = clean_rows + sum(dropped_by_stage.values(), [])
    labels = [(i, 0) for i in range(80)] + [(i, 1) for i in range(200, 230)]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs_df = queries.read_table(spark, data_dir, "documents")
    columns = docs_df.columns
    remaining_ids = [doc_id for doc_id, _ in rows]
    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id, _ in dropped_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
            remaining_ids
        ), name

    assert all(row.round_trips for row in docs_df.collect())
    assert corpus_pipeline.run(spark, data_dir).exceptAll(docs_df).isEmpty()


@pytest.fixture(scope="module")
def long_texts_dir(spark, tmp_path_factory) -> str:
    long_text = generate_text(random.Random(5), 250_000)
    texts = [long_text, f"{long_text} and more", "a" * 500_000, "to and fro " * 50_000]
    data_dir = tmp_path_factory.mktemp("long")
    return write_tables(
        spark, data_dir, list(enumerate(texts)), [(0, 0)], [(1, "to and fro " * 9)]
    )


@pytest.mark.parametrize("query", QUERIES[:-1], ids=lambda query: query.__name__)
def test_returns_one_row_per_large_document(spark, long_texts_dir, query):
    assert sorted(row.doc_id for row in query(spark, long_texts_dir).collect()) == [
        0,
        1,
        2,
        3,
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
