"""Tests for the toxicity classifier on held-out rows, using synthetic insults and misspellings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from heliospark.llm import queries
from heliospark.llm.corpus import in_fold
from heliospark.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_text,
    generate_rows_with_duplicates,
)

INSULTS = ["blockhead", "nincompoop", "dunderhead"]
MISSPELLED_INSULTS = ["blokhead", "NINCOMPOOOP", "dunderh3ad", "blockheads!"]


def generate_text_with_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(f"{generate_text(rng, 15)} {rng.choice(words)}" for _ in range(5))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 80) if i % 4 else generate_text_with_words(rng, INSULTS))
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (4, 0),
        (1000, 0),
        (9999, 1),
    ]
    labels_df = spark.createDataFrame(
        label_rows + edge_case_labels, "doc_id long, toxic int"
    )
    return (
        create_documents_df(spark, [*rows, rows[0], (1000, None), (None, "nameless")]),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_detects_unseen_misspellings(spark, model):
    rng = random.Random(1)
    rows = [
        (i, generate_text_with_words(rng, [f"{word} {word}"]))
        for i, word in enumerate(MISSPELLED_INSULTS)
    ]
    rows += [(i, generate_text(rng, i)) for i in range(10, 60)]
    docs_df = create_documents_df(spark, rows)
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == list(range(10, 60))


def test_edge_case_scores_are_non_toxic_and_depend_only_on_text(spark, model):
    rows = generate_rows_with_duplicates()
    scored = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score < 0.5 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {t or "" for _, t in rows}
    )


def test_training_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    config = TrainingConfig(sample_rows=100, sample_bytes=40_000)
    first, second = (
        train_toxicity(docs_df.repartition(n), labels_df, config) for n in (1, 5)
    )
    assert len(first.embeddings) and np.array_equal(first.embeddings, second.embeddings)


def test_toxic_near_duplicates_do_not_make_benign_words_score_as_toxic():
    rng = random.Random(2)
    benign_text = generate_text(rng, 300, vocabulary=10**7)
    toxic_texts = [generate_text_with_words(rng, INSULTS) for _ in range(50)]
    toxic_texts += [
        f"{apply_random_edits(rng, benign_text, 2)} {INSULTS[0]}" for _ in range(300)
    ]
    texts = [
        text.encode()
        for text in toxic_texts + [generate_text(rng, 80) for _ in range(300)]
    ]
    model = fit(texts, np.repeat([1, 0], [len(toxic_texts), 300]), TrainingConfig())
    eval_texts = pa.array(
        [benign_text.encode(), generate_text_with_words(rng, INSULTS).encode()]
    )
    assert [score >= 0.5 for score in model.score_batch(eval_texts).to_pylist()] == [
        False,
        True,
    ]


def test_model_trained_without_labels_drops_no_documents(labelled):
    docs_df, labels_df = labelled
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, labels_df.limit(0))).count()
        == docs_df.count()
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(
        collect_sorted_rows(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = (
        collect_sorted_rows(queries.toxicity_scores(spark, str(path)))
        for path in (sample_dir, tmp_path)
    )
    assert next(scores) == next(scores)
