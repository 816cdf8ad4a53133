"""Pipeline that filters raw documents and tokenizes them for training.

Each stage takes a session, the previous stage's output, and the folder containing the ``labels``
and ``benchmark`` tables. Filter stages preserve the input schema. Null text is treated as an empty
string, and empty input produces empty output. Rows with a null ``doc_id`` are filtered on their
text, but pass through the two deduplication stages, which select rows by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from heliospark.folders import ScratchSpace, materialize
from heliospark.llm import byte_bpe
from heliospark.llm.corpus import text_bytes
from heliospark.llm.decontamination import drop_contaminated
from heliospark.llm.exact_duplicates import drop_exact_duplicates
from heliospark.llm.minhash import MinHash
from heliospark.llm.near_duplicates import drop_near_duplicates
from heliospark.llm.queries import BYTE_RANKS, read_table, get_tokenizer_path
from heliospark.llm.toxicity import drop_toxic, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document predicted toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with at most 20% of its words edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and a decode round-trip flag."""
    return byte_bpe.round_trip(docs, get_tokenizer_path(BYTE_RANKS)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
