"""Queries that run the operators on a folder of tables with production parameters."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from heliospark.llm import byte_bpe
from heliospark.llm.corpus import batch_function, in_fold, text_bytes
from heliospark.llm.decontamination import find_benchmark_items
from heliospark.llm.exact_duplicates import find_exact_duplicates
from heliospark.llm.language_model import score_documents
from heliospark.llm.minhash import MinHash
from heliospark.llm.near_duplicates import find_near_duplicates
from heliospark.llm.repeated_bytes import remove_repeated_bytes
from heliospark.llm.repeated_passages import remove_repeated_passages
from heliospark.llm.sharding import assign_hilbert_shards
from heliospark.llm.token_counts import count_tokens
from heliospark.llm.toxicity import score_toxicity, train_toxicity

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks_path)
    hash_ids_udf = batch_function(spark, lambda: _hash_token_ids, "string")
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_ids_udf(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with one fifth of the labels held out, then score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    scores = score_documents(
        read_table(spark, folder, "documents"), trains=~in_fold(2, 7)
    )
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select("doc_id", (~col("trains")).alias("held_out"), *metric_cols)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates using a Jaccard threshold of 0.8 on word bigrams."""
    minhash = MinHash(shingle_words=2, threshold=0.8)
    return find_near_duplicates(read_table(spark, folder, "documents"), minhash)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and summarize each document."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and summarize each document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    features = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        features, ["lang", "source", "size"], shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the benchmark items in each document, allowing an edit rate of up to 20%."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.edits").alias("fewest_edits"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
