"""Tests for Hilbert curve indexing, shard assignment and data skipping."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col, length, lit, substring, when

from heliospark.llm import queries
from heliospark.llm.sharding import (
    compute_hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_rows_with_duplicates


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{i}" for i in range(dimensions)]
    cells_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=dimensions)), axes
    )
    indexed_df = compute_hilbert_index(
        cells_df.withColumn("cell", array(*axes)), axes, bits
    )
    sorted_rows = indexed_df.sort("curve").collect()
    assert [row.curve for row in sorted_rows] == list(range(1 << bits * dimensions))
    assert {
        sum(abs(x - y) for x, y in zip(a.cell, b.cell))
        for a, b in pairwise(sorted_rows)
    } == {1}


@pytest.mark.parametrize("shards", [7, 500])
def test_assigns_all_edge_case_rows_to_balanced_shards(spark, shards):
    rows = generate_rows_with_duplicates()
    clustering_columns = {
        "size": length("text"),
        "source": when(col("doc_id") % 3 == 0, "hot").otherwise(
            substring("text", 1, 2)
        ),
        "day": when(col("doc_id") > 0, lit(datetime.date(2024, 1, 1))),
        "score": when(col("doc_id") > 0, float("nan")).otherwise(col("doc_id") / 7),
    }
    docs_df = create_documents_df(spark, rows).withColumns(clustering_columns)
    sharded_rows = assign_hilbert_shards(
        docs_df, [*clustering_columns, "curve"], shards, bits=4
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert_shards_balanced_and_contiguous(sharded_rows, shards)


def test_selective_filter_on_either_column_skips_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, rng.expovariate(1), f"s{rng.randrange(1000):03}") for i in range(4000)]
    docs_df = spark.createDataFrame(rows, "doc_id long, quality double, source string")
    sharded_df = assign_hilbert_shards(docs_df, ["quality", "source"], 64)
    resharded_df = assign_hilbert_shards(
        docs_df.repartition(7), ["quality", "source"], 64
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(resharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    bounds = compute_shard_bounds(written_df, ["quality", "source"]).collect()
    assert sum(shard.n_rows for shard in bounds) == len(rows)
    assert sum(shard.min_quality <= 1 <= shard.max_quality for shard in bounds) <= 16
    assert sum(shard.min_source <= "s333" <= shard.max_source for shard in bounds) <= 16


def test_sharding_query_produces_sixteen_balanced_shards(spark, sample_dir):
    rows = queries.hilbert_sharding(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    assert_shards_balanced_and_contiguous(rows, 16)
