"""LSH bucketing for tensored MinHash, without exploding to one row per hash table.

Each bucket key consists of a left and a right half-key. A document is shuffled once per left
half-key it shares with another, along with all its right half-keys, and the receiving task builds
the full keys. Only hot left half-keys, with too many members for one task, are exploded into full
keys and aggregated by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from heliospark.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs
from heliospark.llm.corpus import Workspace, hash_bucket, compute_num_groups
from heliospark.llm.minhash import HALF_BYTES
from heliospark.operators.joins import join_without_broadcast, join_aggregate

_MEMBER_COLUMNS = ["doc_id", "class", "place", "half", "is_hot", "rights"]


@dataclass(frozen=True)
class LshBuckets:
    """LSH candidates: one ``members`` row per document and left half-key that may need comparing."""

    members: DataFrame
    groups: int
    has_hot_halves: bool

    @classmethod
    def of(
        cls,
        signatures: DataFrame,
        num_halves: int,
        rows_per_task: int,
        workspace: Workspace,
    ) -> LshBuckets:
        """Build buckets with one ``class`` per document, at about ``rows_per_task`` rows per task."""
        half_keys = [
            xxhash64(
                lit(index), substring("signature", index * HALF_BYTES + 1, HALF_BYTES)
            )
            for index in range(2 * num_halves)
        ]
        left_keys = signatures.select(
            "doc_id", posexplode(array(half_keys[:num_halves])).alias("place", "half")
        )
        shared_keys = left_keys.groupBy("half").count().where("count > 1")
        shared_keys = shared_keys.select(
            "half", (col("count") > rows_per_task).alias("is_hot")
        )
        candidates = workspace.save(join_aggregate(left_keys, shared_keys, ["half"]))
        num_rows, num_hot_rows = candidates.agg(count("*"), count_if("is_hot")).first()

        right_keys = array(*map(F.hash, half_keys[num_halves:])).alias("rights")
        doc_keys = signatures.select("doc_id", col("doc_id").alias("class"), right_keys)
        num_groups = compute_num_groups(
            signatures.sparkSession, num_rows, rows_per_task
        )
        return cls(
            join_without_broadcast(candidates, doc_keys, ["doc_id"]),
            num_groups,
            num_hot_rows > 0,
        )

    def unsettled(self, seed: int, workspace: Workspace) -> LshBuckets:
        """Keep only the members of mixed buckets, which contain more than one class.

        ``size`` is the size of a member's largest mixed bucket. ``pivot`` holds the ``doc_id`` and
        ``class`` of the document with the lowest seeded hash (``draw``) across the member's mixed
        buckets. Any two members of a mixed bucket share at least one id in ``pools``.
        """
        priority = xxhash64("doc_id", lit(seed)).alias("draw")
        members = self.members.select(
            *_MEMBER_COLUMNS, struct(priority, "doc_id", "class").alias("pivot")
        )
        schema = StructType(
            [*members.schema, *StructType.fromDDL("size long, pools array<long>")]
        )
        non_hot = members.where("not is_hot").withColumn(
            "group", hash_bucket(self.groups, "half")
        )
        mixed_members = non_hot.groupBy("group").applyInArrow(
            lambda table: _find_mixed_pools_in_task(table), schema
        )
        if self.has_hot_halves:
            mixed_members = mixed_members.unionByName(
                _find_mixed_pools_by_key(members.where("is_hot"))
            )
        return replace(self, members=workspace.save(mixed_members))


def _find_mixed_pools_in_task(members: pa.Table) -> pa.Table:
    """Find the members of mixed buckets in memory, within a single task.

    Each pool is a connected component of overlapping mixed buckets with the same left half-key.
    """
    priorities = members["pivot"].combine_chunks().field("draw").to_numpy()
    members = members.drop_columns("group").take(np.argsort(priorities))
    left_keys = members["half"].to_numpy()
    classes = members["class"].to_numpy()
    right_keys = (
        members["rights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
    )
    keys = (left_keys[:, None] + right_keys).ravel()
    order = np.argsort(keys)
    row_indices, (bucket_starts, bucket_sizes) = order // right_keys.shape[
        1
    ], find_runs(mark_run_starts(keys[order]))
    min_class, max_class = (
        ufunc.reduceat(classes[row_indices], bucket_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    row_indices, bucket_sizes = (
        row_indices[np.repeat(min_class != max_class, bucket_sizes)],
        bucket_sizes[min_class != max_class],
    )

    def propagate_min_labels(labels: np.ndarray) -> np.ndarray:
        new_labels = labels.copy()
        bucket_mins = np.minimum.reduceat(
            labels[row_indices], lengths_to_offsets(bucket_sizes)[:-1]
        )
        np.minimum.at(new_labels, row_indices, np.repeat(bucket_mins, bucket_sizes))
        return new_labels

    roots = pivots = propagate_min_labels(np.arange(len(members)))
    while ((parents := propagate_min_labels(roots)) != roots).any():
        roots = parents[parents]
    max_bucket_sizes = np.zeros(len(members), np.int64)
    np.maximum.at(max_bucket_sizes, row_indices, np.repeat(bucket_sizes, bucket_sizes))

    in_mixed_bucket = max_bucket_sizes > 0
    pools = (left_keys + members["doc_id"].to_numpy()[roots])[
        in_mixed_bucket, None
    ].tolist()
    return (
        members.filter(in_mixed_bucket)
        .drop_columns("pivot")
        .append_column("pivot", members["pivot"].take(pivots[in_mixed_bucket]))
        .append_column("size", pa.array(max_bucket_sizes[in_mixed_bucket]))
        .append_column("pools", pa.array(pools, pa.list_(pa.int64())))
    )


def _find_mixed_pools_by_key(members: DataFrame) -> DataFrame:
    """Find the members of mixed buckets with a Spark aggregation. Each pool is a single bucket."""
    exploded = members.select("half", explode("rights").alias("right"), "pivot")
    buckets = exploded.groupBy("half", "right").agg(
        count("*").alias("size"),
        F.min("pivot").alias("pivot"),
        (F.min("pivot.class") != F.max("pivot.class")).alias("is_mixed"),
    )
    doc_keys = exploded.select("half", "right", "pivot.doc_id")
    mixed_members = join_aggregate(
        doc_keys, buckets.where("is_mixed"), ["half", "right"]
    )
    member_stats = mixed_members.groupBy("doc_id", "half").agg(
        F.min("pivot").alias("pivot"),
        F.max("size").alias("size"),
        collect_list(xxhash64("half", "right")).alias("pools"),
    )
    return join_without_broadcast(
        members.drop("pivot"), member_stats, ["doc_id", "half"]
    )
