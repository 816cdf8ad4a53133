"""Cluster near-duplicate documents using tensored MinHash LSH buckets.

Exact duplicates are first reduced to one representative. Each document is then compared with one
pivot from its buckets, which merges a group of near duplicates into one class at linear cost. The
remaining cross-class pairs are checked in size-bounded tiles, so no candidate is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from heliospark.folders import materialize
from heliospark.llm.buckets import LshBuckets
from heliospark.llm.corpus import (
    Workspace,
    batch_function,
    hash_bucket,
    join_by_size,
    select_doc_texts,
    exclude_ids,
)
from heliospark.llm.minhash import MinHash
from heliospark.operators.components import connected_components
from heliospark.operators.joins import join_aggregate

# Added to each document's shingle count when sizing tiles, to also bound documents per tile.
_DOCUMENT_WEIGHT = 500
_ID_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. These affect performance, not results.

    Attributes:
        members: Approximate number of bucket members per task.
        crowd: Buckets larger than this get extra pivot rounds while those keep finding matches.
        tile_weight: Approximate number of shingles on each side of a tile.
    """

    members: int = 50_000
    crowd: int = 64
    tile_weight: int = 250_000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Each text is represented by its set of ASCII-lowercased word shingles; a text shorter than the
    shingle width is a single shingle. Two documents are linked if their exact Jaccard similarity
    meets the threshold. Null texts and texts without words are never linked. Rows with a null id
    are dropped, and duplicate ids resolve to the text with the lowest SHA-256. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its component) and ``kept`` (true for the document with that id).
    """
    texts = select_doc_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    signature_udf = batch_function(
        docs.sparkSession,
        lambda: minhash.sign,
        "struct<n_shingles: long, signature: binary>",
    )
    with Workspace(docs.sparkSession) as workspace:
        signatures = texts.select(
            "doc_id", "digest", signature_udf(col("text")).alias("signed")
        )
        signatures = signatures.groupBy("doc_id").agg(
            F.min(struct("digest", "signed")).alias("of")
        )
        signatures = workspace.save(
            signatures.select("doc_id", "of.digest", "of.signed.*")
        )
        distinct = signatures.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "signature"
        )
        distinct = workspace.save(distinct.agg(F.min("doc_id").alias("doc_id")))

        groups = _DuplicateLinker(minhash, sizes, distinct, workspace).groups(texts)
        min_ids = groups.groupBy("group").agg(F.min("doc_id").alias("lowest"))
        components = distinct.join(
            join_aggregate(groups, min_ids, ["group"]), "doc_id", "left"
        )
        components = components.select(
            "digest", coalesce("lowest", "doc_id").alias("lowest")
        )
        component_id = coalesce("lowest", "doc_id")
        return materialize(
            signatures.join(components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of documents kept by ``find_near_duplicates``, plus rows with a null id."""
    return exclude_ids(
        docs, find_near_duplicates(docs, minhash).where("not kept").select("doc_id")
    )


@dataclass(frozen=True)
class _DuplicateLinker:
    """Clusters distinct texts. Documents in the same ``class`` are known to be connected."""

    minhash: MinHash
    sizes: PartitionSizes
    distinct: DataFrame
    work: Workspace

    def groups(self, texts: DataFrame) -> DataFrame:
        """Return the connected component (``group``) of every document that shares a bucket."""
        workspace = self.work
        size_threshold = self.sizes.crowd
        buckets = LshBuckets.of(
            self.distinct, self.minhash.halves, self.sizes.members, workspace
        )
        buckets = buckets.unsettled(0, workspace)
        classes = workspace.save(buckets.members.select("doc_id", "class").distinct())
        texts = workspace.save(self._texts_of(classes, texts))
        edges = []
        for seed in count(1):
            pairs = workspace.save(
                _build_pivot_pairs(buckets.members, size_threshold if edges else 1)
            )
            if (n_pairs := pairs.count()) <= size_threshold and edges:
                break
            edges.append(
                workspace.save(self._confirm(_build_pivot_cells(pairs), texts))
            )
            mapping = workspace.save(
                edges[-1].groupBy("a").agg(F.min("b")).toDF("class", "target")
            )
            classes = workspace.save(_remap_classes(classes, mapping))
            buckets = replace(
                buckets, members=_remap_classes(buckets.members, mapping)
            ).unsettled(seed, workspace)
            if 10 * mapping.count() <= n_pairs:
                break
        if not buckets.members.isEmpty():
            edges.append(
                workspace.save(self._confirm(self._tile_cells(buckets.members), texts))
            )

        components = connected_components(
            _to_class_edges(reduce(DataFrame.union, edges), classes)
        )
        return workspace.save(
            _remap_classes(classes, components.toDF("class", "target")).toDF(
                "doc_id", "group"
            )
        )

    def _texts_of(self, selected: DataFrame, texts: DataFrame) -> DataFrame:
        selected = join_by_size(self.distinct, selected, "doc_id", "left_semi")
        selected = self.work.save(
            selected.select("doc_id", col("digest").alias("wanted"))
        )
        joined = join_by_size(texts.drop("digest"), selected, "doc_id", "inner")
        return joined.where(unhex(sha2("text", 256)) == col("wanted")).select(
            "doc_id", "text"
        )

    def _tile_cells(self, unresolved: DataFrame) -> DataFrame:
        """Partition each pool into blocks and find candidates in each tile (a pair of blocks).

        The class with the largest weight gets its own blocks, which need not be compared with each
        other.
        """
        tile_weight = self.sizes.tile_weight
        members = unresolved.join(self.distinct.drop("digest"), "doc_id")
        members = self.work.save(
            members.withColumn("pool", explode("pools")).drop("rights")
        )
        weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
        class_weights = members.groupBy("pool", "class").agg(weight)
        layouts = class_weights.groupBy("pool").agg(
            F.max(struct("weight", "class"))["class"].alias("main"),
            ceil(F.max("weight") / tile_weight).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "other_blocks"
            ),
        )
        is_main = col("class") == col("main")
        n_other_blocks = col("other_blocks")
        block = when(
            is_main, n_other_blocks + hash_bucket(col("main_blocks"), "doc_id")
        )
        n_tiles = when(is_main, n_other_blocks).otherwise(
            n_other_blocks + col("main_blocks")
        )
        replicated = join_aggregate(members, layouts, ["pool"]).select(
            "*",
            block.otherwise(hash_bucket(n_other_blocks, "doc_id")).alias("block"),
            explode(sequence(lit(0), n_tiles - 1)).alias("meets"),
        )
        member = struct(
            *("doc_id", "class", "place", "n_shingles", "signature"),
            (col("block") <= col("meets")).alias("is_row"),
            (col("block") >= col("meets")).alias("is_column"),
        )
        tile_id = xxhash64("pool", least("block", "meets"), greatest("block", "meets"))
        result_type = pa.struct(
            {"doc_id": pa.int64(), "class": pa.int64(), "partners": _ID_LIST_TYPE}
        )
        return _apply_per_cell(
            replicated.withColumn("cell", tile_id),
            member,
            self.minhash.screen,
            result_type,
        )

    def _confirm(self, cells: DataFrame, texts: DataFrame) -> DataFrame:
        member = struct("doc_id", "class", "partners", "text")
        edge_type = pa.struct({"a": pa.int64(), "b": pa.int64()})
        with_texts = cells.join(texts.hint("merge"), "doc_id")
        return _apply_per_cell(
            with_texts, member, self.minhash.confirm, edge_type
        ).drop("cell")


def _build_pivot_pairs(unresolved: DataFrame, size_threshold: int) -> DataFrame:
    """Pair each document in a bucket above ``size_threshold`` with one pivot of another class."""
    eligible = unresolved.where(col("size") > size_threshold).groupBy("doc_id", "class")
    return eligible.agg(F.min("pivot").alias("pivot")).where("class != pivot.class")


def _build_pivot_cells(pairs: DataFrame) -> DataFrame:
    document = struct("doc_id", "class", array("pivot.doc_id").alias("partners"))
    pivot = struct(
        "pivot.doc_id", "pivot.class", array().cast("array<long>").alias("partners")
    )
    return pairs.select(col("doc_id").alias("cell"), inline(array(document, pivot)))


def _to_class_edges(edges: DataFrame, classes: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_by_size(
            edges, classes.toDF(endpoint, f"of_{endpoint}"), endpoint, "inner"
        )
    return edges.select("of_a", "of_b").toDF("a", "b")


def _remap_classes(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each ``class`` listed in ``mapping`` with its ``target``."""
    joined = join_by_size(df, mapping, "class", "left")
    return joined.withColumn("class", coalesce("target", "class")).select(df.columns)


def _apply_per_cell(
    df: DataFrame,
    member: Column,
    kernel: Callable[[list[dict]], list],
    result_type: pa.StructType,
) -> DataFrame:
    """Apply ``kernel`` to each size-bounded ``cell`` group, batching small cells together."""
    list_type = pa.list_(result_type)

    def process_cells(cells: pa.Array) -> pa.Array:
        return pa.array([kernel(cell.as_py()) for cell in cells], list_type)

    cell_udf = batch_function(
        df.sparkSession, lambda: process_cells, from_arrow_type(list_type)
    )
    cells = df.groupBy("cell").agg(collect_list(member).alias("members"))
    return cells.select("cell", inline(cell_udf(col("members"))))
