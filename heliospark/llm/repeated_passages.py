"""Remove repeated passages by compacting a word-level De Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. Edges
that occur more than once are merged into non-branching paths, so a passage becomes a single path
regardless of its length or frequency. Each path is located by its first edge and verified against
the source text. Segments that cannot contain a repeated edge are filtered out up front.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lead, lit, shiftright

from heliospark.folders import materialize
from heliospark.llm.corpus import Workspace, join_by_size
from heliospark.llm.removal import remove_spans
from heliospark.llm.stretches import CorpusBlocks, AnchoredWindows, find_shared_segments
from heliospark.llm.word_graph import POSITION_BITS, ShardGraph
from heliospark.operators.joins import join_aggregate


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    shard_bytes: int = 1 << 20,
    hash_bits: int = 64,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal
    removed spans) and ``kept`` (the remaining words, joined by single spaces, as UTF-8).

    All occurrences are removed, including repeats within a document, and duplicates are detected on
    the original input. Nothing is removed from null, empty or short texts. Rows with a null id are
    dropped, and duplicate ids keep the lexicographically smallest text. Other columns are ignored,
    and empty input returns no rows. ``shard_bytes`` and ``hash_bits`` only affect performance.
    """
    windows = AnchoredWindows(window, anchor=(window + 1) // 2, of_words=True)
    blocks = CorpusBlocks.of(docs)
    with Workspace(docs.sparkSession) as workspace:
        segments = _SourceSegments(
            find_shared_segments(blocks, windows, shard_bytes, workspace),
            window,
            hash_bits,
        )
        edges = workspace.save(segments.edges())
        paths = workspace.save(
            compact_paths(workspace.save(find_repeated_edges(edges)))
        )
        paths = _replicate_paths_per_shard(paths, edges).withColumn(
            "is_doubtful", lit(False)
        )
        matches = workspace.save(segments.verify(paths))

        # A hash collision makes a path's occurrences differ in text. Recheck such paths edge by edge.
        collision_flags = matches.groupBy("edge").agg(
            (count_distinct("words") > 1).alias("is_doubtful")
        )
        collisions = workspace.save(
            collision_flags.where("edge is not null and is_doubtful")
        )
        if collisions.isEmpty():
            spans = matches.where("words is null")
        else:
            paths = join_by_size(
                paths.drop("is_doubtful"), collisions, "edge", "left"
            ).fillna(False)
            matches = workspace.save(segments.verify(paths))
            spans = matches.where("words is null").unionByName(
                _find_repeated_windows(matches)
            )
        spans = materialize(spans.select("doc_id", "start", "end"))
    return remove_spans(blocks, spans, of_words=True).withColumnRenamed(
        "n_units", "n_words"
    )


def find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` with ``visits > 1``, its first position ``at`` and its ``forks`` flag.

    ``forks`` is true unless every occurrence is followed by the same ``next`` edge. Counts are
    already aggregated per shard, so only the partial counts from split shards need merging.
    """
    split_groups = edges.where("is_split").groupBy("edge", "is_split")
    split_totals = split_groups.agg(
        F.sum("visits").alias("visits"),
        F.min("at").alias("at"),
        (bool_or("forks") | (F.min("next") != F.max("next"))).alias("forks"),
    )
    return (
        edges.where("not is_split")
        .drop("next")
        .unionByName(split_totals)
        .where("visits > 1")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the ``length`` (in edges) of each maximal non-branching path.

    A non-branching edge is merged with its successor if it is the only predecessor, which holds
    when both have the same visit count. Their first occurrences are then adjacent too, so a single
    join finds all path endpoints, and each path ends at the first endpoint after its start.
    """
    edge_ends = edges.select(
        (col("at") + 1).alias("node"), "visits", "forks", lit(1).alias("in")
    )
    edge_starts = edges.withColumnRenamed("at", "node").withColumn("forks", lit(False))
    nodes = edge_ends.join(edge_starts, ["node", "visits", "forks"], "full")
    endpoints = nodes.where(col("in").isNull() | col("edge").isNull())
    shard_window = Window.partitionBy(shiftright("node", POSITION_BITS)).orderBy(
        "node", col("edge").isNotNull()
    )
    length = lead("node").over(shard_window) - col("node")
    paths = endpoints.select(
        "edge", length.alias("length"), col("node").alias("at"), "is_split"
    )
    return paths.where(col("edge").isNotNull())


def _replicate_paths_per_shard(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a copy of each path for every ``shard`` it occurs in."""
    split_paths = paths.where("is_split").select("edge", "length")
    replicated = join_by_size(edges.where("is_split"), split_paths, "edge", "inner")
    columns = shiftright("at", POSITION_BITS).alias("shard"), "edge", "length"
    return (
        paths.where("not is_split").select(*columns).union(replicated.select(*columns))
    )


def _find_repeated_windows(matches: DataFrame) -> DataFrame:
    windows = matches.where("doc_id is not null and words is not null")
    repeated = windows.groupBy("words").count().where("count > 1")
    return join_aggregate(windows, repeated, ["words"], "left_semi")


@dataclass(frozen=True)
class _SourceSegments:
    """The text segments that graph positions refer to; see ``ShardGraph``."""

    stretches: DataFrame
    window: int
    hash_bits: int

    def edges(self) -> DataFrame:
        build_graph = partial(ShardGraph, window=self.window, hash_bits=self.hash_bits)
        return self.stretches.groupBy("shard").applyInArrow(
            lambda shard: build_graph(shard).edges(),
            "edge long, visits long, at long, forks boolean, next long, is_split boolean",
        )

    def verify(self, paths: DataFrame) -> DataFrame:
        build_graph = partial(ShardGraph, window=self.window, hash_bits=self.hash_bits)
        cogrouped = self.stretches.groupBy("shard").cogroup(paths.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, shard_paths: build_graph(shard).verify(shard_paths),
            "doc_id long, start long, end long, edge long, words binary",
        )
