"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from heliospark.folders import ScratchSpace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This removes a constant fraction of the nodes even on a long path, so the number of iterations
    grows with the logarithm of a component's size rather than with its diameter.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        edges_df = scratch.save(_normalise_edges(edges_df))
        merge_history = []
        for iteration in count():
            if edges_df.isEmpty():
                break
            merges_df = scratch.save(_merges(edges_df, seed=iteration))
            edges_df = scratch.save(
                _normalise_edges(
                    _relabel(_relabel(edges_df, "a", merges_df), "b", merges_df)
                )
            )
            merge_history.append(merges_df)

        labels_df = edges_df.toDF("node", "component")
        for merges_df in reversed(merge_history):
            labels_df = _relabel(merges_df, "component", labels_df)
        return materialize(labels_df)


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.where(col("a") != col("b")).distinct()


def _merges(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        struct(xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("low")
    )
    return endpoints_df.groupBy("node").agg(F.min("low")["node"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled_df = df.join(labels_df.toDF(node_col, "label"), node_col, "left")
    return labelled_df.withColumn(node_col, coalesce("label", node_col)).select(
        *df.columns
    )
