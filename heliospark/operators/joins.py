"""Join helpers for two cases that Spark plans poorly without hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that was grouped by the same ``keys``.

    By default Spark reuses the aggregate's partitioning for the join, which prevents it from
    splitting skewed partitions. An extra shuffle lets it replicate the small side to each split.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def join_without_broadcast(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two similarly sized tables that both grow with the fleet.

    Spark decides whether to broadcast from file size, which can be as low as 1-2 bytes per row.
    """
    return left_df.join(right_df.hint("merge"), list(keys), how)
