"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, median

from heliospark.functions.values import magnitude_bucket


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` and ``group_size``. Keys and values must not be null.

    Spark's ``median`` buffers a group's values in memory. This function instead uses a histogram
    to find the buckets containing the median, then sorts only their distinct values.
    ``df`` is scanned twice.
    """
    bucketed_df = df.select(
        *keys, value_col, magnitude_bucket(col(value_col)).alias("bucket")
    )
    histogram_df = bucketed_df.groupBy(*keys, "bucket").count()
    counts_df = histogram_df.withColumns(
        {"group_size": F.sum("count").over(Window.partitionBy(*keys)), "below": lit(0)}
    )
    median_buckets_df = _filter_median_ranks(counts_df, keys, "bucket").drop("count")
    candidates_df = (
        bucketed_df.join(median_buckets_df, [*keys, "bucket"])
        .groupBy(*median_buckets_df.columns, value_col)
        .count()
    )
    middle_values = _filter_median_ranks(
        candidates_df, [*keys, "bucket"], value_col
    ).groupBy(*keys, "group_size")
    return middle_values.agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, is_large: Column | None
) -> DataFrame:
    """Add the ``median`` and ``group_size`` of each row's group.

    Only groups whose rows satisfy ``is_large`` use the more expensive ``exact_median``.
    """
    group_window = Window.partitionBy(*keys)
    window_exprs = {
        "median": median(value_col).over(group_window),
        "group_size": count("*").over(group_window),
    }
    if is_large is None:
        return df.withColumns(window_exprs)
    large_df = df.where(is_large)
    large_with_median_df = large_df.join(
        exact_median(large_df, keys, value_col), list(keys)
    )
    return (
        df.where(~is_large).withColumns(window_exprs).unionByName(large_with_median_df)
    )


def _filter_median_ranks(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add the preceding row count to ``below`` and keep the entries that cover a median rank."""
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(order_col))
    ranked_df = counts_df.withColumn(
        "below", col("below") + cumulative_count - col("count")
    )
    count_below = col("below")
    group_size = col("group_size")
    return ranked_df.where(
        (2 * count_below <= group_size)
        & (2 * (count_below + col("count")) >= group_size)
    )
