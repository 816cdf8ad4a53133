"""Approximate aggregations with known error bounds, using fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from heliospark.functions.times import day_of, month_of
from heliospark.functions.values import all_not_null, zero_if_null

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_power_quantiles(
    power_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of the fleet's positive power readings by month and hour of day."""
    estimates = percentile_approx(
        "watts", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    by_month_hour = power_df.where(col("watts") > 0).groupBy(
        month_of("time_recorded").alias("month"),
        hour("time_recorded").alias("hour_of_day"),
    )
    quantile_cols = (
        estimates[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return by_month_hour.agg(count("*").alias("readings"), *quantile_cols)


def estimate_distinct_readings(
    staged_df: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count fetched rows and estimate distinct readings, per load day and overall.

    The default precision has a standard error below one percent. The overall estimate is computed
    by merging the daily HyperLogLog sketches.
    """
    sketch = hll_sketch_agg(xxhash64("site_id", "date"), precision_bits)
    daily_df = (
        staged_df.where(all_not_null("date", "value"))
        .groupBy(day_of("as_of").alias("day"))
        .agg(count("*").alias("fetched_rows"), sketch.alias("sketch"))
    )
    overall_df = daily_df.agg(
        lit("all").alias("period"),
        zero_if_null(F.sum("fetched_rows")).alias("fetched_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    periods_df = daily_df.withColumn("period", col("day").cast("string")).drop("day")
    return periods_df.unionByName(overall_df).select(
        "period",
        "fetched_rows",
        hll_sketch_estimate("sketch").alias("distinct_readings"),
    )


def find_heavy_hitter_sites(
    staged_df: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return the sites whose estimated share of the staged rows is at least ``min_share``.

    The frequent-items sketch has a per-site count error below 0.05 percent of the total row count.
    """
    top_k = math.ceil(2 / min_share)
    summary_df = staged_df.agg(
        expr(f"approx_top_k(site_id, {top_k}, {max(top_k, 10_000)})").alias("top"),
        count("*").alias("total_rows"),
    )
    sites_df = summary_df.select(
        inline("top").alias("site_id", "estimated_rows"), "total_rows"
    )
    return sites_df.where(col("estimated_rows") >= min_share * col("total_rows"))
