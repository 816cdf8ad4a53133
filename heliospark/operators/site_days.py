"""Readings aggregated to one row per site and day.

Reports are built on these aggregates. A site has at most one row per calendar day however often
it reports, so joins and windows by site are not affected by skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, try_divide

from heliospark.functions.times import day_of
from heliospark.functions.values import all_not_null

SITE_DAY_KEY = ["site_id", "day"]


def aggregate_daily_energy(readings: DataFrame) -> DataFrame:
    """Sum current-state readings into ``energy_wh`` per site and day, omitting all-null days."""
    grouped = readings.where(all_not_null("value")).groupBy(
        "site_id", day_of("date").alias("day")
    )
    return grouped.agg(F.sum("value").alias("energy_wh"))


def aggregate_hourly_energy(readings: DataFrame) -> DataFrame:
    """Sum readings into ``energy_wh`` per site, day and hour, omitting all-null hours."""
    grouped = readings.where(all_not_null("value")).groupBy(
        "site_id", day_of("date").alias("day"), hour("date").alias("hour_of_day")
    )
    return grouped.agg(F.sum("value").alias("energy_wh"))


def compute_daily_yield(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Join daily energy to ``sites`` and add ``site_yield``, in Wh per kW of rated capacity.

    Sites without a positive rated capacity are excluded.
    """
    site_days = aggregate_daily_energy(readings).join(
        sites.where(col("peak_kw") > 0), "site_id"
    )
    return site_days.withColumn("site_yield", try_divide("energy_wh", "peak_kw"))
