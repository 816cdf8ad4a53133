"""Site-level production reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    median,
    struct,
    unix_date,
    when,
)

from heliospark.functions.times import day_of, month_of
from heliospark.functions.values import all_not_null, zero_if_null
from heliospark.operators.production_log import READING_KEY, current_readings
from heliospark.operators.site_days import (
    aggregate_daily_energy,
    aggregate_hourly_energy,
)


def aggregate_daily_production(production_log: DataFrame) -> DataFrame:
    """Aggregate energy per site and day, using the latest version of each logged reading."""
    output_time = when(col("production") > 0, col("production_time"))
    by_site_day = current_readings(production_log).groupBy(
        "site_id", day_of("production_time").alias("day")
    )
    return by_site_day.agg(
        F.sum("production").alias("energy_wh"),
        count("*").alias("readings"),
        F.max("production").alias("peak_wh"),
        F.min(output_time).alias("first_output"),
        F.max(output_time).alias("last_output"),
    )


def compute_production_as_of(production_log: DataFrame) -> DataFrame:
    """Compute each site's total production as of the end of each of its load dates.

    Uses a running sum of per-reading deltas to avoid recomputing the state of the log for every
    load date.
    """
    end_of_day_readings = production_log.groupBy(
        *READING_KEY, day_of("time_inserted").alias("load_date")
    ).agg(
        F.max(struct("time_inserted", "production"))["production"].alias("production")
    )
    previous_production = lag("production").over(
        Window.partitionBy(*READING_KEY).orderBy("load_date")
    )
    daily_deltas = (
        end_of_day_readings.withColumn("before", previous_production)
        .groupBy("site_id", "load_date")
        .agg(
            count_if(col("before").isNull()).alias("new_readings"),
            F.sum(col("production") - zero_if_null(col("before"))).alias("added_wh"),
            F.max("production_time").alias("newest"),
        )
    )
    cumulative_window = Window.partitionBy("site_id").orderBy("load_date")
    return daily_deltas.select(
        "site_id",
        "load_date",
        F.sum("new_readings").over(cumulative_window).alias("readings"),
        F.sum("added_wh").over(cumulative_window).alias("total_wh"),
        F.max("newest").over(cumulative_window).alias("high_water_mark"),
    )


def compute_rolling_production(energy: DataFrame) -> DataFrame:
    """Compute trailing and month-to-date energy. Windows span calendar days, even those without data."""
    calendar_window = Window.partitionBy("site_id").orderBy(unix_date("day"))
    month_to_date_window = Window.partitionBy("site_id", month_of("day")).orderBy("day")
    energy_sum = F.sum("energy_wh")
    return aggregate_daily_energy(energy).withColumns(
        {
            "last_7_days_wh": energy_sum.over(calendar_window.rangeBetween(-6, 0)),
            "last_30_days_wh": energy_sum.over(calendar_window.rangeBetween(-29, 0)),
            "days_in_30": count("*").over(calendar_window.rangeBetween(-29, 0)),
            "month_to_date_wh": energy_sum.over(month_to_date_window),
            "previous_day_wh": energy_sum.over(calendar_window.rangeBetween(-1, -1)),
        }
    )


def compute_hourly_profile(energy: DataFrame) -> DataFrame:
    """Compute each site's hourly energy profile by month. Each median covers at most 31 values."""
    by_site_month_hour = aggregate_hourly_energy(energy).groupBy(
        "site_id", month_of("day").alias("month"), "hour_of_day"
    )
    return by_site_month_hour.agg(
        count("*").alias("days"),
        avg("energy_wh").alias("mean_wh"),
        median("energy_wh").alias("median_wh"),
        F.max("energy_wh").alias("max_wh"),
    )


def daily_peak_power(power: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site-day's peak power, when it first occurred and its ratio to rated capacity."""
    peak_sort_key = struct(-col("watts"), "time_recorded")
    daily_peaks = (
        power.where(all_not_null("watts"))
        .groupBy("site_id", day_of("time_recorded").alias("day"))
        .agg(
            F.max("watts").alias("peak_watts"),
            F.min(peak_sort_key)["time_recorded"].alias("peak_time"),
            count("*").alias("readings"),
            avg("watts").alias("mean_watts"),
        )
    )
    capacity_ratio = when(
        col("peak_kw") > 0, col("peak_watts") / (1000 * col("peak_kw"))
    )
    return daily_peaks.join(sites, "site_id", "left").select(
        *daily_peaks.columns, capacity_ratio.alias("share_of_rating")
    )
