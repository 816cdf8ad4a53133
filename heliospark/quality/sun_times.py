"""Clock offset checks for forecast sunrise and sunset times and for site loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, median

from heliospark.functions.times import QUARTER_HOUR, add_seconds, day_of, hours_between
from heliospark.functions.values import all_not_null
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.operators.weather import compute_sun_envelope


def audit_sun_envelope(daily_forecasts: DataFrame) -> DataFrame:
    """Compute daylight hours per site-day in both local time (as in the combined table) and UTC.

    A snapshot applies the UTC offset at pull time to all of its days. Around a DST change, a day
    therefore has two offsets, and its earliest sunrise and latest sunset are an hour too far apart.
    """
    group_keys = ["site_id", "forecast_date"]
    sun_times_by_offset = (
        daily_forecasts.where(all_not_null("forecast_date"))
        .groupBy(*group_keys, "timezone_offset")
        .agg(F.min("sunrise").alias("rise"), F.max("sunset").alias("set"))
    )
    seconds_to_utc = -col("timezone_offset").cast("bigint")
    utc_sunrise, utc_sunset = (
        add_seconds(col(name), seconds_to_utc) for name in ("rise", "set")
    )
    return sun_times_by_offset.groupBy(*group_keys).agg(
        F.min("rise").alias("sunrise"),
        F.max("set").alias("sunset"),
        hours_between(F.min("rise"), F.max("set")).alias("daylight"),
        count("timezone_offset").alias("offsets"),
        hours_between(F.min(utc_sunrise), F.max(utc_sunset)).alias("true_daylight"),
    )


def estimate_clock_offsets(
    energy: DataFrame,
    daily_forecasts: DataFrame,
    min_days: int = 7,
    threshold_hours: float = 0.75,
) -> DataFrame:
    """Estimate the hours by which the midpoint of each site's daily production period lags solar noon.

    Roof orientation shifts peak output but barely affects when output starts and ends. An offset
    near a whole hour therefore suggests a logger in the wrong time zone or a missed DST change.
    Taking the median across days limits the effect of days truncated by an outage.
    """
    production_bounds = (
        energy.where(col("value") > 0)
        .groupBy("site_id", day_of("date").alias("day"))
        .agg(
            F.min("date").alias("first"),
            (F.max("date") + lit(QUARTER_HOUR)).alias("last"),
        )
    )
    sunrise_offset = hours_between(col("sunrise"), col("first"))
    sunset_offset = hours_between(col("sunset"), col("last"))
    return (
        production_bounds.join(
            compute_sun_envelope(daily_forecasts, "day").where(
                all_not_null("sunrise", "sunset")
            ),
            SITE_DAY_KEY,
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("days"),
            median((sunrise_offset + sunset_offset) / 2).alias("offset_hours"),
        )
        .where(col("days") >= min_days)
        .withColumn("is_suspect", F.abs("offset_hours") > threshold_hours)
    )
