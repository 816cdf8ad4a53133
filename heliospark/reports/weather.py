"""Join production and weather data for reports and model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, lower, trim

from heliospark.folders import materialize
from heliospark.functions.times import add_seconds, day_of
from heliospark.functions.values import (
    all_not_null,
    null_if_empty,
    round_to_int,
    zero_if_null,
)
from heliospark.operators.medians import exact_median
from heliospark.operators.site_days import (
    SITE_DAY_KEY,
    aggregate_daily_energy,
    compute_daily_yield,
)
from heliospark.operators.snapshots import get_latest_snapshot
from heliospark.operators.weather import Histories, daylight_hours, compute_sun_envelope
from heliospark.reports.production import aggregate_daily_production


def normalize_phrase(phrase: Column) -> Column:
    """Lowercase and trim a forecast phrase, defaulting to ``unknown`` if null or empty."""
    return coalesce(null_if_empty(trim(lower(phrase))), lit("unknown"))


def join_daily_production_weather(log_df: DataFrame, histories: Histories) -> DataFrame:
    """Return one row of weather and logged energy per site-day covered by both providers."""
    forecasts_df = (
        get_latest_snapshot(histories.five_day, "the_date")
        .groupBy("site_id", col("the_date").alias("day"))
        .agg(
            round_to_int(F.min("min_temp")).alias("min_temp"),
            round_to_int(F.max("max_temp")).alias("max_temp"),
            F.min("day_phrase").alias("day_phrase"),
            bool_or("day_precip").alias("day_precip"),
        )
    )
    weather_df = forecasts_df.join(
        compute_sun_envelope(histories.daily, "day"), SITE_DAY_KEY
    )
    return weather_df.join(
        aggregate_daily_production(log_df), SITE_DAY_KEY, "left"
    ).select(
        *SITE_DAY_KEY,
        "min_temp",
        "max_temp",
        "day_phrase",
        "day_precip",
        daylight_hours().alias("daylight"),
        "energy_wh",
        zero_if_null(col("readings")).alias("readings"),
    )


def get_day_ahead_snapshots(daily_df: DataFrame) -> DataFrame:
    """Return each site-day's latest daily snapshot issued before that day began in local time."""
    issue_date = day_of(add_seconds(col("time_recorded"), col("timezone_offset")))
    eligible_df = daily_df.where(issue_date < col("forecast_date"))
    return get_latest_snapshot(eligible_df, "forecast_date").withColumnRenamed(
        "forecast_date", "day"
    )


def build_day_ahead_features(values_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each site-day's energy to its day-ahead forecast, avoiding look-ahead bias."""
    mean_cols = (
        avg(name).alias(name) for name in ("cloud_pct", "max_temp", "rain", "snow")
    )
    forecasts_df = (
        get_day_ahead_snapshots(daily_df)
        .groupBy(*SITE_DAY_KEY, "time_recorded")
        .agg(*mean_cols)
    )
    return aggregate_daily_energy(values_df).join(forecasts_df, SITE_DAY_KEY, "left")


def get_latest_cloud_cover(daily_df: DataFrame) -> DataFrame:
    """Return ``cloud_pct`` from each site-day's latest snapshot, excluding nulls."""
    latest_df = get_latest_snapshot(daily_df, "forecast_date").withColumnRenamed(
        "forecast_date", "day"
    )
    cloud_cover_df = latest_df.groupBy(*SITE_DAY_KEY).agg(
        avg("cloud_pct").alias("cloud_pct")
    )
    return cloud_cover_df.where(all_not_null("cloud_pct"))


def aggregate_yield_by_day_phrase(
    values_df: DataFrame, five_day_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Compute the mean and median site-day yield for each forecast phrase."""
    phrases_df = get_latest_snapshot(five_day_df, "the_date").select(
        "site_id",
        col("the_date").alias("day"),
        normalize_phrase(col("day_phrase")).alias("phrase"),
    )
    site_days_df = compute_daily_yield(values_df, sites_df).join(
        phrases_df.distinct(), SITE_DAY_KEY
    )
    yields_df = materialize(site_days_df.select("phrase", "site_yield"))
    means_df = yields_df.groupBy("phrase").agg(avg("site_yield").alias("mean_yield"))
    return means_df.join(
        exact_median(yields_df, ["phrase"], "site_yield"), "phrase"
    ).select(
        "phrase",
        col("group_size").alias("site_days"),
        "mean_yield",
        col("median").alias("median_yield"),
    )
