"""Entry points that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliospark.folders import new_folder_path
from heliospark.models import (
    cloud_lines,
    digests,
    forecasts,
    hourly_energy,
    site_groups,
)
from heliospark.reports.production import aggregate_daily_production
from heliospark.reports.queries import production_weather_daily
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import publish
from heliospark.tables import DAILY_HISTORY, SITES, SOLAR_PRODUCTION, SOLAR_VALUES

HELD_OUT_FROM = date(2024, 11, 1)


def production_forecast_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the daily energy model, and return its predictions for the held-out days."""
    daily_df = production_weather_daily(spark, data_dir)
    sites_df = SITES.read(spark, data_dir)
    model_dir = model_dir or new_folder_path(spark, "model")
    return forecasts.held_out_forecast(daily_df, sites_df, held_out_from, model_dir)


def production_forecast_intervals(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return an 80% prediction interval for the energy of each held-out day."""
    daily_df = production_weather_daily(spark, data_dir)
    sites_df = SITES.read(spark, data_dir)
    return forecasts.held_out_intervals(daily_df, sites_df, held_out_from)


def low_yield_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability of low yield for each held-out site-day."""
    daily_df = production_weather_daily(spark, data_dir)
    sites_df = SITES.read(spark, data_dir)
    return forecasts.held_out_low_yield_risk(daily_df, sites_df, held_out_from)


def production_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict energy for upcoming forecast days and overwrite the table that subscriptions read."""
    daily_df = production_weather_daily(spark, data_dir)
    sites_df = SITES.read(spark, data_dir)
    outlook_df = forecasts.predict_outlook(
        daily_df, SOLAR_PRODUCTION.read(spark, data_dir), sites_df
    )
    return publish(outlook_df, "production_outlook", output_dir)


def subscription_digests(
    spark: SparkSession,
    data_dir: str,
    digest_date: date = date(2024, 11, 10),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each household's digest to the outbox and return the outbox rows for that date."""
    log_df = SOLAR_PRODUCTION.read(spark, data_dir)
    sites_df = SITES.read(spark, data_dir)
    daily_df = production_weather_daily(spark, data_dir)
    outlook_df = forecasts.predict_outlook(daily_df, log_df, sites_df)
    recent_df = SOLAR_PRODUCTION.read(
        spark, data_dir, digests.reporting_period(digest_date)
    )
    digests_df = digests.build_digests(
        sites_df,
        aggregate_daily_production(recent_df),
        daily_df,
        outlook_df,
        digest_date,
    )
    outbox = ParquetStore(spark, output_dir or new_folder_path(spark, "outbox"))
    return digests.deliver(outbox, digests_df, digest_date)


def hourly_production_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict hourly energy for the held-out days from the day-ahead forecast."""
    values_df = SOLAR_VALUES.read(spark, data_dir)
    daily_history_df = DAILY_HISTORY.read(spark, data_dir)
    return hourly_energy.held_out_hourly_forecast(
        values_df, daily_history_df, held_out_from
    )


def site_cloud_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish a per-site linear regression of daily energy on cloud cover."""
    values_df = SOLAR_VALUES.read(spark, data_dir)
    daily_history_df = DAILY_HISTORY.read(spark, data_dir)
    return publish(
        cloud_lines.site_cloud_regression(values_df, daily_history_df),
        "site_models",
        output_dir,
    )


def forecast_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's regression, retrained daily, against a mean baseline."""
    values_df = SOLAR_VALUES.read(spark, data_dir)
    daily_history_df = DAILY_HISTORY.read(spark, data_dir)
    return cloud_lines.backtest_site_regressions(values_df, daily_history_df)


def robust_cloud_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of daily yield on cloud cover for each time zone."""
    values_df = SOLAR_VALUES.read(spark, data_dir)
    daily_history_df = DAILY_HISTORY.read(spark, data_dir)
    return cloud_lines.robust_cloud_response(
        values_df, daily_history_df, SITES.read(spark, data_dir)
    )


def forecast_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby sites into areas that can share one forecast request."""
    return site_groups.forecast_areas(SITES.read(spark, data_dir))


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into morning, midday and afternoon producers."""
    return site_groups.cluster_profiles(SOLAR_VALUES.read(spark, data_dir))
