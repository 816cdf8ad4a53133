"""Report queries that run on a directory of tables or on a store; see ``catalog.run_on_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliospark.feeds import ENERGY, POWER
from heliospark.operators import production_log
from heliospark.operators.unions import union_with_label
from heliospark.operators.weather import Histories
from heliospark.reports import fallback, fleet, forecasts, production, sketches, weather
from heliospark.sources.stores import open_fallback_store, publish
from heliospark.tables import (
    DAILY_FALLBACK,
    DAILY_HISTORY,
    FIVE_DAY_FALLBACK,
    FIVE_DAY_HISTORY,
    RAW_SOLAR_ENERGY,
    SITES,
    SOLAR_POWER_VALUES,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
    TableSource,
)


def current_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value and version count of each logged reading."""
    return production_log.current_production(SOLAR_PRODUCTION.read(spark, data_dir))


def production_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's total production as of the end of each load date."""
    return production.compute_production_as_of(SOLAR_PRODUCTION.read(spark, data_dir))


def daily_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate energy per site and day and publish it as a reporting table."""
    report = production.aggregate_daily_production(
        SOLAR_PRODUCTION.read(spark, data_dir)
    )
    return publish(report, "daily_production", output_dir)


def rolling_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day, trailing 30-day and month-to-date energy per site and day."""
    return production.compute_rolling_production(SOLAR_VALUES.read(spark, data_dir))


def hourly_production_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and maximum energy per site, month and hour of the day."""
    return production.compute_hourly_profile(SOLAR_VALUES.read(spark, data_dir))


def daily_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily peak power and its ratio to rated capacity."""
    power = SOLAR_POWER_VALUES.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return production.daily_peak_power(power, sites)


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals by site, time zone and fleet, per month and for all time."""
    log = SOLAR_PRODUCTION.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return fleet.roll_up_production(log, sites)


def fleet_output_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet energy per UTC hour."""
    return fleet.fleet_output_utc(
        SOLAR_VALUES.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def site_yield_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by yield per time zone and month."""
    return fleet.rank_sites_by_yield(
        SOLAR_VALUES.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def neighbour_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily yield with sites within 15 km to find underperforming solar arrays."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return fleet.detect_neighbour_underperformance(energy, sites)


def production_weather_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join combined daily weather with energy and publish it as a table for reports and models."""
    log = SOLAR_PRODUCTION.read(spark, data_dir)
    histories = Histories.read(spark, data_dir)
    report = weather.join_daily_production_weather(log, histories)
    return publish(report, "production_weather_daily", output_dir)


def fallback_daily_report(
    spark: SparkSession, data_dir: str | TableSource
) -> DataFrame:
    """Report each site's daily energy, peak power and weather using only the fallback store."""
    required_tables = (
        SOLAR_VALUES,
        SOLAR_POWER_VALUES,
        FIVE_DAY_FALLBACK,
        DAILY_FALLBACK,
    )
    store = (
        open_fallback_store(spark, data_dir, required_tables)
        if isinstance(data_dir, str)
        else data_dir
    )
    energy, power, *histories = (store.read(table) for table in required_tables)
    return fallback.build_daily_report(energy, power, Histories(*histories))


def day_ahead_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's production with the forecast available before that day began."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    daily_forecasts = DAILY_HISTORY.read(spark, data_dir)
    return weather.build_day_ahead_features(energy, daily_forecasts)


def yield_by_day_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy per rated kilowatt by forecast weather condition."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    five_day_forecasts = FIVE_DAY_HISTORY.read(spark, data_dir)
    return weather.aggregate_yield_by_day_phrase(
        energy, five_day_forecasts, SITES.read(spark, data_dir)
    )


def latest_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily provider's latest forecast per site and day."""
    return forecasts.latest_daily_forecast(DAILY_HISTORY.read(spark, data_dir))


def forecast_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse five-day snapshots into validity periods for each day's forecast."""
    return forecasts.compute_validity_periods(FIVE_DAY_HISTORY.read(spark, data_dir))


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two providers' latest forecasts."""
    return forecasts.compare_providers(Histories.read(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's maximum temperature forecast error by lead time in days."""
    return forecasts.compute_error_by_lead(Histories.read(spark, data_dir))


def precipitation_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms of five-day precipitation forecasts by lead time in days."""
    return forecasts.compute_precipitation_skill(Histories.read(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of power for each hour of the day."""
    return sketches.estimate_power_quantiles(SOLAR_POWER_VALUES.read(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings across overlapping energy pulls."""
    return sketches.estimate_distinct_readings(RAW_SOLAR_ENERGY.read(spark, data_dir))


def approx_busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sites that dominate each readings feed and therefore the API quota."""
    staged_by_feed = {
        feed.name: feed.staging.read(spark, data_dir) for feed in (ENERGY, POWER)
    }
    return union_with_label(
        "feed",
        {
            name: sketches.find_heavy_hitter_sites(staged_by_feed[name])
            for name in staged_by_feed
        },
    )
