"""Predict hourly energy from the day-ahead weather forecast.

Each prediction is the site's mean for that hour with two adjustments: solar elevation, which
accounts for seasonality and DST transitions, and a fleet-wide regression on the weather.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, lit

from heliospark.folders import materialize
from heliospark.functions.sun import sun_height
from heliospark.functions.times import add_seconds, time_literal
from heliospark.functions.values import clamp
from heliospark.models import linear
from heliospark.models.daily_energy import MIN_TRAINING_DAYS, to_wh
from heliospark.operators.site_days import SITE_DAY_KEY, aggregate_hourly_energy
from heliospark.operators.weather import is_wet
from heliospark.reports.weather import get_day_ahead_snapshots

_SITE_HOUR_KEY = ["site_id", "hour_of_day"]
_WEATHER_FEATURES = ["cloud", "cloud_squared", "wet"]

# Added to the sun's height to account for twilight and keep ratios stable near the horizon.
_TWILIGHT_OFFSET = 0.02


def held_out_hourly_forecast(
    readings: DataFrame, daily_forecasts: DataFrame, split_date: date
) -> DataFrame:
    """Train on the hours before ``split_date`` and predict the hours on or after it."""
    examples = materialize(_build_examples(readings, daily_forecasts))
    is_held_out = col("day") >= time_literal(split_date)
    baselines = materialize(
        examples.where(~is_held_out)
        .groupBy(*_SITE_HOUR_KEY)
        .agg(
            count("*").alias("training_days"),
            avg("actual_wh").alias("baseline_wh"),
            *(avg(name).alias(f"usual_{name}") for name in ("sun", *_WEATHER_FEATURES)),
        )
        .where(col("training_days") >= MIN_TRAINING_DAYS)
    )
    with_baselines = examples.join(baselines, _SITE_HOUR_KEY)

    sun_ratio = coalesce(clamp(col("sun") / col("usual_sun"), 0, 4), lit(1.0))
    features = [col(name) - col(f"usual_{name}") for name in _WEATHER_FEATURES]
    weather_ratio = clamp(col("actual_wh") / col("baseline_wh") / sun_ratio, 0, 2.5)
    training = with_baselines.where(~is_held_out & (col("baseline_wh") > 0))
    weight = coalesce(least("sun", "usual_sun"), lit(_TWILIGHT_OFFSET))
    regression = linear.fit_linear_regression(training, features, weather_ratio, weight)

    predicted_wh = to_wh(sun_ratio * linear.predict(regression, features))
    return with_baselines.where(is_held_out).select(
        *SITE_DAY_KEY,
        "hour_of_day",
        "actual_wh",
        "baseline_wh",
        predicted_wh.alias("predicted_wh"),
    )


def _build_examples(readings: DataFrame, daily_forecasts: DataFrame) -> DataFrame:
    day_ahead_weather = (
        get_day_ahead_snapshots(daily_forecasts)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            clamp(avg("cloud_pct") / 100, 0, 1).alias("cloud"),
            avg(is_wet().cast("double")).alias("wet"),
            F.min("sunrise").alias("sunrise"),
            F.max("sunset").alias("sunset"),
        )
    )
    hour_midpoint = add_seconds(
        col("day").cast("timestamp_ntz"), col("hour_of_day") * 3600 + 1800
    )
    site_hours = aggregate_hourly_energy(readings).join(day_ahead_weather, SITE_DAY_KEY)
    return site_hours.select(
        *SITE_DAY_KEY,
        "hour_of_day",
        col("energy_wh").alias("actual_wh"),
        (
            sun_height(hour_midpoint, col("sunrise"), col("sunset")) + _TWILIGHT_OFFSET
        ).alias("sun"),
        "cloud",
        (col("cloud") ** 2).alias("cloud_squared"),
        "wet",
    )
