"""Daily forecasts for subscribers, and their evaluation on held-out days.

``site_days`` is always the output of ``reports.weather.join_daily_production_weather``. It is read
several times, so pass a materialized table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, percentile, sqrt

from heliospark.functions.times import day_of, time_literal
from heliospark.functions.values import all_not_null
from heliospark.models import linear
from heliospark.models.daily_energy import (
    FeatureEncoding,
    EnergyModel,
    feature_columns,
    to_wh,
)
from heliospark.operators.production_log import get_high_water_marks
from heliospark.operators.site_days import SITE_DAY_KEY


def held_out_forecast(
    site_days: DataFrame, site_registry: DataFrame, split_date: date, model_dir: str
) -> DataFrame:
    """Train and save the model, then reload it and predict the held-out days."""
    training, held_out = _split(site_days, split_date)
    EnergyModel.fit(training, site_registry).save(model_dir)
    predictions = EnergyModel.load(site_days.sparkSession, model_dir).predict(held_out)
    actual = col("energy_wh").alias("actual_wh")
    return predictions.select(*SITE_DAY_KEY, actual, "baseline_wh", "predicted_wh")


def held_out_intervals(
    site_days: DataFrame,
    site_registry: DataFrame,
    split_date: date,
    coverage: float = 0.8,
) -> DataFrame:
    """Compute a prediction interval for each held-out day from training residual quantiles.

    Residuals grow sublinearly with the prediction and are scaled accordingly. The interval assumes
    a full day, so a partially logged day tends to fall below it.
    """
    training, held_out = _split(site_days, split_date)
    encoding, encoded = FeatureEncoding.fit(training, site_registry)
    predicted_ratio = EnergyModel.fit_encoded(encoding, encoded).expected_share()
    scale = sqrt(predicted_ratio + 0.1)

    # Rounded residuals have low cardinality, so their exact quantiles need little memory.
    residual = F.round((col("share") - predicted_ratio) / scale, 3)
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    lower, upper = encoded.agg(percentile(residual, quantile_levels)).collect()[0][
        0
    ] or (0.0, 0.0)
    # Correct for in-sample bias: training days contribute to the site baseline, but new days do not.
    scale *= sqrt((col("training_days") + 1) / (col("training_days") - 1))
    return encoding.apply(held_out).select(
        *SITE_DAY_KEY,
        col("energy_wh").alias("actual_wh"),
        "baseline_wh",
        to_wh(predicted_ratio + lower * scale).alias("low_wh"),
        to_wh(predicted_ratio + upper * scale).alias("high_wh"),
    )


def held_out_low_yield_risk(
    site_days: DataFrame,
    site_registry: DataFrame,
    split_date: date,
    low_yield_ratio: float = 0.6,
) -> DataFrame:
    """Predict the probability that each held-out day is below ``low_yield_ratio`` of baseline."""
    training, held_out = _split(site_days, split_date)
    encoding, encoded = FeatureEncoding.fit(training, site_registry)
    is_low = col("energy_wh") < low_yield_ratio * col("baseline_wh")
    probability = linear.predict(
        linear.fit_logistic_regression(encoded, feature_columns(), is_low),
        feature_columns(),
    )
    return encoding.apply(held_out).select(
        *SITE_DAY_KEY,
        "baseline_wh",
        is_low.alias("is_low"),
        F.round(probability, 6).alias("probability"),
    )


def predict_outlook(
    site_days: DataFrame, production_log: DataFrame, site_registry: DataFrame
) -> DataFrame:
    """Predict energy for the forecast days after each site's last logged reading."""
    days_ahead = datediff("day", day_of("high_water_mark"))
    future_days = site_days.join(get_high_water_marks(production_log), "site_id").where(
        days_ahead > 0
    )
    predictions = EnergyModel.fit(site_days, site_registry).predict(future_days)
    return predictions.select(
        *SITE_DAY_KEY,
        days_ahead.alias("days_ahead"),
        "day_phrase",
        "day_precip",
        "daylight",
        col("baseline_wh").alias("usual_wh"),
        "predicted_wh",
    )


def _split(site_days: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    examples = site_days.where(all_not_null("energy_wh"))
    is_held_out = col("day") >= time_literal(split_date)
    return examples.where(~is_held_out), examples.where(is_held_out)
