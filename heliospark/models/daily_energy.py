"""Predict a site's daily energy from the combined weather data.

A single fleet-wide model predicts daily energy as a ratio to the site's baseline, so sites of all
sizes share training data. Per-site and per-phrase statistics grow with the fleet, so they are
stored in tables and joined in.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, try_divide

from heliospark.folders import materialize
from heliospark.functions.sun import daily_sunshine
from heliospark.functions.values import clamp, all_not_null, zero_if_null
from heliospark.models import linear
from heliospark.reports.weather import normalize_phrase
from heliospark.session import run_concurrently

MIN_TRAINING_DAYS = 7

# Higher ratios are meter spikes and are capped at this value in training.
_MAX_BASELINE_RATIO = 2.0
# Shrink each phrase's effect towards zero with a prior of this many baseline days.
_PHRASE_PRIOR_DAYS = 5


@dataclass(frozen=True)
class FeatureEncoding:
    """Site statistics and weather phrase target encodings learned from the training data.

    Attributes:
        sites: Sites with enough training days, with their mean energy (``baseline_wh``), mean
            sunshine and mean daylight over those days.
        phrases: Each phrase's ``phrase_effect``, its smoothed mean relative deviation from baseline.
    """

    sites: DataFrame
    phrases: DataFrame

    @classmethod
    def fit(
        cls, training: DataFrame, site_registry: DataFrame
    ) -> tuple[FeatureEncoding, DataFrame]:
        """Return the fitted encoding and the encoded training rows with their ``share`` label."""
        examples = training.where(all_not_null("energy_wh"))
        sites = materialize(
            examples.join(
                site_registry.select("site_id", "latitude"), "site_id", "left"
            )
            .groupBy("site_id", "latitude")
            .agg(
                count("*").alias("training_days"),
                avg("energy_wh").alias("baseline_wh"),
                avg(_sunshine()).alias("usual_sunshine"),
                avg("daylight").alias("usual_daylight"),
            )
            .where(col("training_days") >= MIN_TRAINING_DAYS)
        )
        baseline_ratio = clamp(
            try_divide("energy_wh", "baseline_wh"), 0, _MAX_BASELINE_RATIO
        )
        valid_examples = _join_sites(examples, sites).where(col("baseline_wh") > 0)
        effect = F.sum(baseline_ratio - 1) / (count("*") + _PHRASE_PRIOR_DAYS)
        phrases = materialize(
            valid_examples.groupBy("phrase").agg(effect.alias("phrase_effect"))
        )
        encoded = materialize(
            valid_examples.withColumn("share", baseline_ratio).join(phrases, "phrase")
        )
        return cls(sites, phrases), encoded

    def apply(self, site_days: DataFrame) -> DataFrame:
        """Encode the rows of known sites. Unseen phrases have no effect."""
        return _join_sites(site_days, self.sites).join(self.phrases, "phrase", "left")


def feature_columns() -> list[Column]:
    """Return the feature expressions for an encoded site-day."""
    # The combined table's daylight is an hour too long around a DST transition, so it is only a
    # fallback for sites with no latitude.
    sun_ratio = coalesce(
        try_divide(_sunshine(), col("usual_sunshine")),
        try_divide("daylight", "usual_daylight") ** 2,
    )
    seasonality = clamp(sun_ratio, 0, 3) - 1
    phrase_effect = zero_if_null(col("phrase_effect"))
    temperature_range = clamp(col("max_temp").cast("double") - col("min_temp"), 0, 40)
    return [
        phrase_effect,
        seasonality,
        phrase_effect * seasonality,
        col("day_precip"),
        (temperature_range - 15) / 10,
    ]


@dataclass(frozen=True)
class EnergyModel:
    """Daily energy model for the output of ``reports.weather.join_daily_production_weather``."""

    encoding: FeatureEncoding
    regression: linear.LinearModel

    @classmethod
    def fit(cls, training: DataFrame, site_registry: DataFrame) -> EnergyModel:
        return cls.fit_encoded(*FeatureEncoding.fit(training, site_registry))

    @classmethod
    def fit_encoded(cls, encoding: FeatureEncoding, encoded: DataFrame) -> EnergyModel:
        return cls(
            encoding,
            linear.fit_linear_regression(
                encoded, feature_columns(), col("share"), lit(1.0)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> EnergyModel:
        sites, phrases = (
            spark.read.parquet(f"{model_dir}/{name}") for name in ("sites", "phrases")
        )
        return cls(
            FeatureEncoding(sites, phrases),
            linear.LinearModel.load(f"{model_dir}/regression"),
        )

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one."""
        sites = self.encoding.sites
        phrases = self.encoding.phrases
        writes = [
            partial(sites.write.parquet, f"{model_dir}/sites"),
            partial(phrases.write.parquet, f"{model_dir}/phrases"),
            partial(self.regression.save, f"{model_dir}/regression"),
        ]
        run_concurrently(sites.sparkSession, writes)

    def expected_share(self) -> Column:
        """Return the predicted ratio to the baseline for an encoded site-day."""
        return greatest(linear.predict(self.regression, feature_columns()), lit(0.0))

    def predict(self, site_days: DataFrame) -> DataFrame:
        """Return the rows of known sites with ``baseline_wh`` and ``predicted_wh`` added."""
        return self.encoding.apply(site_days).withColumn(
            "predicted_wh", to_wh(self.expected_share())
        )


def to_wh(baseline_ratio: Column) -> Column:
    """Convert a baseline ratio to Wh, rounded so that summation order does not affect it."""
    return F.round(
        greatest(baseline_ratio, lit(0.0)) * greatest("baseline_wh", lit(0.0)), 1
    )


def _join_sites(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    return site_days.join(sites, "site_id").withColumn(
        "phrase", normalize_phrase(col("day_phrase"))
    )


def _sunshine() -> Column:
    return daily_sunshine(col("latitude"), col("day"))
