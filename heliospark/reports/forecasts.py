"""Reports on the two weather providers' forecasts, revisions and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    max_by,
    sqrt,
    struct,
    when,
)

from heliospark.folders import materialize
from heliospark.functions.times import day_of
from heliospark.functions.values import all_not_null
from heliospark.operators.joins import join_aggregate
from heliospark.operators.sequences import (
    OrderedGroups,
    detect_skewed_sites,
    max_aggregate,
)
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.operators.snapshots import get_latest_snapshot, get_latest_snapshot_time
from heliospark.operators.weather import Histories, is_wet
from heliospark.tables import FIVE_DAY_VALUE_COLUMNS


def latest_daily_forecast(daily_forecasts: DataFrame) -> DataFrame:
    """Return the daily provider's latest rows and snapshot count for each site-day."""
    latest_times = materialize(
        get_latest_snapshot_time(daily_forecasts, "forecast_date")
    )
    latest_forecasts = daily_forecasts.join(
        latest_times, ["site_id", "forecast_date", "time_recorded"]
    )
    return latest_forecasts.select(*daily_forecasts.columns, "snapshots")


def compute_validity_periods(five_day_forecasts: DataFrame) -> DataFrame:
    """Collapse consecutive identical five-day forecasts per site-day into SCD Type 2 validity periods.

    A snapshot with conflicting rows for a day is ignored for that day.
    """
    group_keys = ["site_id", "the_date"]
    forecast = struct(*FIVE_DAY_VALUE_COLUMNS)
    snapshots = (
        five_day_forecasts.where(all_not_null("the_date"))
        .groupBy(*group_keys, col("time_recorded"))
        .agg(F.min(forecast).alias("forecast"), F.max(forecast).alias("other"))
        .where(col("forecast") == col("other"))
    )
    ordered_groups = OrderedGroups.by_time(
        group_keys,
        "time_recorded",
        detect_skewed_sites(five_day_forecasts, "time_recorded"),
    )
    has_changed = ~col("forecast").eqNullSafe(col("previous.forecast"))
    versioned_snapshots = ordered_groups.fold_through(
        ordered_groups.with_previous(snapshots, "forecast"),
        since=max_aggregate(when(has_changed, col("time_recorded"))),
    )
    periods = versioned_snapshots.groupBy(
        *group_keys, col("since").alias("time_recorded"), "forecast"
    ).count()
    return ordered_groups.with_next(periods, "time_recorded").select(
        *group_keys,
        col("time_recorded").alias("valid_from"),
        col("next.time_recorded").alias("valid_to"),
        col("count").alias("snapshots"),
        "forecast.*",
    )


def compare_providers(histories: Histories) -> DataFrame:
    """Compare the providers' latest maximum temperature and precipitation forecasts.

    Days covered by only one provider are included.
    """

    def aggregate_latest_forecast(
        history: DataFrame, date_col: str, provider: str, wet_flag: Column
    ) -> DataFrame:
        by_site_day = get_latest_snapshot(history, date_col).groupBy(
            "site_id", col(date_col).alias("day")
        )
        return by_site_day.agg(
            avg("max_temp").alias(f"{provider}_max"),
            (count_if(wet_flag) > 0).alias(f"{provider}_wet"),
        )

    latest_five_day = aggregate_latest_forecast(
        histories.five_day, "the_date", "five_day", col("day_precip")
    )
    latest_daily = aggregate_latest_forecast(
        histories.daily, "forecast_date", "daily", is_wet()
    )
    coverage = (
        when(col("daily_wet").isNull(), "five_day_only")
        .when(col("five_day_wet").isNull(), "daily_only")
        .otherwise("both")
    )
    return latest_five_day.join(latest_daily, SITE_DAY_KEY, "full").select(
        *SITE_DAY_KEY,
        coverage.alias("coverage"),
        "five_day_max",
        "daily_max",
        "five_day_wet",
        "daily_wet",
        (col("five_day_wet") == col("daily_wet")).alias("wet_agrees"),
    )


def compute_error_by_lead(histories: Histories) -> DataFrame:
    """Compute each provider's maximum temperature bias, MAE and RMSE by lead time in days.

    The provider's own latest snapshot recorded on or after the forecast date is the ground truth.
    """
    provider_day_key = ["provider", *SITE_DAY_KEY]
    forecasts = (
        histories.stacked("max_temp")
        .where(all_not_null("day", "max_temp"))
        .groupBy(*provider_day_key, "time_recorded")
        .agg(avg("max_temp").alias("high"))
        .withColumn("lead_days", _lead_days("day"))
    )
    outcomes = (
        forecasts.where(col("lead_days") <= 0)
        .groupBy(*provider_day_key)
        .agg(max_by("high", "time_recorded").alias("outcome"))
    )
    error = col("high") - col("outcome")
    forecasts_with_outcome = join_aggregate(
        forecasts.where(col("lead_days") >= 1), outcomes, provider_day_key
    )
    return forecasts_with_outcome.groupBy("provider", "lead_days").agg(
        count("*").alias("forecasts"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def compute_precipitation_skill(histories: Histories) -> DataFrame:
    """Compute the confusion matrix and accuracy of five-day precipitation forecasts by lead time.

    The daily provider's latest snapshot recorded on or after the forecast date is the ground truth.
    """

    def get_latest_wet_flag(wet_flag: Column) -> Column:
        return F.max(struct("time_recorded", wet_flag.alias("wet")))["wet"]

    outcomes = (
        histories.daily.where(_lead_days("forecast_date") <= 0)
        .groupBy("site_id", col("forecast_date").alias("the_date"))
        .agg(get_latest_wet_flag(is_wet()).alias("was_wet"))
    )
    predictions = (
        histories.five_day.where(all_not_null("the_date", "day_precip"))
        .groupBy("site_id", "the_date", _lead_days("the_date").alias("lead_days"))
        .agg(get_latest_wet_flag(col("day_precip")).alias("called_wet"))
    )
    predicted_wet = col("called_wet")
    actual_wet = col("was_wet")
    return (
        predictions.join(outcomes, ["site_id", "the_date"])
        .groupBy("lead_days")
        .agg(
            count_if(predicted_wet & actual_wet).alias("hits"),
            count_if(predicted_wet & ~actual_wet).alias("false_alarms"),
            count_if(~predicted_wet & actual_wet).alias("misses"),
            count_if(~predicted_wet & ~actual_wet).alias("correct_dry"),
            (count_if(predicted_wet == actual_wet) / count("*")).alias("accuracy"),
        )
    )


def _lead_days(date_col: str) -> Column:
    return datediff(date_col, day_of("time_recorded"))
