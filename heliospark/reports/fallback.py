"""Daily report built from the fallback store alone, for use when the warehouse is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from heliospark.functions.times import day_of
from heliospark.functions.values import all_not_null
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.operators.snapshots import get_latest_snapshot
from heliospark.operators.weather import Histories, daylight_hours, compute_sun_envelope
from heliospark.reports.weather import get_latest_cloud_cover


def build_daily_report(
    energy: DataFrame, power: DataFrame, histories: Histories
) -> DataFrame:
    """Return energy, peak power and the latest forecast, if any, for each site-day with a reading."""
    energy_readings = energy.where(all_not_null("value")).select(
        "site_id", "date", "value"
    )
    power_readings = power.where(all_not_null("watts")).selectExpr(
        "site_id", "time_recorded AS date", "watts"
    )
    report = (
        energy_readings.unionByName(power_readings, allowMissingColumns=True)
        .groupBy("site_id", day_of("date").alias("day"))
        .agg(
            F.sum("value").alias("energy_wh"),
            count("value").alias("readings"),
            F.max("watts").alias("peak_watts"),
        )
    )
    conditions = get_latest_snapshot(histories.five_day, "the_date").select(
        "site_id", col("the_date").alias("day"), "max_temp", "day_phrase", "day_precip"
    )
    daylight = compute_sun_envelope(histories.daily, "day").select(
        *SITE_DAY_KEY, daylight_hours().alias("daylight")
    )
    for weather in (conditions, get_latest_cloud_cover(histories.daily), daylight):
        report = report.join(weather, SITE_DAY_KEY, "left")
    return report
