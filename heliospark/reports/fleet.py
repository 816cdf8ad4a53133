"""Totals and comparisons across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    count,
    create_map,
    explode,
    lit,
    row_number,
    substring,
)

from heliospark.functions.geo import to_point
from heliospark.functions.times import HOUR, month_of, slot_index, slot_start
from heliospark.functions.values import all_not_null
from heliospark.operators.neighbourhoods import with_neighbour_medians
from heliospark.operators.site_days import SITE_DAY_KEY, compute_daily_yield
from heliospark.reports.production import aggregate_daily_production

# IANA zone names that Spark supports but the JVM's list omits.
_FIXED_OFFSET_ZONES = ["EST", "HST", "MST"]


def roll_up_production(production_log: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up energy by site, time zone and fleet, per month and for all time.

    Higher levels aggregate one row per site and period, so no distinct count is needed.
    """
    periods = array(substring(col("day").cast("string"), 1, 7), lit("all"))
    site_period_totals = (
        aggregate_daily_production(production_log)
        .withColumn("period", explode(periods))
        .groupBy("site_id", "period")
        .agg(F.sum("energy_wh").alias("energy_wh"), count("*").alias("days"))
    )
    member_by_level = create_map(
        *(lit("site"), col("site_id").cast("string")),
        *(lit("timezone"), coalesce("timezone", lit("unknown"))),
        *(lit("fleet"), lit("all")),
    )
    return (
        site_period_totals.join(sites, "site_id", "left")
        .select(
            explode(member_by_level).alias("level", "member"),
            "period",
            "energy_wh",
            "days",
        )
        .groupBy("level", "member", "period")
        .agg(
            F.sum("energy_wh").alias("energy_wh"),
            count("*").alias("site_count"),
            F.sum("days").alias("site_days"),
        )
    )


def fleet_output_utc(energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate fleet energy per UTC hour, excluding sites without a supported time zone.

    Ambiguous or nonexistent local times at a DST change use the offset from before the change.
    """
    sites_with_timezone = sites.where(
        col("timezone").isin(_get_supported_timezones(sites.sparkSession))
    )
    readings = energy.where(all_not_null("value")).join(
        sites_with_timezone.select("site_id", "timezone"), "site_id"
    )
    utc_time = convert_timezone(col("timezone"), lit("UTC"), "date")
    site_hourly_totals = readings.groupBy(
        slot_index(utc_time, HOUR).alias("hour"), "site_id"
    ).agg(F.sum("value").alias("energy_wh"), count("*").alias("readings"))
    return site_hourly_totals.groupBy(
        slot_start(col("hour"), HOUR).alias("hour_utc")
    ).agg(
        F.sum("energy_wh").alias("energy_wh"),
        F.sum("readings").alias("readings"),
        count("*").alias("site_count"),
    )


def rank_sites_by_yield(
    energy: DataFrame, sites: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` sites per time zone and month by daily energy per rated kilowatt."""
    monthly_yields = (
        compute_daily_yield(energy, sites.where(all_not_null("timezone")))
        .groupBy("timezone", month_of("day").alias("month"), "site_id", "peak_kw")
        .agg(F.sum("energy_wh").alias("energy_wh"), count("*").alias("days"))
        .withColumn("daily_yield", col("energy_wh") / (col("peak_kw") * col("days")))
    )
    # Round so that equal yields tie regardless of floating-point summation order.
    sort_keys = [F.round("daily_yield", 9).desc(), "site_id"]
    rank = row_number().over(
        Window.partitionBy("timezone", "month").orderBy(*sort_keys)
    )
    return (
        monthly_yields.withColumn("place", rank)
        .where(col("place") <= places)
        .select(
            "timezone", "month", "place", "site_id", "energy_wh", "days", "daily_yield"
        )
    )


def detect_neighbour_underperformance(
    energy: DataFrame,
    sites: DataFrame,
    radius_km: float = 15.0,
    min_neighbours: int = 3,
    min_yield_ratio: float = 0.6,
) -> DataFrame:
    """Compare each site's daily yield with the median of nearby sites, which have similar weather."""
    geolocated_yields = compute_daily_yield(
        energy, sites.where(all_not_null("latitude", "longitude"))
    ).select(
        *SITE_DAY_KEY,
        to_point(col("latitude"), col("longitude")).alias("point"),
        col("site_yield").alias("value"),
    )
    yields_with_median = with_neighbour_medians(geolocated_yields, radius_km)
    return yields_with_median.where(col("neighbours") >= min_neighbours).select(
        *SITE_DAY_KEY,
        col("value").alias("site_yield"),
        "neighbours",
        col("median").alias("median_yield"),
        (col("value") < min_yield_ratio * col("median")).alias("is_weak"),
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA zone names the JVM supports; converting from any other would fail the job."""
    java = spark.sparkContext._jvm.java
    zone_names = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return [
        name for name in zone_names if not name.startswith("SystemV/")
    ] + _FIXED_OFFSET_ZONES
