"""Daylight outage detection and energy loss estimation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    least,
    lit,
    sequence,
)

from heliospark.folders import materialize
from heliospark.functions.times import (
    HOUR,
    QUARTER_HOUR,
    day_of,
    slot_index,
    slot_start,
)
from heliospark.functions.values import all_not_null
from heliospark.operators.sequences import OrderedGroups, detect_skewed_sites, total
from heliospark.operators.shares import GroupSizes
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.operators.weather import compute_sun_envelope


def daylight_outages(
    energy: DataFrame,
    daily_forecasts: DataFrame,
    margin: timedelta = HOUR,
    min_readings: int = 4,
) -> DataFrame:
    """Find consecutive readings with no output from ``margin`` after sunrise to ``margin`` before sunset.

    Rows after a site's last non-null reading have not been reported yet and do not count as outages.
    """
    last_reported = (
        energy.where(all_not_null("value"))
        .groupBy("site_id")
        .agg(F.max("date").alias("until"))
    )
    daylight_bounds = (
        compute_sun_envelope(daily_forecasts, "day")
        .where(all_not_null("sunrise", "sunset"))
        .join(last_reported, "site_id")
        .select(
            *SITE_DAY_KEY,
            (col("sunrise") + lit(margin)).alias("opens"),
            least(col("sunset") - lit(margin), "until").alias("closes"),
        )
    )
    readings = energy.withColumn("day", day_of("date"))
    group_sizes = GroupSizes.of(readings, *SITE_DAY_KEY)
    joined = group_sizes.join(readings, materialize(daylight_bounds), *SITE_DAY_KEY)
    daylight_readings = joined.where(col("date").between(col("opens"), col("closes")))

    # Gaps and islands: the running count of positive readings is constant within an outage.
    is_producing = coalesce(col("value") > 0, lit(False))
    ordered_groups = OrderedGroups.by_time(
        SITE_DAY_KEY, "date", detect_skewed_sites(energy, most_rows=group_sizes.largest)
    )
    outage_readings = ordered_groups.fold_through(
        daylight_readings, run=total(is_producing.cast("int"))
    ).where(~is_producing)
    outages = outage_readings.groupBy(*SITE_DAY_KEY, "run").agg(
        F.min("date").alias("outage_start"),
        F.max("date").alias("outage_end"),
        count("*").alias("readings"),
        count_if(col("value").isNull()).alias("null_readings"),
    )
    return outages.where(col("readings") >= min_readings).drop("day", "run")


def estimate_outage_losses(outages: DataFrame, energy: DataFrame) -> DataFrame:
    """Return the outage count, outage hours and estimated energy loss for each site in ``outages``.

    The loss for each 15-minute slot is the site's mean positive reading at that hour of the
    day. ``lost_wh`` is null if the site has never produced at any of those hours.
    """
    hourly_baseline = (
        energy.where(col("value") > 0)
        .groupBy("site_id", hour("date").alias("hour"))
        .agg(avg("value").alias("usual_wh"))
    )
    first_slot, last_slot = (
        slot_index(col(name), QUARTER_HOUR) for name in ("outage_start", "outage_end")
    )
    return (
        outages.withColumn("slot", explode(sequence(first_slot, last_slot)))
        .withColumn("hour", hour(slot_start(col("slot"), QUARTER_HOUR)))
        .groupBy("site_id", "hour", "slot")
        .agg(count_if(col("slot") == first_slot).alias("begun"))
        .join(hourly_baseline, ["site_id", "hour"], "left")
        .groupBy("site_id")
        .agg(
            F.sum("begun").alias("outages"),
            (count("*") * (QUARTER_HOUR / HOUR)).alias("outage_hours"),
            F.sum("usual_wh").alias("lost_wh"),
        )
    )
