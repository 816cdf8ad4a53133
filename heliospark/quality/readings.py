"""Data quality checks for readings: revisions, gaps and spikes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    hour,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

from heliospark.feeds import ENERGY
from heliospark.functions.times import (
    HOUR,
    QUARTER_HOUR,
    day_of,
    seconds_between,
    slot_index,
    slot_start,
    time_literal,
)
from heliospark.functions.values import MASK_BITS, bit_mask, all_not_null
from heliospark.operators.conform import conform_readings
from heliospark.operators.medians import with_median
from heliospark.operators.production_log import LOOKBACK
from heliospark.operators.pulls import AuditedPulls
from heliospark.operators.sequences import (
    OrderedGroups,
    detect_skewed_sites,
    max_aggregate,
)
from heliospark.operators.site_days import SITE_DAY_KEY
from heliospark.sources.requests import WINDOWS
from heliospark.tables import PULL_KEY


def detect_reading_revisions(
    staged: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the readings that each pull filled, revised or withdrew relative to the previous pull.

    ``beyond_lookback`` flags changes that arrived too late for the production log.
    """
    pulls = AuditedPulls.of(staged, ENERGY)
    readings = conform_readings(
        pulls.accepted_rows(keyed=True), "reading_time", "value"
    )
    site_groups = pulls.in_load_order()

    lagged = site_groups.within("reading_time").with_previous(
        readings, "as_of", "value"
    )
    old_value = col("previous.value")
    new_value = col("value")
    changes = lagged.where(
        col("previous").isNotNull() & ~old_value.eqNullSafe(new_value)
    )

    high_water_marks = site_groups.fold_before(
        pulls.accepted(keyed=True), reached=max_aggregate("last_filled")
    )
    is_beyond_lookback = col("reading_time") < col("reached") - lit(lookback)
    change_type = (
        when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return changes.join(high_water_marks, PULL_KEY).select(
        "site_id",
        "reading_time",
        "as_of",
        col("previous.as_of").alias("previous_as_of"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        change_type.alias("change"),
        coalesce(is_beyond_lookback, lit(False)).alias("beyond_lookback"),
    )


def detect_reading_gaps(energy: DataFrame, run_date: date) -> DataFrame:
    """Find runs of 15-minute slots with no rows and flag those a pull on ``run_date`` would cover."""
    previous_run_end = lag(array_max("ends")).over(
        Window.partitionBy("site_id").orderBy("block")
    )
    gap_bounds = (
        _find_contiguous_runs(energy)
        .withColumn("ends", array_prepend("ends", previous_run_end))
        .select("site_id", inline(arrays_zip("ends", "starts")).alias("left", "right"))
    )
    left_slot = col("left")
    right_slot = col("right")
    gap_start = slot_start(left_slot + 1, QUARTER_HOUR)
    window_start = WINDOWS[ENERGY].start(time_literal(run_date)).cast("timestamp_ntz")
    return gap_bounds.where(right_slot - left_slot > 1).select(
        "site_id",
        gap_start.alias("gap_start"),
        slot_start(right_slot - 1, QUARTER_HOUR).alias("gap_end"),
        (right_slot - left_slot - 1).alias("missing_slots"),
        (gap_start >= window_start).alias("refetchable"),
    )


def interpolate_short_gaps(
    energy: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Linearly interpolate the 15-minute slots between non-null readings at most ``max_gap`` apart.

    Each site-day is processed independently. Readings just before midnight are replicated to the
    next day so that gaps spanning midnight are filled.
    """
    reading_time = col("date")
    value = col("value")
    target_days = sequence(day_of(reading_time), day_of(reading_time + lit(max_gap)))
    readings = energy.where(all_not_null("value")).withColumn(
        "day", explode(target_days)
    )
    ordered_groups = OrderedGroups.by_time(
        SITE_DAY_KEY, "date", detect_skewed_sites(energy)
    )
    left_time = col("previous.date")
    left_value = col("previous.value")

    first_slot = slot_index(left_time, QUARTER_HOUR) + 1
    last_slot = slot_index(reading_time - lit(timedelta.resolution), QUARTER_HOUR)
    gaps = ordered_groups.with_previous(readings, "date", "value").where(
        (day_of(reading_time) == col("day"))
        & (reading_time - left_time <= lit(max_gap))
        & (first_slot <= last_slot)
    )
    missing_slots = gaps.withColumn("mark", explode(sequence(first_slot, last_slot)))
    slot_time = slot_start(col("mark"), QUARTER_HOUR)
    weight = seconds_between(left_time, slot_time) / seconds_between(
        left_time, reading_time
    )
    return missing_slots.select(
        "site_id",
        slot_time.alias("reading_time"),
        (left_value + (value - left_value) * weight).alias("value"),
        left_time.alias("left_time"),
        reading_time.alias("right_time"),
    )


def detect_production_anomalies(
    energy: DataFrame, mad_threshold: float = 10.0, min_readings: int = 20
) -> DataFrame:
    """Detect meter spikes using the median absolute deviation (MAD) of positive readings.

    A spike is more than ``mad_threshold`` MADs above the site's median for that hour of the day.
    """
    group_keys = ["site_id", "hour"]
    is_skewed = detect_skewed_sites(energy)
    positive_readings = energy.where(col("value") > 0).select(
        "site_id",
        col("date").alias("reading_time"),
        "value",
        hour("date").alias("hour"),
    )
    readings_with_median = with_median(
        positive_readings, group_keys, "value", is_skewed
    ).withColumnRenamed("median", "median_wh")
    deviation = col("value") - col("median_wh")
    abs_deviations = readings_with_median.drop("group_size").withColumn(
        "distance", F.abs(deviation)
    )
    readings_with_mad = with_median(
        abs_deviations, group_keys, "distance", is_skewed
    ).withColumnRenamed("median", "mad_wh")
    is_spike = (col("mad_wh") > 0) & (deviation > mad_threshold * col("mad_wh"))
    return readings_with_mad.where(
        (col("group_size") >= min_readings) & is_spike
    ).select("site_id", "reading_time", "value", "median_wh", "mad_wh")


def _find_contiguous_runs(energy: DataFrame) -> DataFrame:
    """Find the start and end of each run of populated 15-minute slots, per site and ``block``.

    Each block is encoded as one bitmask, so only a row or two per site and day are shuffled.
    """
    slot = col("slot")
    block_start = col("block")
    mask = col("mask")
    block_masks = (
        energy.withColumn("slot", slot_index(col("date"), QUARTER_HOUR))
        .groupBy("site_id", (slot - slot % MASK_BITS).alias("block"))
        .agg(bit_or(bit_mask(slot)).alias("mask"))
    )
    block_end = block_start + MASK_BITS - 1

    def find_boundaries(shifted_mask: Column, full_block_boundary: Column) -> Column:
        boundary_bits = mask.bitwiseAND(bitwise_not(shifted_mask))
        boundary_slots = F.filter(
            sequence(block_start, block_end),
            lambda i: boundary_bits.bitwiseAND(bit_mask(i)) != 0,
        )
        return when(bit_count(mask) == MASK_BITS, array(full_block_boundary)).otherwise(
            boundary_slots
        )

    starts = find_boundaries(shiftleft(mask, 1), block_start)
    ends = find_boundaries(shiftrightunsigned(mask, 1), block_end)
    return block_masks.withColumns({"starts": starts, "ends": ends})
