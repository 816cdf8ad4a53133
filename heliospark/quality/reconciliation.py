"""Energy reconciliation across stores and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from heliospark.functions.times import HOUR, QUARTER_HOUR, day_of, slot_index
from heliospark.functions.values import all_not_null, zero_if_null
from heliospark.operators.production_log import READING_KEY, current_readings


def reconcile_stores(energy: DataFrame, production_log: DataFrame) -> DataFrame:
    """Compare current-state readings with the production log's latest versions per site and day."""
    non_null_readings = energy.where(all_not_null("value")).withColumnRenamed(
        "date", "production_time"
    )
    joined = non_null_readings.join(
        current_readings(production_log), READING_KEY, "full"
    )
    value = col("value")
    production = col("production")
    return joined.groupBy("site_id", day_of("production_time").alias("day")).agg(
        count_if(value == production).alias("equal_readings"),
        count_if(value != production).alias("different_readings"),
        count_if(production.isNull()).alias("only_in_values"),
        count_if(value.isNull()).alias("only_in_log"),
        zero_if_null(F.sum(value)).alias("values_wh"),
        zero_if_null(F.sum(production)).alias("log_wh"),
    )


def reconcile_power_and_energy(
    energy: DataFrame,
    power: DataFrame,
    ratio_bounds: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Compare metered energy with the energy implied by power readings per site and day.

    Only 15-minute slots reported by both feeds are compared.
    """

    def assign_slots(readings: DataFrame, time_col: str, value_col: str) -> DataFrame:
        slot = slot_index(col(time_col), QUARTER_HOUR).alias("slot")
        non_null_readings = readings.where(all_not_null(value_col))
        return non_null_readings.select(
            "site_id", day_of(time_col).alias("day"), slot, value_col
        )

    readings = assign_slots(energy, "date", "value").unionByName(
        assign_slots(power, "time_recorded", "watts"), allowMissingColumns=True
    )
    slot_totals = readings.groupBy("site_id", "day", "slot").agg(
        F.sum("value").alias("metered"),
        (avg("watts") * (QUARTER_HOUR / HOUR)).alias("implied"),
    )
    daily_totals = (
        slot_totals.where(all_not_null("metered", "implied"))
        .groupBy("site_id", "day")
        .agg(
            count("*").alias("slots"),
            F.sum("metered").alias("metered_wh"),
            F.sum("implied").alias("implied_wh"),
        )
    )
    ratio = when(col("metered_wh") > 0, col("implied_wh") / col("metered_wh"))
    is_mismatch = coalesce(~ratio.between(*ratio_bounds), lit(False))
    return daily_totals.withColumns({"ratio": ratio, "is_mismatch": is_mismatch})
