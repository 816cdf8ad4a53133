"""Cast and timestamp staged rows to match their target table schemas.

A row's load timestamp is its pull's ``as_of``, never the wall-clock time, so it is the same in both
stores and across reruns. Pulls with unparseable strings are rejected before these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliospark.functions.times import day_of, parse_day, parse_time
from heliospark.functions.values import empty_if_null, null_if_empty, truncate_text

# Maximum lengths, in code points, of the fallback store's length-limited string columns.
FALLBACK_TEXT_WIDTHS = {
    "day_precip_type": 50,
    "day_precip_intensity": 50,
    "timezone": 100,
    "weather_main": 100,
    "weather_description": 100,
}


def conform_readings(staged_df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Cast the rows of accepted energy or power pulls and apply the target's column names."""
    timestamp = col("date").try_cast("timestamp_ntz")
    return staged_df.select(
        "site_id", timestamp.alias(time_col), col("value").alias(value_col), "as_of"
    )


def conform_five_day(staged_df: DataFrame) -> DataFrame:
    """Parse the forecast date as written and replace null precipitation strings with ``''``."""
    return staged_df.withColumnRenamed("as_of", "time_recorded").withColumns(
        {
            "the_date": parse_day(col("the_date")),
            "day_precip_type": empty_if_null(col("day_precip_type")),
            "day_precip_intensity": empty_if_null(col("day_precip_intensity")),
        }
    )


def conform_daily(staged_df: DataFrame) -> DataFrame:
    """Truncate the forecast timestamp to its date and parse sunrise and sunset as local times."""
    return staged_df.withColumnRenamed("as_of", "time_recorded").withColumns(
        {
            "forecast_date": day_of(parse_time(col("forecast_date"))),
            "sunrise": parse_time(col("sunrise")),
            "sunset": parse_time(col("sunset")),
        }
    )


def fit_fallback_widths(df: DataFrame) -> DataFrame:
    """Truncate forecast strings to the fallback store's column widths."""
    bounded_cols = [name for name in df.columns if name in FALLBACK_TEXT_WIDTHS]
    return df.withColumns(
        {
            name: truncate_text(col(name), FALLBACK_TEXT_WIDTHS[name])
            for name in bounded_cols
        }
    )


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, so staging treats CSV and non-CSV input the same way."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: null_if_empty(col(name)) for name in string_cols})
