"""Parse the daily forecast feed's JSON, which uses epoch seconds, kelvin and millimetres."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    forall,
    inline,
    lit,
    transform,
    try_add,
    try_element_at,
)

from heliospark.functions.times import SECOND, UNIX_EPOCH, day_of, epoch_to_local
from heliospark.functions.values import kelvin_to_fahrenheit, zero_if_null
from heliospark.sources.documents import (
    has_fields,
    is_single_json_value,
    parse_document,
)
from heliospark.tables import PULL_KEY

DOCUMENT_SCHEMA = """
    timezone: string,
    timezone_offset: int,
    daily: array<struct<
        dt: bigint,
        sunrise: bigint,
        sunset: bigint,
        temp: struct<min: double, max: double>,
        weather: array<struct<main: string, description: string>>,
        clouds: int,
        rain: double,
        snow: double>>
"""

# Maps each local-time staging column to its source epoch field.
_EPOCH_FIELDS = {"forecast_date": "dt", "sunrise": "sunrise", "sunset": "sunset"}
_EPOCH_SECONDS_BOUNDS = [
    (bound - UNIX_EPOCH) // SECOND for bound in (datetime.min, datetime.max)
]


def is_well_formed(body: Column) -> Column:
    return is_single_json_value(body, _parse_body(body))


def row_keys(body: Column) -> Column:
    """Extract the local forecast dates from a well-formed body as an array of strings."""

    def extract_local_dates(document: Column) -> Column:
        offset = document["timezone_offset"]
        return transform(
            document["daily"], lambda day: day_of(epoch_to_local(day["dt"], offset))
        )

    return transform(array(_parse_body(body)), extract_local_dates)[0].cast(
        "array<string>"
    )


def decode(responses: DataFrame) -> DataFrame:
    """Flatten well-formed responses into one staging row per forecast day.

    Temperatures are converted to Fahrenheit and timestamps to local time. The document's single
    UTC offset applies to all its days, even after a DST transition. If a day lists multiple
    weather conditions, the last is used. Missing rain and snow values default to zero.
    """
    documents_df = responses.select(*PULL_KEY, inline(array(_parse_body(col("body")))))
    days_df = documents_df.select(
        *PULL_KEY, "timezone", "timezone_offset", inline("daily")
    )
    last_condition = try_element_at("weather", lit(-1))
    return days_df.select(
        *PULL_KEY,
        "timezone",
        "timezone_offset",
        *(
            epoch_to_local(col(field), col("timezone_offset"))
            .cast("string")
            .alias(name)
            for name, field in _EPOCH_FIELDS.items()
        ),
        last_condition["main"].alias("weather_main"),
        last_condition["description"].alias("weather_description"),
        kelvin_to_fahrenheit(col("temp.min")).alias("min_temp"),
        kelvin_to_fahrenheit(col("temp.max")).alias("max_temp"),
        col("clouds").alias("cloud_pct"),
        zero_if_null(col("rain")).alias("rain"),
        zero_if_null(col("snow")).alias("snow"),
    )


def _parse_body(body: Column) -> Column:
    return parse_document(body, DOCUMENT_SCHEMA, _is_complete)


def _is_complete(document: Column) -> Column:
    def is_in_datetime_range(epoch: Column) -> Column:
        return try_add(epoch, document["timezone_offset"]).between(
            *_EPOCH_SECONDS_BOUNDS
        )

    def is_complete_day(day: Column) -> Column:
        return (
            has_fields(day, "temp.min", "temp.max", "clouds")
            & forall(
                array(*(day[field] for field in _EPOCH_FIELDS.values())),
                is_in_datetime_range,
            )
            & forall(
                day["weather"], lambda entry: has_fields(entry, "main", "description")
            )
        )

    has_timezone = has_fields(document, "timezone", "timezone_offset")
    return has_timezone & forall(document["daily"], is_complete_day)
