"""Parse the five-day forecast feed's JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, forall, transform, when

from heliospark.functions.times import parse_day
from heliospark.sources.documents import (
    has_fields,
    is_single_json_value,
    get_nested_field,
    parse_document,
)
from heliospark.tables import PULL_KEY

DOCUMENT_SCHEMA = """
    DailyForecasts: array<struct<
        Date: string,
        Temperature: struct<Minimum: struct<Value: double>, Maximum: struct<Value: double>>,
        Day: struct<
            IconPhrase: string,
            HasPrecipitation: boolean,
            PrecipitationType: string,
            PrecipitationIntensity: string>>>
"""

# Maps each staging column to its field path within a ``DailyForecasts`` element.
_REQUIRED_PATHS = {
    "the_date": "Date",
    "min_temp": "Temperature.Minimum.Value",
    "max_temp": "Temperature.Maximum.Value",
    "day_phrase": "Day.IconPhrase",
    "day_precip": "Day.HasPrecipitation",
}
_PRECIPITATION_PATHS = {
    "day_precip_type": "Day.PrecipitationType",
    "day_precip_intensity": "Day.PrecipitationIntensity",
}


def is_well_formed(body: Column) -> Column:
    return is_single_json_value(body, _parse_forecast_days(body))


def row_keys(body: Column) -> Column:
    """Extract the forecast dates from a well-formed body as an array of strings."""
    return transform(
        _parse_forecast_days(body), lambda day: parse_day(day["Date"]).cast("string")
    )


def decode(responses: DataFrame) -> DataFrame:
    """Flatten well-formed responses into one staging row per forecast day.

    Only daytime conditions are included. Precipitation type and intensity are only meaningful
    together, so both are set to ``''`` if either is missing.
    """
    day = col("day")
    has_precip_details = has_fields(day, *_PRECIPITATION_PATHS.values())
    return responses.select(
        *PULL_KEY, explode(_parse_forecast_days(col("body"))).alias("day")
    ).select(
        *PULL_KEY,
        *(
            get_nested_field(day, path).alias(name)
            for name, path in _REQUIRED_PATHS.items()
        ),
        *(
            when(has_precip_details, get_nested_field(day, path))
            .otherwise("")
            .alias(name)
            for name, path in _PRECIPITATION_PATHS.items()
        ),
    )


def _parse_forecast_days(body: Column) -> Column:
    def is_complete(document: Column) -> Column:
        return forall(document["DailyForecasts"], _is_complete_day)

    return parse_document(body, DOCUMENT_SCHEMA, is_complete)["DailyForecasts"]


def _is_complete_day(day: Column) -> Column:
    return (
        has_fields(day, *_REQUIRED_PATHS.values()) & parse_day(day["Date"]).isNotNull()
    )
