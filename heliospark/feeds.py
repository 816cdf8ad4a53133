"""Definitions of the four feeds, with their response parsers and staging schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from heliospark.functions.times import DAY, QUARTER_HOUR, day_of, parse_day, parse_time
from heliospark.sources import daily_bodies, five_day_bodies, reading_bodies
from heliospark.tables import (
    RAW_DAILY,
    RAW_FIVE_DAY,
    RAW_SOLAR_ENERGY,
    RAW_SOLAR_POWER,
    Table,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Parsing and staging configuration for one type of API response.

    Attributes:
        is_well_formed: Checks whether a response body matches the feed's format.
        row_keys: Extracts the row keys from a well-formed body as an array of strings.
        decode: Parses well-formed responses into rows of the ``staging`` table.
        key: The staging column that identifies a row's reading or day.
        step: The expected interval between consecutive keys.
        time_columns: Maps each date or timestamp string column in staging to its parser.
    """

    name: str
    staging: Table
    is_well_formed: Callable[[Column], Column]
    row_keys: Callable[[Column], Column]
    decode: Callable[[DataFrame], DataFrame]
    key: str
    step: timedelta
    time_columns: Mapping[str, Callable[[Column], Column]]

    @property
    def quarantine(self) -> Table:
        """The table of staged rows from pulls rejected by a ``target``, with the ``reason``."""
        columns = {**self.staging.columns, "target": "string", "reason": "string"}
        name = f"rejected_{self.name}_pulls"
        return Table(name, columns, stamp="as_of", kind="target", dated_by="as_of")


ENERGY = Feed(
    "energy",
    RAW_SOLAR_ENERGY,
    reading_bodies.is_well_formed,
    reading_bodies.row_keys,
    reading_bodies.decode,
    key="date",
    step=QUARTER_HOUR,
    time_columns={"date": parse_time},
)
POWER = replace(ENERGY, name="power", staging=RAW_SOLAR_POWER)
FIVE_DAY = Feed(
    "five_day",
    RAW_FIVE_DAY,
    five_day_bodies.is_well_formed,
    five_day_bodies.row_keys,
    five_day_bodies.decode,
    key="the_date",
    step=DAY,
    time_columns={"the_date": parse_day},
)
DAILY = Feed(
    "daily",
    RAW_DAILY,
    daily_bodies.is_well_formed,
    daily_bodies.row_keys,
    daily_bodies.decode,
    key="forecast_date",
    step=DAY,
    time_columns={
        "forecast_date": lambda text: day_of(parse_time(text)),
        "sunrise": parse_time,
        "sunset": parse_time,
    },
)

FEEDS = (ENERGY, POWER, FIVE_DAY, DAILY)
