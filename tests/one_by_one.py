"""Plain Python reference implementation of the loads, processing one response at a time.

The library loads any number of fetches in one batch. Tests compare its output with this reference.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from heliospark import tables


class ReferenceLoader:
    """In-memory loader for all eight target tables, which start empty."""

    def __init__(self):
        self.states = {"energy": {}, "power": {}}
        self.log = []
        self.five_day = []
        self.daily = []
        self.combined = []
        self.five_day_fallback = []
        self.daily_fallback = []

    def rows(self, table: tables.Table) -> list[tuple]:
        energy, power = (
            [(*key, *state[key]) for key in state] for state in self.states.values()
        )
        return {
            tables.SOLAR_VALUES: energy,
            tables.SOLAR_POWER_VALUES: power,
            tables.SOLAR_PRODUCTION: self.log,
            tables.FIVE_DAY_HISTORY: self.five_day,
            tables.FIVE_DAY_FALLBACK: self.five_day_fallback,
            tables.DAILY_HISTORY: self.daily,
            tables.DAILY_FALLBACK: self.daily_fallback,
            tables.COMBINED_WEATHER: self.combined,
        }[table]

    def load(self, payloads: Iterable[tuple]) -> ReferenceLoader:
        ok_responses = {
            (site, as_of, feed, body)
            for site, feed, _, as_of, status, body in payloads
            if status == 200
        }
        for (site, as_of), responses in groupby(
            sorted(ok_responses), key=lambda row: row[:2]
        ):
            loaded_feeds = {
                feed
                for *_, feed, body in responses
                if self._take(site, as_of, feed, body)
            }
            if loaded_feeds & {"five_day", "daily"}:
                self.refresh(site)
        return self

    def refresh(self, site: int) -> None:
        existing_timestamps = {row[1] for row in self.combined if row[0] == site}
        site_forecasts = [
            row for row in self.five_day if row[0] == site and row[2] is not None
        ]
        for _, as_of, day, min_temp, max_temp, *conditions in site_forecasts:
            sun_times = [
                row[5:7] for row in self.daily if row[0] == site and row[4] == day
            ]
            is_latest = as_of == max(row[1] for row in site_forecasts if row[2] == day)
            if sun_times and is_latest and as_of not in existing_timestamps:
                sunrise = min(
                    (sunrise for sunrise, _ in sun_times if sunrise), default=None
                )
                sunset = max(
                    (sunset for _, sunset in sun_times if sunset), default=None
                )
                daylight_hours = (
                    (sunset - sunrise).total_seconds() / 3600
                    if sunrise and sunset
                    else None
                )
                row = (
                    site,
                    as_of,
                    day,
                    _round_half_up(min_temp),
                    _round_half_up(max_temp),
                    *conditions,
                )
                self.combined.append((*row, sunrise, sunset, daylight_hours))

    def _take(self, site: int, as_of: datetime, feed: str, body: str | None) -> bool:
        try:
            rows = _DECODERS[feed](body)
        except (AttributeError, KeyError, TypeError, ValueError):
            return False
        snapshot_rows = [(site, as_of, *row) for row in rows]
        has_unique_keys = len({row[0] for row in rows}) == len(rows)
        if feed in self.states and has_unique_keys:
            self.states[feed].update({(site, ts): (value, as_of) for ts, value in rows})
        if feed == "energy":
            logged_timestamps = [row[1] for row in self.log if row[0] == site]
            cutoff = (
                max(logged_timestamps) - timedelta(hours=4)
                if logged_timestamps
                else datetime.min
            )
            recent_readings = [(ts, value) for ts, value in rows if ts >= cutoff]
            self.log += [
                (site, ts, value, as_of)
                for ts, value in recent_readings
                if value is not None
            ]
        if feed == "five_day":
            self.five_day += snapshot_rows
            if has_unique_keys:
                self.five_day_fallback += [
                    (*row[:7], row[7][:50], row[8][:50]) for row in snapshot_rows
                ]
        if feed == "daily":
            self.daily += snapshot_rows
            self.daily_fallback += [
                tuple(map(_truncate_to_100_chars, row)) for row in snapshot_rows
            ]
        return True


def _decode_readings(body: str) -> list[tuple]:
    header, *lines = (line.split(",") for line in body.splitlines() if line)
    if header != ["date", "value"]:
        raise ValueError(header)
    return [
        (datetime.fromisoformat(ts), float(value) if value else None)
        for ts, value in lines
    ]


def _decode_five_day(body: str) -> list[tuple]:
    rows = []
    for element in json.loads(body)["DailyForecasts"]:
        day, conditions = date.fromisoformat(element["Date"][:10]), element["Day"]
        min_temp, max_temp = (
            float(bound["Value"]) for bound in element["Temperature"].values()
        )
        precipitation = [
            conditions.get(f"Precipitation{name}") for name in ("Type", "Intensity")
        ]
        summary = (conditions["IconPhrase"] or None, conditions["HasPrecipitation"])
        rows.append(
            (
                day,
                min_temp,
                max_temp,
                *summary,
                *(["", ""] if None in precipitation else precipitation),
            )
        )
    return rows


def _decode_daily(body: str) -> list[tuple]:
    document = json.loads(body)
    timezone_fields = (document["timezone"], document["timezone_offset"])
    local_epoch = datetime(1970, 1, 1) + timedelta(seconds=timezone_fields[1])
    return [
        (
            *timezone_fields,
            (local_epoch + timedelta(seconds=day["dt"])).date(),
            *(
                local_epoch + timedelta(seconds=day[event])
                for event in ("sunrise", "sunset")
            ),
            *(
                [{}, *day["weather"]][-1].get(field) or None
                for field in ("main", "description")
            ),
            *((kelvin - 273.15) * 9 / 5 + 32 for kelvin in day["temp"].values()),
            day["clouds"],
            *(float(day.get(field) or 0) for field in ("rain", "snow")),
        )
        for day in document["daily"]
    ]


_DECODERS = {
    "energy": _decode_readings,
    "power": _decode_readings,
    "five_day": _decode_five_day,
    "daily": _decode_daily,
}


def _round_half_up(number: float | None) -> int | None:
    return None if number is None else int(Decimal(number).quantize(1, ROUND_HALF_UP))


def _truncate_to_100_chars(value: object) -> object:
    return value[:100] if isinstance(value, str) else value
