"""Synthetic test data for a small fleet, consisting mostly of edge cases.

Includes nulls, duplicates, ties, conflicts, deliberately corrupted response bodies and timestamps,
readings not aligned to 15-minute intervals, DST transitions in both directions, unregistered sites,
and one skewed site that is polled many times a minute.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from pathlib import Path
from random import Random

from heliospark import tables
from tests.builders import (
    make_daily_body,
    daily_element,
    make_five_day_body,
    five_day_element,
    make_payload,
    make_quarter_hours,
    make_readings_body,
    write_tables,
)

SKEWED_SITE = 1
UNREGISTERED_SITE = 99
SITES = [
    (SKEWED_SITE, "Mill", "America/New_York", 40.0, -75.0, 5.0),
    (2, "Mill", "America/New_York", 40.0, -75.0, 4.0),
    (3, None, "America/New_York", 40.02, -75.0, 8.0),
    (4, " Barn\nEast ", "Australia/Adelaide", 40.04, -75.01, 2.0),
    (5, "Dock", "Mars/Olympus", 40.1, -75.1, 1.0),
    (-6, "Shed", None, None, -75.0, 0.0),
    (7, "Idle", "Asia/Kolkata", 89.99, 179.99, None),
]
SITE_IDS = [SKEWED_SITE, 2, 3, 4, 5, -6, UNREGISTERED_SITE]

TEXTS = [
    "Sunny",
    " sunny ",
    "RAIN",
    'Sun, then "storms"',
    "a\\b\\",
    "two\nlines",
    "Ü☃😀" * 40,
    "",
]
LOCATION_KEYS = [
    "007",
    "007",
    " a/b?c&d#e%7E+{*}~-._Ü😀",
    "",
    None,
    "x",
    "unregistered",
]
INVALID_TIMESTAMPS = [
    "2024-02-30 00:00:00",
    "2024-11-10T00:00:00",
    "2024-11-10 24:00:00",
    "soon",
    " ",
]

_HISTORY_START = datetime(2024, 10, 24)
_FETCH_START = datetime(2024, 11, 10, 20)
_ADELAIDE_DST_START = datetime(2024, 10, 6, 1)
_NEW_YORK_DST_START = datetime(2024, 3, 10, 1)
_NEW_YORK_DST_END = datetime(2024, 11, 3)


def write(output_dir: Path, seed: int = 0) -> str:
    return write_tables(output_dir, generate_tables(seed))


def generate_tables(seed: int = 0) -> dict[tables.Table, list[tuple]]:
    dice = Random(seed)
    five_day = _add_duplicates(dice, _generate_history(dice, _make_five_day_row))
    daily = _add_duplicates(dice, _generate_history(dice, _make_daily_row))
    return {
        tables.SITES: SITES,
        tables.PAYLOADS: payloads(seed),
        tables.RAW_SOLAR_ENERGY: _generate_staged_readings(dice),
        tables.RAW_SOLAR_POWER: _generate_staged_readings(dice),
        tables.RAW_FIVE_DAY: _generate_staged_forecasts(
            dice, _make_five_day_row, five_day, [2]
        ),
        tables.RAW_DAILY: _generate_staged_forecasts(
            dice, _make_daily_row, daily, [4, 5, 6]
        ),
        tables.SOLAR_VALUES: _generate_current_state_rows(dice),
        tables.SOLAR_POWER_VALUES: _generate_current_state_rows(dice),
        tables.SOLAR_PRODUCTION: _add_duplicates(dice, _generate_log_rows(dice)),
        tables.FIVE_DAY_HISTORY: five_day,
        tables.DAILY_HISTORY: daily,
        tables.FIVE_DAY_FALLBACK: _deduplicate_by_key(
            _generate_fallback_history(dice, _make_five_day_row, five_day, 50, [7, 8])
        ),
        tables.DAILY_FALLBACK: _generate_fallback_history(
            dice, _make_daily_row, daily, 100, [2, 7, 8]
        ),
        tables.SITE_LOCATIONS: list(zip(SITE_IDS, LOCATION_KEYS, strict=True)),
        tables.SUBSCRIPTIONS: [
            _make_subscription_row(dice, subscription_id)
            for subscription_id in range(150)
        ],
    }


def payloads(seed: int = 0) -> list[tuple]:
    dice, rows = Random(seed), []
    for site, as_of in _generate_fetches(dice):
        for feed in dice.sample(["energy", "power", "five_day", "daily", "Energy"], 4):
            body = _generate_response_body(dice, feed, as_of)
            corrupted_body = dice.choice(
                [None, "", "<html>down</html>", body[: len(body) // 2] + "?"]
            )
            status = dice.choice([200] * 12 + [429, 500, None])
            rows.append(
                make_payload(
                    site,
                    feed,
                    as_of,
                    corrupted_body if dice.random() < 0.1 else body,
                    status,
                )
            )
    return _add_duplicates(dice, rows)


def _generate_timestamps(
    dice: Random, site: int, start: datetime, hours: int, count: int
) -> list[datetime]:
    timestamps = [
        start + timedelta(hours=hour, minutes=25)
        for hour in dice.sample(range(hours), count)
    ]
    if site == SKEWED_SITE:
        timestamps += [
            timestamps[0] + timedelta(seconds=17.000123 * step) for step in range(1, 12)
        ]
    return timestamps


def _generate_fetches(dice: Random) -> list[tuple[int, datetime]]:
    return [
        (site, as_of)
        for site in SITE_IDS
        for as_of in _generate_timestamps(dice, site, _FETCH_START, 40, 5)
    ]


def _random_reading_value(dice: Random) -> float | None:
    typical_value = dice.randrange(400, 440) / 4
    return dice.choice(
        [
            None,
            None,
            0.0,
            -1.5,
            dice.choice([typical_value, 5000.0]),
            *[typical_value] * 5,
        ]
    )


def _randomly_nullify(dice: Random, value: object) -> object:
    return None if dice.random() < 0.08 else value


def _add_duplicates(dice: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + dice.choices(rows, k=len(rows) // 12)
    dice.shuffle(rows)
    return rows


def _generate_fetched_readings(
    dice: Random, as_of: datetime
) -> list[tuple[datetime, float | None]]:
    start = as_of.replace(minute=0, second=0, microsecond=0) - timedelta(
        hours=dice.randint(6, 20)
    )
    timestamps = make_quarter_hours(start, dice.choice([0, 3, 30, 70, 70])) + [
        start + timedelta(seconds=7)
    ]
    duplicates = timestamps[:1] if dice.random() < 0.2 else []
    return [(ts, _random_reading_value(dice)) for ts in timestamps + duplicates]


def _generate_staged_readings(dice: Random) -> list[tuple]:
    rows = []
    for site, as_of in _generate_fetches(dice):
        rows += [
            (site, as_of, str(ts), value)
            for ts, value in _generate_fetched_readings(dice, as_of)
        ]
        if dice.random() < 0.25:
            rows.append(
                (
                    site,
                    as_of,
                    dice.choice([None, None, *INVALID_TIMESTAMPS]),
                    _random_reading_value(dice),
                )
            )
    return rows


def _generate_current_state_rows(dice: Random) -> list[tuple]:
    rows = []
    for site in SITE_IDS:
        starts = [_HISTORY_START + timedelta(days=day, hours=10) for day in range(19)]
        starts += [_ADELAIDE_DST_START, _NEW_YORK_DST_START, _NEW_YORK_DST_END]
        starts += [_HISTORY_START + timedelta(hours=22)]
        timestamps = [ts for start in starts for ts in make_quarter_hours(start, 14)]
        if site == SKEWED_SITE:
            timestamps += [
                timestamps[30] + timedelta(seconds=20.5 * step)
                for step in range(1, 200)
            ]
        rows += [
            (site, ts, _random_reading_value(dice))
            for ts in timestamps
            if dice.random() < 0.9
        ]
    return rows


def _generate_log_rows(dice: Random) -> list[tuple]:
    rows = []
    for site in SITE_IDS[:-2] + SITE_IDS[-1:]:
        for stamp in _generate_timestamps(dice, site, _HISTORY_START, 17 * 24 + 20, 60):
            start = stamp.replace(minute=0, second=0, microsecond=0) - timedelta(
                hours=9
            )
            timestamps = dice.choices(make_quarter_hours(start, 36), k=20)
            rows += [
                (site, ts, dice.choice([-1.0, 0.0, 5.0, 5.0, 7.5]), stamp)
                for ts in timestamps
            ]
    return rows


def _make_five_day_row(
    dice: Random, site: int, stamp: datetime, day: datetime
) -> tuple:
    has_precipitation = dice.random() < 0.3
    values = [
        day.date(),
        -2.5,
        dice.choice([30.5, 30.5, 35.5, 41.4]),
        dice.choice(TEXTS),
        has_precipitation,
    ]
    precipitation = dice.choices(TEXTS, k=2) if has_precipitation else ["", ""]
    if dice.random() < 0.5:
        return site, stamp, day.date(), 20.0, 30.5, "Sunny", False, "", ""
    return (
        site,
        stamp,
        *(_randomly_nullify(dice, value) for value in values),
        *precipitation,
    )


def _make_daily_row(dice: Random, site: int, stamp: datetime, day: datetime) -> tuple:
    offset = dice.choice([-18000, -18000, -14400])
    sunrise = day + timedelta(hours=12, seconds=offset + dice.randrange(60))
    values = [
        *(
            dice.choice(TEXTS),
            offset,
            day.date(),
            sunrise,
            sunrise + timedelta(hours=10),
        ),
        *(
            *dice.choices(TEXTS, k=2),
            20.25,
            dice.randrange(120, 240) / 4,
            dice.randrange(101),
        ),
        *(dice.choice([0.0, 0.0, 1.5]), dice.choice([0.0, 0.0, 0.0, 3.0])),
    ]
    return site, stamp, *(_randomly_nullify(dice, value) for value in values)


def _generate_snapshot(
    dice: Random, make_row, site: int, stamp: datetime
) -> list[tuple]:
    midnight = datetime.combine(stamp, time())
    return [
        make_row(dice, site, stamp, midnight + timedelta(lead))
        for lead in _generate_lead_days(dice)
    ]


def _generate_lead_days(dice: Random) -> list[int]:
    lead_days = dice.sample(range(-1, 5), dice.choice([0, 1, 2, 4, 5, 5]))
    return lead_days + (lead_days[:1] if dice.random() < 0.2 else [])


def _generate_history(dice: Random, make_row) -> list[tuple]:
    return [
        row
        for site in SITE_IDS
        for stamp in _generate_timestamps(
            dice, site, _HISTORY_START - timedelta(days=3), 20 * 24, 24
        )
        for row in _generate_snapshot(dice, make_row, site, stamp)
    ]


def _generate_fallback_history(
    dice: Random,
    make_row,
    history: list[tuple],
    max_length: int,
    truncate_indices: list[int],
) -> list:
    """Generate fallback history that omits some primary snapshots and rows and adds new snapshots."""
    snapshot_keys = sorted({row[:2] for row in history})
    shared_keys = set(dice.sample(snapshot_keys, len(snapshot_keys) // 2))
    rows = [row for row in history if row[:2] in shared_keys and dice.random() < 0.95]
    for site, stamp in snapshot_keys[::9]:
        rows += _generate_snapshot(dice, make_row, site, stamp + timedelta(seconds=1))
    return [
        tuple(
            value and value[:max_length] if index in truncate_indices else value
            for index, value in enumerate(row)
        )
        for row in rows
    ]


def _deduplicate_by_key(five_day: list[tuple]) -> list[tuple]:
    return list({row[:3]: row for row in five_day if row[2]}.values())


def _make_subscription_row(dice: Random, subscription_id: int) -> tuple:
    recipients = [None, " ", "ü@mail.invalid", " Ü@Mail.invalid ", "	b@mail.invalid"]
    frequencies = [None, "", "yearly", "daily", " Daily", "WEEKLY", "monthly "]
    date_bounds = (
        _HISTORY_START.date() + timedelta(dice.randint(-40, 30)) for _ in range(2)
    )
    values = (dice.choice(options) for options in (SITE_IDS, recipients, frequencies))
    return (
        subscription_id,
        *values,
        *(dice.choice([None, bound]) for bound in date_bounds),
    )


def _generate_staged_forecasts(
    dice: Random, make_row, history: list[tuple], timestamp_indices: list[int]
) -> list:
    """Generate staged rows for new fetches and for some existing snapshots with different values.

    The columns at ``timestamp_indices`` are formatted as strings.
    """

    def format_timestamp(value: object) -> str | None:
        if dice.random() < 0.02:
            return dice.choice(INVALID_TIMESTAMPS)
        return value and str(
            value if isinstance(value, datetime) else f"{value} 12:00:00"
        )

    existing_keys = sorted({row[:2] for row in history[:5]})
    return [
        tuple(
            format_timestamp(value) if index in timestamp_indices else value
            for index, value in enumerate(row)
        )
        for site, as_of in _generate_fetches(dice) + existing_keys
        for row in _generate_snapshot(dice, make_row, site, as_of)
    ]


def _generate_response_body(dice: Random, feed: str, as_of: datetime) -> str:
    days = [as_of.date() + timedelta(lead) for lead in _generate_lead_days(dice)]
    if feed == "five_day":
        fields = ["IconPhrase", "PrecipitationType", "PrecipitationIntensity"]
        texts = (
            {name: dice.choice(TEXTS) for name in fields[: dice.randint(0, 3)]}
            for _ in days
        )
        max_temp = dice.randrange(60, 90) / 2
        return make_five_day_body(
            *(five_day_element(day, -0.5, max_temp, **next(texts)) for day in days)
        )
    if feed == "daily":
        weather = [
            {"main": text, "description": text} for text in dice.choices(TEXTS, k=2)
        ]
        fields = {
            "weather": weather[: dice.randint(0, 2)],
            "rain": dice.choice([None, 0, 1.5]),
        }
        return make_daily_body(
            *(daily_element(day, dice.randrange(600), **fields) for day in days)
        )
    return make_readings_body(
        _generate_fetched_readings(dice, as_of), dice.choice(["\n", "\r\n", "\n\n"])
    )
