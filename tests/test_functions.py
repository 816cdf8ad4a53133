from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from heliospark.functions import geo, sun, times, values
from heliospark.tables import Table
from tests.builders import parse_timestamp, make_df
from tests.comparison import collect_sorted_rows


def apply(spark, column_fn, data_type: str, inputs: list) -> list:
    df = make_df(
        spark, Table("inputs", {"place": "int", "input": data_type}), enumerate(inputs)
    )
    return [
        output
        for _, output in collect_sorted_rows(
            df.select("place", column_fn(col("input")))
        )
    ]


def strictly_parsed(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed if len(text) == 19 and str(parsed) == text else None


def test_parse_time_accepts_only_exact_format(spark):
    valid = "2024-02-29 23:59:59"
    mutations = [
        valid[:i] + char + valid[i + 1 :]
        for i in range(20)
        for char in [*"036 T:-+.Z\n٣", ""]
    ]
    texts = [
        valid,
        " " + valid,
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "now",
        "",
        *mutations,
    ]
    assert apply(spark, times.parse_time, "string", texts) == [
        *map(strictly_parsed, texts)
    ]


def test_parse_day_parses_date_prefix_without_timezone_conversion(spark):
    texts = [
        "2024-01-01T23:00:00-05:00",
        "2024-01-01?",
        "2023-02-29",
        "2024-1-1 00",
        " 2024-01-01",
    ]
    expected = [date(2024, 1, 1), date(2024, 1, 1), None, None, None]
    assert apply(spark, times.parse_day, "string", texts) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), max_size=50))
def test_floor_time_uses_wall_clock_time(spark, timestamps):
    timestamps = [
        *timestamps,
        parse_timestamp("2024-03-10 02:44:59.999999"),
        parse_timestamp("2024-11-03 01:30"),
    ]
    floored = apply(
        spark,
        lambda ts: times.floor_time(ts, times.QUARTER_HOUR),
        "timestamp_ntz",
        timestamps,
    )
    assert floored == [
        ts - (ts - datetime.min) % times.QUARTER_HOUR for ts in timestamps
    ]


def test_hours_between_ignores_dst_and_returns_fractional_hours(spark):
    start = times.time_literal(parse_timestamp("2024-03-10 00:00"))
    end_times = [
        parse_timestamp("2024-03-10 04:00"),
        parse_timestamp("2024-03-10 00:00:00.9"),
        parse_timestamp("2024-03-09 23:30"),
        None,
    ]
    hours = apply(
        spark, lambda end: times.hours_between(start, end), "timestamp_ntz", end_times
    )
    assert hours == [4.0, 0.9 / 3600, -0.5, None]


def test_epoch_to_local_applies_only_the_offset(spark):
    local_times = apply(
        spark, lambda epoch: times.epoch_to_local(epoch, lit(-18000)), "bigint", [0]
    )
    assert local_times == [datetime(1970, 1, 1) - timedelta(hours=5)]


def test_kelvin_to_fahrenheit_is_unrounded(spark):
    converted = apply(
        spark, values.kelvin_to_fahrenheit, "double", [273.15, 280.0, None]
    )
    assert converted == [32.0, 44.33000000000004, None]


def test_round_to_int_rounds_half_away_from_zero(spark):
    numbers = [2.5, -2.5, 72.6, 0.49999999999999994, None, 1e300]
    assert apply(spark, values.round_to_int, "double", numbers) == [
        3,
        -3,
        73,
        0,
        None,
        None,
    ]


def test_truncate_text_counts_code_points(spark):
    truncated = apply(
        spark,
        lambda text: values.truncate_text(text, 2),
        "string",
        ["😀😀😀", " a ", None],
    )
    assert truncated == ["😀😀", " a", None]


def test_magnitude_bucket_is_monotonic(spark):
    numbers = [-1e300, -5.0, -1e-9, 0.0, 1e-9, 5.0, 5.1, 1e300]
    buckets = apply(spark, values.magnitude_bucket, "double", numbers)
    assert buckets == sorted(buckets) and buckets[-3] < buckets[-2]


def test_is_within_distance_handles_antimeridian(spark):
    def is_near(longitude):
        origin = geo.to_point(lit(0), lit(179.99))
        destination = geo.to_point(lit(0), longitude)
        return geo.is_within_distance(
            origin, destination, math.radians(0.025) * geo.EARTH_RADIUS_KM
        )

    assert apply(spark, is_near, "double", [-179.99, -179.98]) == [True, False]


def test_daily_sunshine_varies_with_latitude_and_is_zero_in_polar_night(spark):
    december_solstice = times.time_literal(date(2024, 12, 21))
    latitudes = [-35.0, 0.0, 50.0, 80.0]
    south, equator, north, polar = apply(
        spark,
        lambda latitude: sun.daily_sunshine(latitude, december_solstice),
        "double",
        latitudes,
    )
    assert south > equator > north > polar == pytest.approx(0)
