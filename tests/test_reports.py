"""Tests for ties, boundaries and DST changes in reports and audits, using hand-computed results."""

from __future__ import annotations

from datetime import date

from heliospark.quality import outages, sun_times
from heliospark.reports import fleet, production, weather
from heliospark.tables import (
    DAILY_HISTORY,
    SITES,
    SOLAR_POWER_VALUES,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
)
from tests.builders import parse_timestamp, make_df, january_date, make_quarter_hours
from tests.comparison import collect_sorted_rows


def make_daylight_row(
    day: int, sunrise: str, sunset: str, site: int = 1, offset: int = 0
) -> tuple:
    times = (
        parse_timestamp(f"{january_date(day)} {time}") for time in (sunrise, sunset)
    )
    return site, parse_timestamp("00:25"), "zone", offset, january_date(day), *times


def test_outage_loss_is_estimated_from_typical_hourly_output(spark):
    outage_day_values = [0.0, 10.0, 0.0, None, -1.0, 0.0, 40.0, 0.0]
    rows = [
        (1, time, value)
        for time, value in zip(
            make_quarter_hours(parse_timestamp("09:00"), 8), outage_day_values
        )
    ]
    readings_df = make_df(
        spark, SOLAR_VALUES, [*rows, (1, parse_timestamp("2024-01-02 09:30"), 30.0)]
    )
    daily_df = make_df(spark, DAILY_HISTORY, [make_daylight_row(1, "08:30", "11:15")])
    outages_df = outages.daylight_outages(readings_df, daily_df)
    assert collect_sorted_rows(outages_df) == [
        (1, parse_timestamp("09:30"), parse_timestamp("10:15"), 4, 1)
    ]
    assert collect_sorted_rows(
        outages.estimate_outage_losses(outages_df, readings_df)
    ) == [(1, 1, 1.0, 2 * 20.0 + 2 * 40.0)]


def test_one_hour_clock_offset_is_flagged_despite_one_incomplete_day(spark):
    reading_times = {1: ("08:00", "15:45"), 2: ("09:00", "16:45")}
    site_days = [(site, day) for site in reading_times for day in range(1, 8)]
    rows = [
        (site, parse_timestamp(f"{january_date(day)} {time}"), 1.0)
        for site, day in site_days
        for time in reading_times[site]
    ]
    daily_df = make_df(
        spark,
        DAILY_HISTORY,
        [make_daylight_row(day, "07:00", "17:00", site) for site, day in site_days],
    )
    offsets_df = sun_times.estimate_clock_offsets(
        make_df(spark, SOLAR_VALUES, rows[:-1]), daily_df
    )
    assert collect_sorted_rows(offsets_df) == [(1, 7, 0.0, False), (2, 7, 1.0, True)]


def test_ambiguous_and_nonexistent_times_use_offset_before_dst_change(spark):
    times = [
        "2024-03-10 02:30",
        "2024-03-10 03:00",
        "2024-11-03 01:30",
        "2024-11-03 02:00",
    ]
    readings_df = make_df(
        spark,
        SOLAR_VALUES,
        [(site, parse_timestamp(time), 1.0) for time in times for site in (1, 2)],
    )
    sites_df = make_df(
        spark, SITES, [(1, "", "America/New_York"), (2, "", "america/new_york")]
    )
    assert collect_sorted_rows(fleet.fleet_output_utc(readings_df, sites_df)) == [
        (parse_timestamp("2024-03-10 07:00"), 2.0, 2, 1),
        (parse_timestamp("2024-11-03 05:00"), 1.0, 1, 1),
        (parse_timestamp("2024-11-03 07:00"), 1.0, 1, 1),
    ]


def test_mixed_utc_offsets_inflate_daylight_by_one_hour(spark):
    rows = [
        make_daylight_row(1, "07:00", "17:00", offset=-18000),
        make_daylight_row(1, "08:00", "18:00", offset=-14400),
    ]
    audit_df = sun_times.audit_sun_envelope(make_df(spark, DAILY_HISTORY, rows))
    assert collect_sorted_rows(audit_df) == [
        (
            1,
            january_date(1),
            parse_timestamp("07:00"),
            parse_timestamp("18:00"),
            11.0,
            2,
            10.0,
        )
    ]


def test_yield_ties_break_by_site_id_despite_floating_point_error(spark):
    noon = parse_timestamp("12:00")
    rows = [
        (1, noon, 0.3),
        (2, noon, 0.1),
        (2, parse_timestamp("12:15"), 0.2),
        (3, noon, 1.0),
    ]
    sites_df = make_df(
        spark, SITES, [(site, "", "UTC", 0.0, 0.0, 1.0) for site in (1, 2, 3)]
    )
    ranking_df = fleet.rank_sites_by_yield(
        make_df(spark, SOLAR_VALUES, rows), sites_df, places=2
    )
    assert collect_sorted_rows(ranking_df.select("place", "site_id")) == [
        (1, 3),
        (2, 1),
    ]


def test_peak_power_ties_break_by_earliest_timestamp(spark):
    watts = {"13:00": 500.0, "11:00": 500.0, "06:00": -100.0, "05:00": None}
    power_df = make_df(
        spark,
        SOLAR_POWER_VALUES,
        [(1, parse_timestamp(time), watts[time]) for time in watts],
    )
    peaks_df = production.daily_peak_power(
        power_df, make_df(spark, SITES, [(1, *[None] * 4, 0.25)])
    )
    assert collect_sorted_rows(peaks_df) == [
        (1, january_date(1), 500.0, parse_timestamp("11:00"), 3, 300.0, 2.0)
    ]


def test_deduplication_keeps_largest_value_from_latest_load(spark):
    versions = [(9.0, "12:25"), (2.0, "13:25"), (3.0, "13:25"), (3.0, "13:25")]
    log_rows = [
        (1, parse_timestamp("12:00"), value, parse_timestamp(inserted_at))
        for value, inserted_at in versions
    ]
    log_rows.append(
        (1, parse_timestamp("23:45"), -1.0, parse_timestamp("2024-01-02 00:25"))
    )
    daily_df = production.aggregate_daily_production(
        make_df(spark, SOLAR_PRODUCTION, log_rows)
    )
    assert collect_sorted_rows(daily_df) == [
        (
            1,
            january_date(1),
            2.0,
            2,
            3.0,
            parse_timestamp("12:00"),
            parse_timestamp("12:00"),
        )
    ]


def test_rolling_windows_span_exactly_seven_and_thirty_days(spark):
    days = ["01-02", "01-03", "01-25", "01-26", "02-01"]
    rows = [
        (1, parse_timestamp(f"2024-{day} 12:00"), 10.0**exponent)
        for exponent, day in enumerate(days)
    ]
    last_row = collect_sorted_rows(
        production.compute_rolling_production(make_df(spark, SOLAR_VALUES, rows))
    )[-1]
    assert last_row == (
        1,
        date(2024, 2, 1),
        10_000.0,
        11_000.0,
        11_110.0,
        4,
        10_000.0,
        None,
    )


def test_day_ahead_features_exclude_forecast_issued_at_local_midnight(spark):
    cloud_cover = {
        parse_timestamp("2024-01-02 04:59:59"): 20,
        parse_timestamp("2024-01-02 05:00"): 90,
    }
    daily_rows = [
        (1, issued_at, "", -18000, january_date(2), *[None] * 6, cloud_cover[issued_at])
        for issued_at in cloud_cover
    ]
    readings_df = make_df(
        spark, SOLAR_VALUES, [(1, parse_timestamp("2024-01-02 12:00"), 1.0)]
    )
    features_df = weather.build_day_ahead_features(
        readings_df, make_df(spark, DAILY_HISTORY, daily_rows)
    )
    assert collect_sorted_rows(features_df.select("cloud_pct")) == [(20.0,)]
