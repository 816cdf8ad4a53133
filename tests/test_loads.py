"""Tests for the rules that load staged pulls into target tables."""

from __future__ import annotations

from random import Random

import pytest

from heliospark import tables
from heliospark.feeds import DAILY, ENERGY, FIVE_DAY
from heliospark.operators import production_log, pulls
from heliospark.operators.weather import Histories, combine_weather, replay_refreshes
from heliospark.plans import combined, loads, maintenance
from heliospark.plans.loads import Loader
from tests import odd_fleet
from tests.builders import parse_timestamp, make_df, january_date
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.one_by_one import ReferenceLoader

FIRST_PULL = parse_timestamp("2024-01-02 00:25")
SECOND_PULL = parse_timestamp("2024-01-02 01:25")


def load(stores, staged_rows: list[tuple], *load_specs: loads.Load) -> None:
    feed = load_specs[0].feed
    with Loader(stores, load_specs) as loader:
        loader.load_staged(feed, make_df(stores.spark, feed.staging, staged_rows))


def make_staged_readings(
    site: int, as_of, readings: dict[str, float | None]
) -> list[tuple]:
    return [
        (site, as_of, str(parse_timestamp(time)), value)
        for time, value in readings.items()
    ]


def make_histories(
    spark, five_day_rows: list[tuple], daily_rows: list[tuple]
) -> Histories:
    five_day_df = make_df(spark, tables.FIVE_DAY_HISTORY, five_day_rows)
    return Histories(five_day_df, make_df(spark, tables.DAILY_HISTORY, daily_rows))


def make_daylight_row(
    as_of, day: int, sunrise: str = "07:00", sunset: str = "17:00"
) -> tuple:
    sun_times = (
        parse_timestamp(f"{january_date(day)} {time}") for time in (sunrise, sunset)
    )
    return 1, as_of, "zone", 0, january_date(day), *sun_times


@pytest.mark.parametrize("most_broadcast", [pulls.MOST_BROADCAST_PULLS, 0])
def test_log_append_looks_back_four_hours_from_site_high_water_mark(
    stores, monkeypatch, most_broadcast
):
    monkeypatch.setattr(pulls, "MOST_BROADCAST_PULLS", most_broadcast)
    existing_row = (1, parse_timestamp("12:00"), 9.0, parse_timestamp("13:25"))
    log_table = tables.SOLAR_PRODUCTION
    stores.warehouse.append(log_table, make_df(stores.spark, log_table, [existing_row]))
    staged_rows = [
        *make_staged_readings(
            1, FIRST_PULL, {"07:45": 1.0, "08:00": 0.0, "12:15": 3.0, "18:00": None}
        ),
        *make_staged_readings(1, SECOND_PULL, {"08:00": 4.0, "08:15": 5.0}),
        *make_staged_readings(2, FIRST_PULL, {"2023-12-05 10:00": 6.0}),
    ]
    for _ in range(2):
        load(stores, staged_rows, loads.PRODUCTION_APPEND)
    assert collect_sorted_rows(stores.read(log_table)) == [
        (1, parse_timestamp("08:00"), 0.0, FIRST_PULL),
        (1, parse_timestamp("08:15"), 5.0, SECOND_PULL),
        existing_row,
        (1, parse_timestamp("12:15"), 3.0, FIRST_PULL),
        (2, parse_timestamp("2023-12-05 10:00"), 6.0, FIRST_PULL),
    ]


def test_site_without_log_rows_is_skipped_when_bootstrap_is_disabled(spark):
    staged_rows = [
        row
        for site in (1, 2)
        for row in make_staged_readings(site, FIRST_PULL, {"12:00": 1.0})
    ]
    audited_pulls = pulls.AuditedPulls.of(
        make_df(spark, ENERGY.staging, staged_rows), ENERGY
    )
    log_df = make_df(
        spark,
        tables.SOLAR_PRODUCTION,
        [(1, parse_timestamp("12:00"), 9.0, parse_timestamp("13:25"))],
    )
    high_water_marks_df = production_log.get_high_water_marks(log_df)
    cutoffs_df = production_log.compute_pull_cutoffs(
        audited_pulls, high_water_marks_df, log_df, bootstrap=False
    )
    assert collect_sorted_rows(cutoffs_df) == [
        (1, FIRST_PULL, parse_timestamp("08:00"))
    ]


def test_whole_pulls_are_quarantined_by_per_target_rules(stores):
    timestamp_by_site = {
        1: "2024-01-01 12:15:00",
        2: "2024-01-01 12:00:00",
        3: None,
        4: "2024-01-01 12:60:00",
    }
    staged_rows = [
        (site, FIRST_PULL, text, 2.0) for site, text in timestamp_by_site.items()
    ]
    staged_rows += [
        row
        for site in timestamp_by_site
        for row in make_staged_readings(site, FIRST_PULL, {"12:00": 1.0})
    ]
    for _ in range(2):
        load(stores, staged_rows, loads.ENERGY_UPSERT, loads.PRODUCTION_APPEND)

    assert [
        row[0] for row in collect_sorted_rows(stores.read(tables.SOLAR_VALUES))
    ] == [1, 1]
    assert [
        row[0] for row in collect_sorted_rows(stores.read(tables.SOLAR_PRODUCTION))
    ] == [1, 1, 2, 2, 3]
    quarantine_counts_df = (
        stores.read(ENERGY.quarantine).groupBy("site_id", "target", "reason").count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == [
        (2, "solar_values", "repeated_key", 2),
        (3, "solar_values", "null_key", 2),
        (4, "solar_production", "invalid_time", 2),
        (4, "solar_values", "invalid_time", 2),
    ]


def test_salvage_recovers_non_conflicting_readings_without_overwriting_newer_pulls(
    stores,
):
    staged_rows = [
        *make_staged_readings(
            1, FIRST_PULL, {"01:00": 1.0, "01:15": None, "01:30": 2.0, "01:45": 2.0}
        ),
        *make_staged_readings(
            1, FIRST_PULL, {"01:00": 1.0, "01:15": None, "01:30": 3.0, "01:45": None}
        ),
        *make_staged_readings(1, FIRST_PULL, {"12:00": 4.0}),
        (1, FIRST_PULL, "soon", 5.0),
        *make_staged_readings(1, SECOND_PULL, {"12:00": 6.0}),
    ]
    load(stores, staged_rows, loads.ENERGY_UPSERT)
    maintenance.salvage_readings(stores, ENERGY, tables.SOLAR_VALUES)
    stored_rows = [
        row[1:3] for row in collect_sorted_rows(stores.read(tables.SOLAR_VALUES))
    ]
    assert stored_rows == [
        (parse_timestamp("01:00"), 1.0),
        (parse_timestamp("01:15"), None),
        (parse_timestamp("12:00"), 6.0),
    ]


def test_duplicate_key_count_is_exact_for_any_timestamp_spacing(spark):
    rng = Random(1)
    seconds = [rng.choice([1, 900, 900 * 64]) * rng.randrange(200) for _ in range(2000)]
    timestamps = [
        parse_timestamp("00:00") + second * pulls.SECOND for second in seconds
    ]
    staged_df = make_df(
        spark, ENERGY.staging, [(1, FIRST_PULL, str(ts)) for ts in timestamps]
    )
    audit = pulls.audit_pulls(staged_df, ENERGY).first()
    assert audit.repeated_keys == len(timestamps) - len(set(timestamps))


def test_restaged_snapshot_updates_fallback_but_not_history(stores):
    for max_temp in (40.0, 45.0):
        staged_rows = [
            (
                1,
                FIRST_PULL,
                "2024-01-01T23:00:00-05:00",
                1.0,
                max_temp,
                "x",
                True,
                "y" * 60,
            )
        ]
        load(stores, staged_rows, loads.FIVE_DAY_APPEND, loads.FIVE_DAY_UPSERT)
    row_prefix = (1, FIRST_PULL, january_date(1), 1.0)
    assert collect_sorted_rows(stores.read(tables.FIVE_DAY_HISTORY)) == [
        (*row_prefix, 40.0, "x", True, "y" * 60, "")
    ]
    assert collect_sorted_rows(stores.read(tables.FIVE_DAY_FALLBACK)) == [
        (*row_prefix, 45.0, "x", True, "y" * 50, "")
    ]
    assert not stores.warehouse.has(FIVE_DAY.quarantine)


def test_daily_text_is_truncated_only_in_fallback(stores):
    valid_row = (1, FIRST_PULL, "z" * 120, 0, "2024-01-01 12:00:00")
    invalid_sunrise_row = (2, *valid_row[1:], "dawn")
    load(
        stores,
        [valid_row, invalid_sunrise_row],
        loads.DAILY_APPEND,
        loads.DAILY_APPEND_FALLBACK,
    )
    assert collect_sorted_rows(
        stores.read(tables.DAILY_HISTORY).select("timezone")
    ) == [("z" * 120,)]
    assert collect_sorted_rows(
        stores.read(tables.DAILY_FALLBACK).select("timezone")
    ) == [("z" * 100,)]
    assert stores.read(DAILY.quarantine).count() == 2


def test_combine_weather_keeps_ties_and_extends_daylight_across_dst_change(spark):
    five_day_rows = [
        (1, FIRST_PULL, january_date(1), 0.0, 0.0),
        (1, SECOND_PULL, january_date(1), -2.5, 28.5),
        (1, SECOND_PULL, january_date(1), None, 41.4),
        (1, SECOND_PULL, january_date(2), 0.0, 0.0),
    ]
    daily_rows = [
        make_daylight_row(FIRST_PULL, 1, "06:00", "18:00"),
        make_daylight_row(SECOND_PULL, 1, "07:00", "19:00"),
    ]
    combined_df = combine_weather(make_histories(spark, five_day_rows, daily_rows))
    assert collect_sorted_rows(
        combined_df.select("the_date", "min_temp", "max_temp", "daylight")
    ) == [
        (january_date(1), -3, 29, 13.0),
        (january_date(1), None, 41, 13.0),
    ]


def test_refresh_does_not_add_days_to_already_stored_snapshot(spark, stores):
    pull_times = (FIRST_PULL, SECOND_PULL)
    five_day_rows = [
        (1, as_of, january_date(day)) for as_of in pull_times for day in (1, 2)
    ]
    for daily_rows in (
        [make_daylight_row(FIRST_PULL, 1)],
        [make_daylight_row(FIRST_PULL, 1), make_daylight_row(SECOND_PULL, 2)],
    ):
        combined.refresh(
            stores.warehouse, make_histories(spark, five_day_rows, daily_rows)
        )
    stored_rows = collect_sorted_rows(stores.read(tables.COMBINED_WEATHER))
    assert [row[:3] for row in stored_rows] == [(1, SECOND_PULL, january_date(1))]


def test_incremental_refresh_reads_only_days_in_new_snapshots(spark, stores):
    processed_rows = [(1, FIRST_PULL, january_date(day)) for day in (1, 2, 3)]
    new_rows = [(1, SECOND_PULL, january_date(day)) for day in (2, 9)]
    history_table = tables.FIVE_DAY_HISTORY
    refreshes_table = combined.LAST_REFRESHES
    stores.warehouse.append(
        history_table, make_df(spark, history_table, processed_rows + new_rows)
    )
    stores.warehouse.upsert(
        refreshes_table, make_df(spark, refreshes_table, [(1, FIRST_PULL)])
    )
    sites_df = make_df(spark, refreshes_table, [(1, SECOND_PULL)]).toDF(
        "site_id", "first_refresh"
    )
    five_day_df = combined.read_incremental_histories(
        stores.warehouse, sites_df
    ).five_day
    assert [row[:3] for row in collect_sorted_rows(five_day_df)] == [
        processed_rows[1],
        *new_rows,
    ]


@pytest.mark.parametrize("seed, is_busy", [(1, False), (2, False), (3, True)])
def test_replay_matches_refreshing_after_every_load(request, spark, seed, is_busy):
    if is_busy:
        request.getfixturevalue("every_site_is_busy")
    fleet_tables = odd_fleet.generate_tables(seed)
    reference = ReferenceLoader()
    five_day_rows = fleet_tables[tables.FIVE_DAY_HISTORY]
    daily_rows = fleet_tables[tables.DAILY_HISTORY]
    for snapshot_key in sorted({row[:2] for row in five_day_rows + daily_rows}):
        reference.five_day += [row for row in five_day_rows if row[:2] == snapshot_key]
        reference.daily += [row for row in daily_rows if row[:2] == snapshot_key]
        reference.refresh(snapshot_key[0])
    replayed_df = replay_refreshes(
        make_histories(spark, five_day_rows, daily_rows)
    ).drop("refreshed_at")
    assert_same_rows(collect_sorted_rows(replayed_df), reference.combined)


def test_compaction_preserves_every_value_change(spark, stores):
    values = [5.0, 5.0, 7.0, 5.0]
    rows = [
        (1, parse_timestamp("00:00"), value, parse_timestamp(f"0{hour}:25"))
        for hour, value in enumerate(values)
    ]
    stores.warehouse.append(
        tables.SOLAR_PRODUCTION, make_df(spark, tables.SOLAR_PRODUCTION, rows)
    )
    for _ in range(2):
        maintenance.compact_log(stores.warehouse)
    assert_same_rows(
        collect_sorted_rows(stores.read(tables.SOLAR_PRODUCTION)), rows[:1] + rows[2:]
    )


def test_backfill_is_idempotent(spark, stores):
    log_rows = [
        (1, parse_timestamp("08:00"), 1.0, FIRST_PULL),
        (1, parse_timestamp("09:00"), 2.0, FIRST_PULL),
    ]
    stores.warehouse.append(
        tables.SOLAR_PRODUCTION, make_df(spark, tables.SOLAR_PRODUCTION, log_rows)
    )
    current_rows = [
        (1, parse_timestamp("07:00"), 3.0),
        (1, parse_timestamp("08:00"), 4.0),
        (1, parse_timestamp("09:00"), None),
    ]
    values_df = make_df(spark, tables.SOLAR_VALUES, current_rows)
    backfill_ts = parse_timestamp("2024-01-02 00:25:01")
    assert collect_sorted_rows(
        maintenance.backfill_log(stores.warehouse, values_df)
    ) == [
        (1, parse_timestamp("07:00"), 3.0, backfill_ts, None),
        (1, parse_timestamp("08:00"), 4.0, backfill_ts, 1.0),
    ]
    assert (
        collect_sorted_rows(maintenance.backfill_log(stores.warehouse, values_df)) == []
    )
