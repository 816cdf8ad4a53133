"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from heliospark import tables
from heliospark.cli import main
from heliospark.definitions import read_sql_definition
from heliospark.operators.weather import Histories
from heliospark.plans.loads import FORECAST_LOADS
from heliospark.plans.queries import combined_weather_backfill
from heliospark.streaming import feeds, monitors, weather
from heliospark.streaming.jobs import StreamJob, read_parquet_stream
from heliospark.streaming.production import LIVE_DAILY_PRODUCTION, daily_production_job
from tests import odd_fleet
from tests.builders import (
    parse_timestamp,
    make_daily_body,
    daily_element,
    make_five_day_body,
    five_day_element,
    january_date,
    make_payload,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.one_by_one import ReferenceLoader
from tests.scans import unreadable

FLEET = odd_fleet.generate_tables(seed=7)
PAYLOADS = FLEET[tables.PAYLOADS]


def make_out_of_order_batches(table: tables.Table) -> dict[tables.Table, list[list]]:
    rows = Random(0).sample(FLEET[table], len(FLEET[table]))
    return {table: [rows[0::3], rows[1::3], rows[2::3]]}


def make_ordered_payload_batches() -> dict[tables.Table, list[list]]:
    """Split the payloads into three chronological batches.

    The first ends between one site's two forecasts. The last also redelivers earlier payloads.
    """
    rows = sorted(PAYLOADS, key=lambda row: (row[3], row[0], row[1] == "daily"))
    combined_keys = {row[:2] for row in ReferenceLoader().load(rows).combined}
    split_points = [
        i
        for i, row in enumerate(rows)
        if row[1] == "daily" and (row[0], row[3]) in combined_keys
    ]
    first_split = split_points[len(split_points) // 3]
    second_split = 2 * len(rows) // 3
    return {
        tables.PAYLOADS: [
            rows[:first_split],
            rows[first_split:second_split],
            rows[second_split:] + rows[:first_split:4],
        ]
    }


@pytest.fixture
def follow(spark, tmp_path: Path) -> Callable:
    """Return a runner that restarts a streaming job for each input batch.

    The second batch fails once after its writes but before the commit, forcing a replay.
    """

    def inject_failure_before_commit(job: StreamJob) -> StreamJob:
        def process_then_fail(df, batch):
            job.absorb(df, batch)
            raise OSError("stopped before the commit")

        return replace(job, absorb=process_then_fail)

    def run(
        arrivals: Mapping[tables.Table, list[list]],
        make_job: Callable,
        output,
        unreadable_glob="",
    ) -> str:
        """Process each batch in order. The last must not read files matching ``unreadable_glob``."""
        batches = list(zip(*arrivals.values(), strict=True))
        for batch_index, table_rows in enumerate(batches):
            input_dir = write_tables(
                tmp_path / "input", dict(zip(arrivals, table_rows))
            )
            streams = (
                read_parquet_stream(spark, table, table.find(spark, input_dir).path)
                for table in arrivals
            )
            job = make_job(*streams, output)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    inject_failure_before_commit(job).catch_up(
                        str(tmp_path / "checkpoint")
                    )
            is_last = batch_index == len(batches) - 1
            with (
                unreadable(tmp_path.rglob(unreadable_glob))
                if unreadable_glob and is_last
                else nullcontext()
            ):
                job.catch_up(str(tmp_path / "checkpoint"), more_to_come=not is_last)
        return input_dir

    return run


def test_current_state_is_independent_of_arrival_order(follow, stores):
    follow(make_out_of_order_batches(tables.PAYLOADS), feeds.current_state_job, stores)
    reference = ReferenceLoader().load(PAYLOADS)
    for target in (tables.SOLAR_VALUES, tables.SOLAR_POWER_VALUES):
        assert_same_rows(
            collect_sorted_rows(stores.read(target)), reference.rows(target)
        )
    rejected_df = stores.read(tables.REJECTED_PAYLOADS)
    assert rejected_df.count() == rejected_df.distinct().count() > 0


def test_production_log_matches_sequential_reference(follow, stores):
    follow(make_ordered_payload_batches(), feeds.production_log_job, stores)
    assert_same_rows(
        collect_sorted_rows(stores.read(tables.SOLAR_PRODUCTION)),
        ReferenceLoader().load(PAYLOADS).log,
    )


def test_forecast_tables_are_independent_of_batch_boundaries(follow, stores):
    follow(make_ordered_payload_batches(), feeds.forecasts_job, stores)
    reference = ReferenceLoader().load(PAYLOADS)
    for target in (*(load.target for load in FORECAST_LOADS), tables.COMBINED_WEATHER):
        assert_same_rows(
            collect_sorted_rows(stores.read(target)), reference.rows(target)
        )


def test_forecasts_command_flushes_pending_refreshes(spark, tmp_path):
    """Site 1's second load is split over two batches, and site 2's has one provider only."""
    five_day_body = make_five_day_body(
        five_day_element(january_date(1)), five_day_element(january_date(2))
    )
    daily_bodies = [make_daily_body(daily_element(january_date(day))) for day in (1, 2)]
    first_batch = [
        make_payload(site, "daily", parse_timestamp("00:25"), daily_bodies[0])
        for site in (1, 2)
    ]
    first_batch += [
        make_payload(site, "five_day", parse_timestamp(time), five_day_body)
        for site in (1, 2)
        for time in ("00:25", "01:25")
    ]
    output_dir = str(tmp_path / "out")

    def run_stream(rows: list[tuple], *flags: str) -> list[tuple]:
        input_dir = write_tables(
            tmp_path / "input", {tables.PAYLOADS: rows} if rows else {}
        )
        path_args = [
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--checkpoint",
            f"{tmp_path}/progress",
        ]
        main(["stream", "forecasts", *path_args, *flags])
        return collect_sorted_rows(tables.COMBINED_WEATHER.read(spark, output_dir))

    assert [row[0] for row in run_stream(first_batch, "--more-to-come")] == [1, 2]
    second_batch = [make_payload(1, "daily", parse_timestamp("01:25"), daily_bodies[1])]
    assert [row[0] for row in run_stream(second_batch, "--more-to-come")] == [
        1,
        1,
        1,
        2,
    ]
    final_rows = run_stream([])
    assert len(final_rows) == 5 and final_rows == collect_sorted_rows(
        combined_weather_backfill(spark, output_dir)
    )


def pairs_job(five_day, daily, store) -> StreamJob:
    return weather.build_provider_pairs_job(Histories(five_day, daily), store)


@pytest.mark.parametrize(
    "job, output, inputs",
    [
        (daily_production_job, LIVE_DAILY_PRODUCTION, [tables.SOLAR_PRODUCTION]),
        (monitors.feed_health_job, monitors.FEED_HEALTH, [tables.PAYLOADS]),
        (
            pairs_job,
            weather.PROVIDER_PAIRS,
            [tables.FIVE_DAY_HISTORY, tables.DAILY_HISTORY],
        ),
    ],
)
def test_output_matches_batch_sql_with_late_arriving_rows(
    follow, stores, job, output, inputs
):
    arrivals = {table: make_out_of_order_batches(table)[table] for table in inputs}
    input_dir = follow(arrivals, job, stores.warehouse)
    assert_matches_sql(stores.read(output), read_sql_definition(output.name), input_dir)


@pytest.mark.parametrize(
    "arrivals",
    [make_out_of_order_batches(tables.PAYLOADS), make_ordered_payload_batches()],
)
def test_feed_gaps_are_independent_of_arrival_order(follow, stores, arrivals):
    input_dir = follow(arrivals, monitors.silent_sites_job, stores.warehouse)
    gaps_df = monitors.read_feed_gaps(stores.warehouse)
    assert_matches_sql(gaps_df, read_sql_definition("feed_silences"), input_dir)


def test_each_forecast_change_emits_one_alert(follow, stores):
    rows = FLEET[tables.FIVE_DAY_HISTORY]
    cutoffs = [parse_timestamp("2024-10-30"), parse_timestamp("2024-11-04")]
    batches = [
        [row for row in rows if sum(row[1] > cutoff for cutoff in cutoffs) == i]
        for i in range(3)
    ]
    job = weather.forecast_changes_job
    alerts_table = weather.FORECAST_ALERTS
    input_dir = follow({tables.FIVE_DAY_HISTORY: batches}, job, stores.warehouse)
    assert_matches_sql(
        stores.read(alerts_table), read_sql_definition(alerts_table.name), input_dir
    )


def test_late_arriving_success_splits_long_feed_gap(follow, stores):
    def at_hour(offset: int):
        return parse_timestamp("00:00") + timedelta(hours=offset)

    def make_attempts(site: int, statuses: dict[int, int | None]) -> list[tuple]:
        return [
            make_payload(site, "daily", at_hour(offset), "", statuses[offset])
            for offset in statuses
        ]

    healthy_payloads = make_attempts(2, dict.fromkeys(range(0, 121, 12), 200))
    batches = [
        make_attempts(1, {0: 200, 20: 200, 30: 500}) + healthy_payloads[:4],
        make_attempts(1, {80: None, 100: 200}) + healthy_payloads[4:],
        make_attempts(1, {70: 200}),
    ]
    follow({tables.PAYLOADS: batches}, monitors.silent_sites_job, stores.warehouse)
    assert [
        row[2:]
        for row in collect_sorted_rows(monitors.read_feed_gaps(stores.warehouse))
    ] == [
        (at_hour(0), at_hour(20), 0),
        (at_hour(20), at_hour(70), 1),
        (at_hour(70), at_hour(100), 1),
        (at_hour(100), None, 0),
    ]


def test_gap_open_since_first_day_is_updated_without_reading_old_partitions(
    follow, stores
):
    times = [
        parse_timestamp("00:25") + timedelta(hours=hour)
        for hour in range(0, 15 * 24, 6)
    ]
    rows = [
        make_payload(1, "daily", time, "", 200 if time == times[0] else 500)
        for time in times
    ]
    rows += [make_payload(2, "daily", time, "") for time in times]
    last_batch = [row for row in rows if row[3] == times[-1]]
    arrivals = {
        tables.PAYLOADS: [
            [row for row in rows if row not in last_batch],
            [],
            last_batch,
        ]
    }
    old_partitions_glob = "partition_day=2024-01-0?/*.parquet"
    follow(arrivals, monitors.silent_sites_job, stores.warehouse, old_partitions_glob)
    expected_gap = (1, "daily", times[0], None, len(times) - 1)
    assert collect_sorted_rows(monitors.read_feed_gaps(stores.warehouse)) == [
        expected_gap
    ]


def test_forecast_arriving_weeks_late_is_joined_without_reading_other_partitions(
    follow, stores
):
    old_time = parse_timestamp("2024-01-01 00:25")
    new_time = parse_timestamp("2024-01-29 00:25")
    five_day_batches = [
        [(1, issued_at, january_date(30), 0.0, 10.0)]
        for issued_at in (old_time, new_time)
    ] + [[]]
    daily_batches = [
        [(1, issued_at, *[None] * 2, january_date(30), *[None] * 5, 20.0)]
        for issued_at in (new_time, new_time, old_time)
    ]
    arrivals = {
        tables.FIVE_DAY_HISTORY: five_day_batches,
        tables.DAILY_HISTORY: daily_batches,
    }
    follow(arrivals, pairs_job, stores.warehouse, "partition_day=2024-01-29/*.parquet")
    expected = [
        (1, issued_at.replace(minute=0), january_date(30), 10.0, 20.0, 15.0)
        for issued_at in (old_time, new_time)
    ]
    assert collect_sorted_rows(stores.read(weather.PROVIDER_PAIRS)) == expected
