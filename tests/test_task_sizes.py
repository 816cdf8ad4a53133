"""Tests that large inputs increase task count, not task size, and produce the same rows."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliospark import tables
from heliospark.feeds import ENERGY
from heliospark.operators.pulls import get_unambiguous_lines
from heliospark.operators.shares import TASK_ROWS_SETTING, DaySizes
from heliospark.operators.weather import Histories, replay_refreshes
from heliospark.plans import loads, maintenance, recovery
from heliospark.quality import outages
from heliospark.sources import parquet_store
from heliospark.streaming.feeds import current_state_job
from tests.builders import (
    parse_timestamp,
    make_df,
    january_date,
    make_payload,
    make_quarter_hours,
    make_readings_body,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

ROWS_PER_TASK = 40
SITES = range(60)
TIMES = make_quarter_hours(parse_timestamp("23:30"), 4)
EARLY = parse_timestamp("2024-01-02 01:00")
LATE = parse_timestamp("2024-01-02 02:00")


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    spark.conf.set(TASK_ROWS_SETTING, str(ROWS_PER_TASK))
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


def make_readings(*extra_fields: object) -> list[tuple]:
    return [(site, time, *extra_fields) for site in SITES for time in TIMES]


def make_staged_readings(as_of, value: float) -> list[tuple]:
    return [(site, as_of, str(time), value) for site, time in make_readings()]


def load_energy(stores, load: loads.Load, staged_rows: list[tuple]) -> None:
    with loads.Loader(stores, [load]) as loader:
        loader.load_staged(ENERGY, make_df(stores.spark, ENERGY.staging, staged_rows))


def assert_written_by_small_tasks(base_dir: Path, table: tables.Table) -> None:
    """Assert that no file exceeds twice the target row count, allowing for hash partition skew."""
    files = base_dir.glob(f"**/{table.name}.parquet/**/part-*")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 2 * ROWS_PER_TASK


def test_upsert_and_quarantine_split_large_date_partitions(spark, stores, tmp_path):
    load_energy(
        stores,
        loads.ENERGY_UPSERT,
        make_staged_readings(EARLY, 1.0) + 2 * make_staged_readings(LATE, 2.0),
    )
    assert_written_by_small_tasks(tmp_path, ENERGY.quarantine)
    assert_written_by_small_tasks(tmp_path, tables.SOLAR_VALUES)
    updates = make_readings(None, LATE)[::2]
    stores.fallback.upsert(
        tables.SOLAR_VALUES, make_df(spark, tables.SOLAR_VALUES, updates)
    )
    assert_written_by_small_tasks(tmp_path, tables.SOLAR_VALUES)
    assert_same_rows(
        collect_sorted_rows(stores.read(tables.SOLAR_VALUES)),
        updates + make_readings(1.0, EARLY)[1::2],
    )


def test_upsert_splits_date_partition_with_single_skewed_site(spark, stores, tmp_path):
    times = [
        parse_timestamp(f"{hour:02}:{minute:02}")
        for hour in range(4)
        for minute in range(60)
    ]
    for as_of in (EARLY, LATE):
        rows = [(1, time, 1.0, as_of) for time in times]
        stores.fallback.upsert(
            tables.SOLAR_VALUES, make_df(spark, tables.SOLAR_VALUES, rows)
        )
    assert_written_by_small_tasks(tmp_path, tables.SOLAR_VALUES)
    assert collect_sorted_rows(stores.read(tables.SOLAR_VALUES)) == rows


def test_upsert_shuffles_existing_rows_only_for_affected_sites(
    spark, stores, tmp_path, monkeypatch
):
    table = tables.SOLAR_VALUES
    existing_rows = make_readings(1.0, EARLY) + [
        (None, TIMES[0], 1.0, None),
        (7, TIMES[0], 1.0, EARLY),
    ]
    stores.import_tables(
        write_tables(tmp_path / "input", {table: existing_rows}), table
    )
    shuffled_row_counts = []
    original_repartition = DaySizes.deal

    def count_and_repartition(day_sizes, df):
        shuffled_row_counts.append(df.count())
        return original_repartition(day_sizes, df)

    monkeypatch.setattr(DaySizes, "deal", count_and_repartition)
    null_update = (0, TIMES[0], None, LATE)
    stale_update = (1, TIMES[3], 9.0, parse_timestamp("00:00"))
    inserts = [
        (99, TIMES[0], 2.0, LATE),
        (2, parse_timestamp("2024-01-05 12:00"), 2.0, LATE),
    ]
    stores.fallback.upsert(
        table, make_df(spark, table, [null_update, stale_update, *inserts])
    )
    assert shuffled_row_counts == [4, 4]
    assert_same_rows(
        collect_sorted_rows(stores.read(table)),
        [null_update, *existing_rows[1:], *inserts],
    )
    assert_written_by_small_tasks(tmp_path / "stores", table)


def test_repeated_upserts_compact_small_files(spark, stores, tmp_path):
    table, file_counts = tables.SOLAR_VALUES, []
    rows = [(site, TIMES[0], 1.0, EARLY) for site in range(ROWS_PER_TASK // 2)]
    stores.fallback.upsert(table, make_df(spark, table, rows))
    for site in range(4):
        rows[site] = site, TIMES[0], 2.0, LATE
        stores.fallback.upsert(table, make_df(spark, table, [rows[site]]))
        file_counts.append(
            len(list(tmp_path.glob(f"**/{table.name}.parquet/*/part-*")))
        )
    assert file_counts == [2, 3, 4, 1]
    assert collect_sorted_rows(stores.read(table)) == rows


def test_salvage_validates_and_merges_quarantined_rows_in_small_tasks(stores, tmp_path):
    staged_rows = 2 * make_staged_readings(LATE, 2.0)
    load_energy(stores, loads.ENERGY_UPSERT, staged_rows)
    unambiguous_df = get_unambiguous_lines(stores.read(ENERGY.quarantine))
    assert unambiguous_df.rdd.getNumPartitions() == len(staged_rows) / ROWS_PER_TASK
    maintenance.salvage_readings(stores, ENERGY, tables.SOLAR_VALUES)
    assert_written_by_small_tasks(tmp_path, tables.SOLAR_VALUES)
    assert collect_sorted_rows(stores.read(tables.SOLAR_VALUES)) == make_readings(
        2.0, LATE
    )


def create_sunny_days_df(spark):
    rows = [
        (
            site,
            EARLY,
            "UTC",
            0,
            january_date(1),
            parse_timestamp("07:00"),
            parse_timestamp("17:00"),
        )
        for site in SITES
    ]
    return make_df(spark, tables.DAILY_HISTORY, rows)


def create_noon_outages_df(spark):
    """Create readings for each site: zero or null from 11:30 through 12:15, otherwise 5 Wh."""
    readings = list(
        zip(
            make_quarter_hours(parse_timestamp("11:00"), 8),
            [5.0, 5.0, 0.0, None, 0.0, 0.0, 5.0, 5.0],
        )
    )
    return make_df(
        spark, tables.SOLAR_VALUES, [(site, *row) for site in SITES for row in readings]
    )


def test_outage_detection_runs_in_small_tasks(spark):
    outages_df = outages.daylight_outages(
        create_noon_outages_df(spark), create_sunny_days_df(spark)
    )
    assert outages_df.rdd.getNumPartitions() == 8 * len(SITES) / ROWS_PER_TASK
    assert collect_sorted_rows(outages_df) == [
        (site, parse_timestamp("11:30"), parse_timestamp("12:15"), 4, 1)
        for site in SITES
    ]


def test_outage_detection_plan_has_one_sort_and_no_broadcast(spark, capsys):
    outages.daylight_outages(
        create_noon_outages_df(spark), create_sunny_days_df(spark)
    ).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert plan.count("Sort ") == 1


def test_outage_detection_splits_long_single_site_history_into_small_tasks(spark):
    days = [january_date(day) for day in range(1, 31)]
    sun_times = [
        (
            1,
            EARLY,
            "UTC",
            0,
            day,
            parse_timestamp(f"{day} 07:00"),
            parse_timestamp(f"{day} 17:00"),
        )
        for day in days
    ]
    energy_values = [5.0, 5.0, 0.0, None, 0.0, 0.0, 5.0, 5.0]
    rows = [
        (1, *row)
        for day in days
        for row in zip(
            make_quarter_hours(parse_timestamp(f"{day} 11:00"), 8), energy_values
        )
    ]
    readings_df = make_df(spark, tables.SOLAR_VALUES, rows)
    outages_df = outages.daylight_outages(
        readings_df, make_df(spark, tables.DAILY_HISTORY, sun_times)
    )
    assert outages_df.rdd.getNumPartitions() == len(rows) / ROWS_PER_TASK
    assert collect_sorted_rows(
        outages.estimate_outage_losses(outages_df, readings_df)
    ) == [(1, 30, 30.0, 600.0)]


def create_payloads_df(spark, *feeds: str):
    body = make_readings_body((time, 2.0) for time in TIMES)
    rows = [make_payload(site, feed, LATE, body) for site in SITES for feed in feeds]
    return make_df(spark, tables.PAYLOADS, rows)


def test_micro_batch_shuffles_new_and_existing_readings_once(
    spark, stores, monkeypatch, capsys
):
    stores.fallback.replace(
        tables.SOLAR_VALUES, make_df(spark, tables.SOLAR_VALUES, make_readings(1.0))
    )
    original_overwrite = parquet_store._overwrite

    def explain_and_write(directory, table, df, scope):
        df.explain()
        original_overwrite(directory, table, df, scope)

    monkeypatch.setattr(parquet_store, "_overwrite", explain_and_write)
    batch_df = create_payloads_df(spark, "energy")
    current_state_job(batch_df, stores).absorb(batch_df, "first")
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted_rows(stores.read(tables.SOLAR_VALUES)) == make_readings(
        2.0, LATE
    )


def test_refreshes_are_replayed_in_small_tasks(spark):
    timestamps = parse_timestamp("00:00"), EARLY, LATE
    snapshots = [
        (site, timestamp, january_date(1)) for site in SITES for timestamp in timestamps
    ]
    histories = Histories(
        make_df(spark, tables.FIVE_DAY_HISTORY, snapshots), create_sunny_days_df(spark)
    )
    replayed_df = replay_refreshes(histories).select(
        "site_id", "time_recorded", "daylight"
    )
    assert replayed_df.rdd.getNumPartitions() == 4 * len(SITES) / ROWS_PER_TASK
    assert collect_sorted_rows(replayed_df) == [
        (site, timestamp, 10.0) for site in SITES for timestamp in timestamps[1:]
    ]


def test_log_import_uses_small_tasks_and_preserves_duplicates_and_null_timestamps(
    stores, tmp_path
):
    log_table = tables.SOLAR_PRODUCTION
    rows = make_readings(1.0, EARLY) + 2 * [
        (1, None, 1.0, EARLY),
        (1, parse_timestamp("9999-12-31"), 1.0, EARLY),
    ]
    stores.import_tables(write_tables(tmp_path / "input", {log_table: rows}), log_table)
    assert_written_by_small_tasks(tmp_path / "stores", log_table)
    assert_same_rows(collect_sorted_rows(stores.read(log_table)), rows)


def test_payloads_load_into_all_three_readings_tables_in_small_tasks(
    spark, stores, tmp_path
):
    with loads.Loader(stores, loads.READING_LOADS) as loader:
        loader.load_payloads(create_payloads_df(spark, "energy", "power"))
    for load in loads.READING_LOADS:
        assert_written_by_small_tasks(tmp_path, load.target)
        assert collect_sorted_rows(stores.read(load.target)) == make_readings(2.0, LATE)


def test_losses_are_estimated_for_outages_detected_in_small_tasks(spark, capsys):
    readings_df = create_noon_outages_df(spark)
    losses_df = outages.estimate_outage_losses(
        outages.daylight_outages(readings_df, create_sunny_days_df(spark)), readings_df
    )
    losses_df.explain()
    assert (
        f"{8 * len(SITES) // ROWS_PER_TASK}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    assert collect_sorted_rows(losses_df) == [(site, 1, 1.0, 20.0) for site in SITES]


def test_fallback_promotion_writes_log_in_small_tasks(spark, stores, tmp_path):
    stores.fallback.replace(
        tables.SOLAR_VALUES, make_df(spark, tables.SOLAR_VALUES, make_readings(1.0))
    )
    recovery.promote_fallback(stores.fallback, stores.warehouse, LATE)
    assert_written_by_small_tasks(tmp_path, tables.SOLAR_PRODUCTION)
    assert collect_sorted_rows(stores.read(tables.SOLAR_PRODUCTION)) == make_readings(
        1.0, LATE
    )
