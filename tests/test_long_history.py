"""Verify that the cost of an hourly run does not grow with the amount of stored history."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from heliospark import tables
from heliospark.catalog import QUERIES
from heliospark.operators.spans import Span
from heliospark.plans import maintenance
from heliospark.plans.feed_run import SCHEDULED_TARGETS, run_feeds
from tests.builders import (
    parse_timestamp,
    make_daily_body,
    daily_element,
    make_five_day_body,
    five_day_element,
    make_df,
    make_payload,
    make_readings_body,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.one_by_one import ReferenceLoader
from tests.scans import get_scan_metrics, unreadable

# A Wednesday, so the current load week contains three days.
NOW = parse_timestamp("2024-04-10 12:25")


def make_payloads(days_ago: int) -> list[tuple]:
    as_of = NOW - timedelta(days_ago)
    forecast_dates = [as_of.date() + timedelta(lead_days) for lead_days in (0, 1)]
    return [
        make_payload(
            1, "energy", as_of, make_readings_body([(as_of.replace(minute=0), 1.0)])
        ),
        make_payload(
            1,
            "five_day",
            as_of,
            make_five_day_body(*map(five_day_element, forecast_dates)),
        ),
        make_payload(
            1, "daily", as_of, make_daily_body(*map(daily_element, forecast_dates))
        ),
    ]


@pytest.mark.parametrize("days", [10, 100])
def test_loaded_between_scan_size_is_independent_of_history_length(spark, stores, days):
    log_table = tables.SOLAR_PRODUCTION
    warehouse = stores.warehouse
    rows = [
        (1, NOW - timedelta(days_ago), 1.0, NOW - timedelta(days_ago))
        for days_ago in range(days + 1)
    ]
    warehouse.replace(log_table, make_df(spark, log_table, rows[1:]))
    warehouse.append(log_table, make_df(spark, log_table, rows[:1]))
    for _ in range(2):
        loaded_df = warehouse.loaded_between(log_table, Span(NOW, NOW))
        assert (
            get_scan_metrics(loaded_df) == (3, 3)
            and collect_sorted_rows(loaded_df) == rows[:1]
        )
        maintenance.compact_batches(warehouse, log_table)


@pytest.mark.parametrize(
    "name, table, days",
    [
        ("energy_window", tables.SOLAR_VALUES, 31),
        ("power_window", tables.SOLAR_POWER_VALUES, 28),
    ],
)
def test_window_query_prunes_partitions_outside_date_range(
    spark, stores, tmp_path, name, table, days
):
    rows = [(1, NOW - timedelta(days_ago), 1.0) for days_ago in range(50)]
    stores.fallback.upsert(table, make_df(spark, table, rows))
    window_df = QUERIES[name](spark, str(tmp_path / "stores"), date(2024, 4, 1))
    assert get_scan_metrics(window_df) == (days, days)


def test_incremental_run_does_not_read_old_partitions(spark, tmp_path):
    def run_with_payloads(rows: list[tuple]):
        input_dir = write_tables(
            tmp_path / f"input-{len(rows)}", {tables.PAYLOADS: rows}
        )
        return run_feeds(spark, input_dir, str(tmp_path / "out"))

    historical_payloads = [
        row for days_ago in (60, 40, 20, 1) for row in make_payloads(days_ago)
    ]
    stores = run_with_payloads(historical_payloads)
    for target in SCHEDULED_TARGETS:
        maintenance.compact_batches(stores.warehouse, target)
    with unreadable(tmp_path.glob("out/**/partition_day=2024-0[23]-*/*.parquet")):
        run_with_payloads(make_payloads(0))
    reference = ReferenceLoader().load(historical_payloads + make_payloads(0))
    for target in SCHEDULED_TARGETS:
        assert_same_rows(
            collect_sorted_rows(stores.read(target)), reference.rows(target)
        )
