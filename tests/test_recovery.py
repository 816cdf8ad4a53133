"""Tests for recovering one store from the other and running reports on the fallback alone."""

from __future__ import annotations

from pathlib import Path

import pytest

from heliospark import tables
from heliospark.catalog import run_on_store
from heliospark.plans import recovery
from heliospark.plans.feed_run import run_feeds
from heliospark.sources.parquet_store import ParquetStore
from tests.builders import (
    parse_timestamp,
    make_df,
    january_date,
    make_payload,
    make_readings_body,
    write_tables,
)
from tests.comparison import collect_sorted_rows
from tests.test_feed_run import inject_append_failure

STAMP = parse_timestamp("13:25")
PROMOTED_AT = parse_timestamp("14:00")
NEXT_RUN = parse_timestamp("14:25")


def five_day(
    site: int, day: int | None = 1, kind: str = "", high: float = 40.0
) -> tuple:
    return site, STAMP, day and january_date(day), 1.0, high, "Sunny", True, kind, ""


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture
def fallback(spark, stores) -> ParquetStore:
    rows_by_table = {
        tables.SOLAR_VALUES: [
            (1, parse_timestamp("07:00"), 0.0),
            (1, parse_timestamp("12:00"), 2.0),
            (1, parse_timestamp("23:00"), None),
        ],
        tables.SOLAR_POWER_VALUES: [(1, parse_timestamp("12:00"), 8.0)],
        tables.FIVE_DAY_FALLBACK: [five_day(1)],
        tables.DAILY_FALLBACK: [
            (
                1,
                STAMP,
                "zone",
                0,
                january_date(1),
                parse_timestamp("07:00"),
                parse_timestamp("17:00"),
            )
        ]
        * 2,
    }
    for table, rows in rows_by_table.items():
        stores.fallback.replace(table, make_df(spark, table, rows))
    return ParquetStore(spark, stores.fallback.root.path, read_only=True)


def test_interrupted_promotion_resumes_and_feed_runs_continue(
    spark, stores, fallback, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_append_failure(patch, tables.DAILY_HISTORY)
        recovery.promote_fallback(fallback, stores.warehouse, PROMOTED_AT)
    recovery.promote_fallback(fallback, stores.warehouse, PROMOTED_AT)

    body = make_readings_body(
        [(parse_timestamp("07:00"), 0.0), (parse_timestamp("12:15"), 3.0)]
    )
    input_tables = {tables.PAYLOADS: [make_payload(1, "energy", NEXT_RUN, body)]}
    run_feeds(
        spark, write_tables(tmp_path / "input", input_tables), str(tmp_path / "stores")
    )
    files_before = list_part_files(tmp_path)
    recovery.promote_fallback(fallback, stores.warehouse, PROMOTED_AT)
    assert list_part_files(tmp_path) == files_before
    assert collect_sorted_rows(stores.read(tables.SOLAR_PRODUCTION)) == [
        (1, parse_timestamp("07:00"), 0.0, PROMOTED_AT),
        (1, parse_timestamp("12:00"), 2.0, PROMOTED_AT),
        (1, parse_timestamp("12:15"), 3.0, NEXT_RUN),
    ]
    assert stores.read(tables.DAILY_HISTORY).count() == 2
    assert collect_sorted_rows(
        stores.read(tables.COMBINED_WEATHER).select("daylight")
    ) == [(10.0,)]


def test_reports_run_on_store_and_read_missing_tables_from_directory(
    spark, fallback, tmp_path
):
    report_df = run_on_store(spark, "fallback_daily_report", fallback)
    assert collect_sorted_rows(report_df) == [
        (1, january_date(1), 2.0, 2, 8.0, 40.0, "Sunny", True, None, 10.0)
    ]
    with pytest.raises(FileNotFoundError, match="sites"):
        run_on_store(spark, "daily_peak_power", fallback)
    sites_dir = write_tables(
        tmp_path / "register", {tables.SITES: [(1, *[None] * 4, 0.016)]}
    )
    peak = run_on_store(spark, "daily_peak_power", fallback, sites_dir).first()
    assert peak.share_of_rating == 0.5
    with pytest.raises(PermissionError):
        fallback.replace(tables.SITES, tables.SITES.empty(spark))


def test_sync_copies_full_snapshots_and_is_idempotent(spark, stores, tmp_path):
    long_text, truncated_text = "y" * 60, "y" * 50
    warehouse_rows = [
        five_day(1, kind=long_text),
        five_day(2),
        five_day(3, kind=long_text),
    ]
    warehouse_rows += [five_day(5), five_day(5), five_day(6, None)]
    fallback_rows = [
        five_day(1, kind=truncated_text),
        five_day(2, high=41.0),
        five_day(4),
        five_day(4, 2),
    ]
    history_table = tables.FIVE_DAY_HISTORY
    fallback_table = tables.FIVE_DAY_FALLBACK
    stores.warehouse.append(
        history_table, make_df(spark, history_table, warehouse_rows)
    )
    stores.fallback.upsert(
        fallback_table, make_df(spark, fallback_table, fallback_rows)
    )

    assert [
        row[3:] for row in collect_sorted_rows(recovery.sync_forecasts(stores))
    ] == [
        ("equal", 1, 1),
        ("different", 1, 1),
        ("to_fallback", 1, 1),
        ("to_warehouse", 2, 2),
        ("refused", 2, 0),
        ("refused", 1, 0),
    ]
    assert five_day(3, kind=truncated_text) in collect_sorted_rows(
        stores.read(fallback_table)
    )
    rejected_df = stores.read(recovery.REJECTED_SNAPSHOTS).select("site_id", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (5, "repeated_key"),
        (5, "repeated_key"),
        (6, "null_key"),
    ]

    files_before = list_part_files(tmp_path)
    rerun_statuses = [
        row[3] for row in collect_sorted_rows(recovery.sync_forecasts(stores))
    ]
    assert rerun_statuses == [
        "equal",
        "different",
        "equal",
        "equal",
        "refused",
        "refused",
    ]
    assert list_part_files(tmp_path) == files_before
