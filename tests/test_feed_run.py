"""End-to-end tests of the scheduled run: incremental loads, failure recovery and idempotency."""

from __future__ import annotations

import uuid
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from heliospark import tables
from heliospark.plans.csv_load import ALL_LOADS, ALL_TARGETS
from heliospark.plans.feed_run import FINISHED_LOADS, SCHEDULED_TARGETS, run_feeds
from heliospark.plans.loads import LoadStoppedError, StoreWriteError
from heliospark.sources.jdbc_store import JdbcStore
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import Stores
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
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.one_by_one import ReferenceLoader

PAYLOADS = odd_fleet.payloads(seed=5)
MEDIAN_AS_OF = sorted(row[3] for row in PAYLOADS)[len(PAYLOADS) // 2]
EARLIER_PAYLOADS = [row for row in PAYLOADS if row[3] < MEDIAN_AS_OF]


def deliver(tmp_path: Path, rows: list[tuple]) -> str:
    return write_tables(tmp_path / uuid.uuid4().hex, {tables.PAYLOADS: rows})


def assert_loaded(
    stores: Stores, payloads: list[tuple], targets=SCHEDULED_TARGETS
) -> None:
    reference = ReferenceLoader().load(payloads)
    for target in targets:
        assert_same_rows(
            collect_sorted_rows(stores.read(target)), reference.rows(target)
        )


def inject_append_failure(
    patch: pytest.MonkeyPatch, failing_table: tables.Table
) -> None:
    original_append = ParquetStore.append

    def append_or_fail(store, table, *args):
        if table is failing_table:
            raise OSError(f"cannot write {table.name}")
        original_append(store, table, *args)

    patch.setattr(ParquetStore, "append", append_or_fail)


def test_overlapping_batches_into_jdbc_store_match_reference_loader(spark, tmp_path):
    jdbc_store = JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    overlapping_payloads = [
        row for row in PAYLOADS if row[3] > MEDIAN_AS_OF - timedelta(hours=5)
    ]
    for rows in (EARLIER_PAYLOADS, overlapping_payloads):
        input_dir = deliver(tmp_path, rows)
        output_dir = str(tmp_path / "out")
        stores = run_feeds(
            spark, input_dir, output_dir, fallback=jdbc_store, loads=ALL_LOADS
        )
    assert_loaded(stores, PAYLOADS, ALL_TARGETS)


def test_interrupted_run_resumes_before_next_run_and_rerun_is_idempotent(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    write_counter = count()
    with pytest.raises(LoadStoppedError):
        partial_input_dir = deliver(tmp_path, EARLIER_PAYLOADS)
        run_feeds(
            spark,
            partial_input_dir,
            str(output_dir),
            should_stop=lambda: next(write_counter) >= 3,
        )
    stores = Stores.under(spark, str(output_dir))
    assert sum(stores.home_of(target).has(target) for target in SCHEDULED_TARGETS) == 3

    full_input_dir = deliver(tmp_path, PAYLOADS)
    assert_loaded(run_feeds(spark, full_input_dir, str(output_dir)), PAYLOADS)
    assert not stores.fallback.has(tables.SOLAR_POWER_VALUES)
    assert stores.fallback.read(tables.RAW_SOLAR_POWER).count() > 0
    response_keys = {(site, feed, as_of) for site, feed, _, as_of, *_ in PAYLOADS}
    assert sum(
        row[2] for row in collect_sorted_rows(stores.read(FINISHED_LOADS))
    ) == len(response_keys)

    files_before = set(output_dir.rglob("*.parquet"))
    run_feeds(spark, full_input_dir, str(output_dir))
    assert set(output_dir.rglob("*.parquet")) == files_before


def test_retry_after_final_write_failure_does_not_treat_own_output_as_history(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_append_failure(patch, FINISHED_LOADS)
        run_feeds(spark, deliver(tmp_path, EARLIER_PAYLOADS), output_dir)
    assert_loaded(run_feeds(spark, None, output_dir), EARLIER_PAYLOADS)


def test_history_write_failure_aborts_run_before_writing_combined_table(
    spark, tmp_path
):
    rows = [
        make_payload(
            1,
            "five_day",
            parse_timestamp("00:25"),
            make_five_day_body(five_day_element(january_date(1))),
        ),
        make_payload(
            1,
            "daily",
            parse_timestamp("00:25"),
            make_daily_body(daily_element(january_date(1))),
        ),
    ]
    output_dir = str(tmp_path / "out")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="daily_history"
    ):
        inject_append_failure(patch, tables.DAILY_HISTORY)
        run_feeds(spark, deliver(tmp_path, rows), output_dir)
    assert not Stores.under(spark, output_dir).warehouse.has(tables.COMBINED_WEATHER)
    assert_loaded(run_feeds(spark, None, output_dir), rows)


@pytest.mark.parametrize("down", [tables.WAREHOUSE, tables.FALLBACK])
def test_healthy_store_keeps_loading_and_failed_store_catches_up_after_outage(
    spark, tmp_path, down
):
    output_dir = tmp_path / "out"
    store_overrides = {down: ParquetStore(spark, "unreachable://store")}
    for rows in (EARLIER_PAYLOADS, PAYLOADS):
        with pytest.raises(StoreWriteError) as exc_info:
            run_feeds(
                spark, deliver(tmp_path, rows), str(output_dir), **store_overrides
            )
        assert list(exc_info.value.errors) == [down]
    available_targets = [target for target in SCHEDULED_TARGETS if target.home != down]
    assert_loaded(Stores.under(spark, str(output_dir)), PAYLOADS, available_targets)

    files_before = set(output_dir.rglob("part-*"))
    assert_loaded(run_feeds(spark, None, str(output_dir)), PAYLOADS)
    assert files_before <= set(output_dir.rglob("part-*"))
