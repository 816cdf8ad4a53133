"""Tests that a run distributes each feed's payload decoding across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from heliospark import tables
from heliospark.feeds import ENERGY, POWER
from heliospark.plans.feed_run import run_feeds
from tests.builders import (
    parse_timestamp,
    make_payload,
    make_quarter_hours,
    make_readings_body,
    write_tables,
)
from tests.comparison import collect_sorted_rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def small_partitions_stay_apart(spark) -> Iterator[None]:
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


def test_payloads_from_single_input_file_are_staged_by_multiple_tasks(
    spark, tmp_path, small_partitions_stay_apart
):
    sites = range(60)
    times = make_quarter_hours(parse_timestamp("11:00"), 2)
    as_of = parse_timestamp("12:00")
    body = make_readings_body((time, 2.5) for time in times)
    payloads = [
        make_payload(site, feed.name, as_of, body)
        for site in sites
        for feed in (ENERGY, POWER)
    ]
    input_dir = write_tables(tmp_path / "input", {tables.PAYLOADS: payloads})
    stores = run_feeds(spark, input_dir, str(tmp_path / "run"), loads=())

    expected_rows = [(site, as_of, str(time), 2.5) for site in sites for time in times]
    for store_name, store in stores.by_name().items():
        for staging_table in (ENERGY.staging, POWER.staging):
            assert collect_sorted_rows(store.read(staging_table)) == expected_rows
            files = tmp_path.glob(
                f"run/{store_name}/{staging_table.name}.parquet/part-*"
            )
            assert max(pq.read_metadata(file).num_rows for file in files) <= 0.75 * len(
                expected_rows
            )
