"""Tests for physical plan properties that must hold regardless of data size."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from heliospark import tables
from heliospark.catalog import QUERIES
from heliospark.feeds import ENERGY
from heliospark.operators import pulls
from heliospark.operators.spans import Span
from heliospark.operators.weather import Histories, combine_weather
from heliospark.reports.production import aggregate_daily_production
from tests.builders import parse_timestamp, make_df, january_date

ANALYSIS_QUERIES = [
    name for name in QUERIES if re.search("reports|quality", QUERIES[name].__module__)
]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(pulls, "MOST_BROADCAST_PULLS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, odd_dir, name):
    plan = get_query_plan(QUERIES[name](spark, odd_dir))
    assert not re.findall(
        r"Cartesian|NestedLoop|BroadcastExchange|Python|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("name", ["energy_window", "power_window"])
def test_window_queries_do_not_shuffle(spark, odd_dir, name):
    assert "Exchange" not in get_query_plan(QUERIES[name](spark, odd_dir))


def test_fleet_output_scans_only_readings_and_sites_once_each(spark, odd_dir):
    scans = re.findall(
        r"Location: .*/(\w+)",
        get_query_plan(QUERIES["fleet_output_utc"](spark, odd_dir)),
    )
    assert sorted(scans) == ["sites", "solar_values"]


def test_combined_weather_prunes_daily_history_columns_to_sun_times(spark, odd_dir):
    plan = get_query_plan(combine_weather(Histories.read(spark, odd_dir)))
    assert "forecast_date:date,sunrise:timestamp_ntz,sunset:timestamp_ntz>" in plan
    assert "timezone" not in plan and "Window" not in plan


def test_log_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    plan = get_query_plan(
        aggregate_daily_production(tables.SOLAR_PRODUCTION.read(spark, odd_dir))
    )
    assert "partial_max(struct(time_inserted" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["daylight_outages", "latest_daily_forecast"])
def test_aggregated_side_is_broadcast_when_both_inputs_are_small(
    spark, sample_dir, name
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan_before_broadcast = get_query_plan(QUERIES[name](spark, sample_dir)).split(
        ") BroadcastExchange"
    )[0]
    assert sample_dir not in re.findall("Location: .*", plan_before_broadcast)[-1]


def test_date_range_read_uses_partition_pruning(spark, stores):
    log_table = tables.SOLAR_PRODUCTION
    stores.warehouse.append(
        log_table,
        make_df(
            spark,
            log_table,
            [(1, parse_timestamp("12:00"), 1.0, parse_timestamp("13:00"))],
        ),
    )
    plan = get_query_plan(
        stores.warehouse.read(log_table, Span(january_date(2), january_date(3)))
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-02.*<= 2024-01-03", plan)


def test_rejected_pulls_are_broadcast_only_within_count_threshold(
    spark, odd_dir, monkeypatch
):
    audited = pulls.AuditedPulls.of(ENERGY.staging.read(spark, odd_dir), ENERGY)
    for threshold, expect_broadcast in (
        (audited.flawed, True),
        (audited.flawed - 1, False),
    ):
        monkeypatch.setattr(pulls, "MOST_BROADCAST_PULLS", threshold)
        assert (
            "BroadcastExchange" in get_query_plan(audited.accepted_rows(keyed=True))
        ) == expect_broadcast
