"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import pytest

from heliospark.reports import queries
from tests.comparison import read_pandas, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_power_quantiles_are_within_rank_error(spark, data_dir):
    power = read_pandas(data_dir, "solar_power_values").query("watts > 0")
    time = power.time_recorded.dt
    groups = power.groupby([time.to_period("M").dt.start_time.dt.date, time.hour]).watts
    result = collect_sorted_rows(queries.approx_power_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == groups.size().to_dict()
    for month, hour, row_count, *estimates in result:
        watts = groups.get_group((month, hour))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (watts < estimate).sum() <= (quantile + 0.002) * row_count + 1
            assert (watts <= estimate).sum() >= (quantile - 0.002) * row_count - 1


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    staged = read_pandas(data_dir, "raw_solar_energy").dropna()
    periods = dict(iter(staged.groupby(staged.as_of.dt.strftime("%Y-%m-%d")))) | {
        "all": staged
    }
    result = collect_sorted_rows(queries.approx_distinct_readings(spark, data_dir))
    assert [row[:2] for row in result] == [
        (name, len(rows)) for name, rows in periods.items()
    ]
    for period, _, estimate in result:
        exact_count = len(periods[period].drop_duplicates(["site_id", "date"]))
        assert estimate == pytest.approx(exact_count, rel=0.03)


def test_busiest_sites_include_heavy_hitters_and_exclude_infrequent_sites(
    spark, data_dir
):
    result = collect_sorted_rows(queries.approx_busiest_sites(spark, data_dir))
    for feed in ("energy", "power"):
        counts = read_pandas(data_dir, f"raw_solar_{feed}").site_id.value_counts()
        shares = counts / counts.sum()
        heavy_hitters = {
            site: (estimate, total_rows)
            for row_feed, site, estimate, total_rows in result
            if row_feed == feed
        }
        assert (
            set(shares[shares >= 0.02].index)
            <= set(heavy_hitters)
            <= set(shares[shares >= 0.01].index)
        )
        for site, (estimate, total_rows) in heavy_hitters.items():
            assert (
                total_rows == counts.sum()
                and abs(estimate - counts[site]) <= 0.0005 * total_rows
            )
