"""Tests for model accuracy on the holdout set and for invariants that hold on any input."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from heliospark import tables
from heliospark.models import digests, queries
from heliospark.models.cloud_lines import fit_huber_regressions
from tests import odd_fleet
from tests.builders import make_df, write_tables
from tests.comparison import read_pandas, collect_sorted_rows

# Prediction columns for each model evaluated on the holdout set.
PREDICTION_COLUMNS = {
    "production_forecast_model": ["predicted_wh"],
    "production_forecast_intervals": ["low_wh", "high_wh"],
    "low_yield_classifier": ["probability"],
    "hourly_production_model": ["predicted_wh"],
}


def run_model_query(spark, name: str, data_dir: str) -> pd.DataFrame:
    result = getattr(queries, name)(spark, data_dir).toArrow().to_pandas()
    sort_keys = result.columns.intersection(["site_id", "day", "hour_of_day"])
    return result.sort_values(list(sort_keys), ignore_index=True)


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with altered production values in the holdout period."""
    fleet = odd_fleet.generate_tables()
    holdout_start = queries.HELD_OUT_FROM
    for table in (tables.SOLAR_PRODUCTION, tables.SOLAR_VALUES):
        fleet[table] = [
            (
                site,
                time,
                value and value * 9 if time.date() >= holdout_start else value,
                *rest,
            )
            for site, time, value, *rest in fleet[table]
        ]
    return write_tables(tmp_path_factory.mktemp("future"), fleet)


@pytest.mark.parametrize(
    "name", ["production_forecast_model", "hourly_production_model"]
)
def test_mae_is_at_least_ten_percent_below_site_mean_baseline(spark, sample_dir, name):
    result = run_model_query(spark, name, sample_dir)
    mae = (result.predicted_wh - result.actual_wh).abs().mean()
    assert (
        len(result) >= 150
        and mae <= 0.9 * (result.baseline_wh - result.actual_wh).abs().mean()
    )


def test_prediction_interval_coverage_is_about_eighty_percent(spark, large_sample_dir):
    result = run_model_query(spark, "production_forecast_intervals", large_sample_dir)
    assert 0.7 <= result.actual_wh.between(result.low_wh, result.high_wh).mean() <= 0.9
    assert 0 < (result.high_wh - result.low_wh).mean() <= result.baseline_wh.mean()


def test_low_yield_classifier_meets_minimum_auc(spark, sample_dir):
    result = run_model_query(spark, "low_yield_classifier", sample_dir)
    positive_scores, negative_scores = (
        result.probability[result.is_low == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.7
    assert result.probability.between(0, 1).all()


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_edge_case_predictions_are_valid_and_have_no_holdout_leakage(
    spark, odd_dir, other_future_dir, name
):
    result, altered_result = (
        run_model_query(spark, name, data_dir)
        for data_dir in (odd_dir, other_future_dir)
    )
    predictions = result[PREDICTION_COLUMNS[name]]
    assert (
        len(result) > 0
        and np.isfinite(predictions).all(axis=None)
        and predictions.min().min() >= 0
    )
    assert predictions.equals(
        altered_result[PREDICTION_COLUMNS[name]]
    ) and not result.equals(altered_result)


def test_production_outlook_is_lower_on_days_with_precipitation(spark, sample_dir):
    result = run_model_query(spark, "production_outlook", sample_dir)
    totals = result.groupby("day_precip")[["predicted_wh", "usual_wh"]].sum()
    ratios = totals.predicted_wh / totals.usual_wh
    assert result.days_ahead.min() >= 1 and ratios[True] < ratios[False]
    assert 0.5 <= result.predicted_wh.sum() / result.usual_wh.sum() <= 1.5


def test_every_registered_site_gets_one_digest_per_day(spark, odd_dir, tmp_path):
    for _ in range(2):
        outbox_df = queries.subscription_digests(
            spark, odd_dir, output_dir=str(tmp_path)
        )
    messages = collect_sorted_rows(outbox_df.select("site_id", "message"))
    assert [site for site, _ in messages] == sorted(site[0] for site in odd_fleet.SITES)
    assert dict(messages)[7] == "No recent readings.\nNo outlook is available."


def test_digest_formats_subject_and_message(spark):
    def make_single_row_df(day: int, columns: str):
        return spark.sql(f"SELECT 1L site_id, DATE '2024-01-{day}' day, {columns}")

    digest = digests.build_digests(
        make_df(spark, tables.SITES, [(1, " Old\nMill ")]),
        make_single_row_df(19, "12345D energy_wh"),
        make_single_row_df(
            20, "'Sunny' day_phrase, 30L min_temp, 41L max_temp, 9.5D daylight"
        ),
        make_single_row_df(21, "'Showers' day_phrase, 800D predicted_wh"),
        date(2024, 1, 20),
    ).first()
    assert digest.subject == "Solar digest for Old Mill, 2024-01-20"
    assert digest.message.splitlines() == [
        "Last 7 days: 12.3 kWh",
        "Today: Sunny, 30 to 41 °F, 9.5 hours of daylight",
        "Expected:",
        "  2024-01-21: 0.8 kWh, Showers",
    ]


def test_huber_regressions_converge_to_minimum_loss(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 100, 60)
    groups = {
        "exact": (x, 4000 - 30 * x),
        "spiked": (
            x,
            4000 - 30 * x + rng.normal(0, 400, 60) + 1e6 * (rng.random(60) < 0.1),
        ),
        "wild": (x, rng.normal(0, 5000, 60)),
        "wilder": (x, np.random.default_rng(81).normal(0, 1e5, 60)),
        "one cloud cover": (np.full(60, 50.0), x),
        "too few": (x[:5], x[:5]),
    }
    points_table = tables.Table(
        "points", {"group": "string", "x": "double", "y": "double"}
    )
    rows = [
        (name, *point) for name, columns in groups.items() for point in zip(*columns)
    ]
    fits = collect_sorted_rows(
        fit_huber_regressions(
            make_df(spark, points_table, rows), "group", 500.0, fewest_points=20
        )
    )
    assert [row[:2] for row in fits] == [(name, 60) for name in list(groups)[:4]]

    for name, _, intercept, slope, mean_loss in fits:
        (x, y), residuals = groups[name], np.zeros(60)
        for _ in range(2000):
            weights = np.sqrt(500 / np.maximum(np.abs(residuals), 500))
            residuals = y - np.polyval(np.polyfit(x, y, 1, w=weights), x)
        assert mean_loss == pytest.approx(
            huber_loss(y - intercept - slope * x, 500), abs=1e-9
        )
        assert mean_loss <= 1.001 * huber_loss(residuals, 500) + 1e-9


def test_yield_decreases_with_cloud_cover_in_most_time_zones(spark, sample_dir):
    assert (
        run_model_query(spark, "robust_cloud_response", sample_dir).slope.median() < 0
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_every_site_is_assigned_to_nearest_centroid(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result = run_model_query(spark, "site_profile_clusters", data_dir)
    positive_readings = read_pandas(data_dir, "solar_values").query("value > 0")
    energy = positive_readings.pivot_table(
        "value", "site_id", positive_readings.date.dt.hour, "sum", fill_value=0
    )
    expected_profiles = energy.reindex(columns=range(24), fill_value=0).div(
        energy.sum(axis=1), axis=0
    )
    profiles = np.stack(result.profile)
    np.testing.assert_allclose(profiles, expected_profiles)

    centroids = np.stack(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[result.index, result.cluster], atol=1e-12
    )
    assert (result.distance <= distances.min(axis=1) + 1e-4).all()
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
