"""Linear regressions of energy on cloud cover: least squares per site and Huber per time zone.

All groups are fitted together using aggregations, without collecting any group's points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from heliospark.folders import ScratchSpace, materialize
from heliospark.functions.values import all_not_null, zero_if_null
from heliospark.models.daily_energy import MIN_TRAINING_DAYS
from heliospark.operators.site_days import (
    SITE_DAY_KEY,
    aggregate_daily_energy,
    compute_daily_yield,
)
from heliospark.reports.weather import get_latest_cloud_cover, build_day_ahead_features

# Reweighting alone can converge slowly, so each iteration also tries these step multipliers.
_STEP_LENGTHS = [1, 2, 4, 16, 64, 512]


def site_cloud_regression(readings: DataFrame, daily_forecasts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily energy on latest forecast cloud cover per site."""
    regr_cols = ("energy_wh", "cloud_pct")
    points = aggregate_daily_energy(readings).join(
        get_latest_cloud_cover(daily_forecasts), SITE_DAY_KEY
    )
    fits = points.groupBy("site_id").agg(
        count("*").alias("days"),
        regr_intercept(*regr_cols).alias("intercept"),
        regr_slope(*regr_cols).alias("slope"),
        when(_varies("energy_wh"), regr_r2(*regr_cols)).alias("r_squared"),
        _varies("cloud_pct").alias("has_line"),
    )
    return fits.where((col("days") >= MIN_TRAINING_DAYS) & col("has_line")).drop(
        "has_line"
    )


def backtest_site_regressions(
    readings: DataFrame, daily_forecasts: DataFrame
) -> DataFrame:
    """Predict each day from a regression on the site's earlier days, simulating daily retraining.

    The regression uses an expanding window, so all of a site's fits take one pass over its days.
    """
    regr_cols = ("energy_wh", "cloud_pct")
    training_window = (
        Window.partitionBy("site_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intercept = regr_intercept(*regr_cols).over(training_window)
    slope = regr_slope(*regr_cols).over(training_window)
    points = build_day_ahead_features(readings, daily_forecasts).where(
        all_not_null("cloud_pct")
    )
    predictions = points.select(
        *SITE_DAY_KEY,
        count("*").over(training_window).alias("training_days"),
        col("energy_wh").alias("actual_wh"),
        greatest(intercept + slope * col("cloud_pct"), lit(0.0)).alias("predicted_wh"),
        avg("energy_wh").over(training_window).alias("baseline_wh"),
        (
            F.min("cloud_pct").over(training_window)
            < F.max("cloud_pct").over(training_window)
        ).alias("has_line"),
    )
    has_enough_history = col("training_days") >= MIN_TRAINING_DAYS
    return predictions.where(has_enough_history & col("has_line")).drop("has_line")


def robust_cloud_response(
    readings: DataFrame,
    daily_forecasts: DataFrame,
    sites: DataFrame,
    outlier_threshold: float = 500.0,
    fewest_points: int = 20,
) -> DataFrame:
    """Regress daily yield on cloud cover per time zone, with a fit robust to outages and spikes."""
    yields = compute_daily_yield(readings, sites.where(all_not_null("timezone")))
    points = yields.join(get_latest_cloud_cover(daily_forecasts), SITE_DAY_KEY).select(
        "timezone", col("cloud_pct").alias("x"), col("site_yield").alias("y")
    )
    return fit_huber_regressions(points, "timezone", outlier_threshold, fewest_points)


def fit_huber_regressions(
    points: DataFrame,
    key: str,
    threshold: float,
    fewest_points: int = 2,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` for each ``key``.

    Uses iteratively reweighted least squares (IRLS), with one aggregation per iteration. Each
    iteration also derives a lower bound on the minimum loss from the dual problem. A group
    therefore stops when its mean loss is provably within a relative ``tolerance`` of the minimum,
    and not merely when progress is slow.
    """
    with ScratchSpace(points.sparkSession) as scratch:
        points = scratch.save(points)
        initial_fits = points.groupBy(key).agg(
            _line_struct(regr_intercept("y", "x"), regr_slope("y", "x")).alias("line"),
            _line_struct(lit(None), lit(None)).alias("line_before"),
            (_varies("x") & (count("*") >= fewest_points)).alias("has_line"),
        )
        active_fits, converged_fits = scratch.save(initial_fits.where("has_line")), []
        has_converged = col("mean_loss") <= (1 + tolerance) * col("lower_bound") + 1e-12
        for _ in range(max_iterations):
            evaluated = scratch.save(
                _run_huber_iteration(points.join(active_fits, key), key, threshold)
            )
            converged_fits.append(
                evaluated.where(has_converged).select(
                    key, "points", "line.*", "mean_loss"
                )
            )
            active_fits = evaluated.where(~has_converged).select(
                key, col("next_line").alias("line"), col("line").alias("line_before")
            )
            if active_fits.isEmpty():
                return materialize(reduce(DataFrame.unionByName, converged_fits))
    raise ArithmeticError(f"some lines were not found in {max_iterations} passes")


def _run_huber_iteration(points: DataFrame, key: str, threshold: float) -> DataFrame:
    """Search along each group's last step for the best ``line``, and compute its ``next_line``."""

    def extrapolate(coefficient: str) -> Column:
        step = zero_if_null(
            col(f"line.{coefficient}") - col(f"line_before.{coefficient}")
        )
        return col(f"line.{coefficient}") + (col("length") - 1) * step

    exploded = points.withColumn("length", explode(lit(_STEP_LENGTHS)))
    candidates = exploded.withColumn(
        "line", _line_struct(extrapolate("intercept"), extrapolate("slope"))
    )
    best = F.min(struct("mean_loss", "points", "line", "next_line")).alias("best")
    lower_bound = F.max(when(col("length") == 1, col("lower_bound"))).alias(
        "lower_bound"
    )
    best_fits = (
        _evaluate_lines(candidates, key, threshold).groupBy(key).agg(best, lower_bound)
    )
    return best_fits.select(key, "best.*", "lower_bound")


def _evaluate_lines(points: DataFrame, key: str, threshold: float) -> DataFrame:
    x, y = col("x"), col("y")

    def residual(line_col: str) -> Column:
        return y - col(f"{line_col}.intercept") - col(f"{line_col}.slope") * x

    def weight(line_col: str) -> Column:
        return threshold / greatest(F.abs(residual(line_col)), lit(threshold))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight("line") * value) / F.sum(weight("line"))

    abs_residual = F.abs(residual("line"))
    loss = when(abs_residual <= threshold, abs_residual * abs_residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )

    # A line's residuals satisfy the normal equations under the weights it was fitted with. Scaling
    # the weighted residuals to within the threshold gives a feasible point of the dual problem.
    weighted_residual = weight("line_before") * residual("line")
    scale = threshold / greatest(F.max(F.abs(weighted_residual)), lit(threshold))
    lower_bound = (
        scale * avg(weighted_residual * residual("line"))
        - scale**2 * avg(weighted_residual * weighted_residual) / 2
    )

    mean_x = weighted_mean(x)
    mean_y = weighted_mean(y)
    slope = (weighted_mean(x * y) - mean_x * mean_y) / (
        weighted_mean(x * x) - mean_x * mean_x
    )
    return points.groupBy(key, "length", "line").agg(
        count("*").alias("points"),
        avg(loss).alias("mean_loss"),
        lower_bound.alias("lower_bound"),
        _line_struct(mean_y - slope * mean_x, slope).alias("next_line"),
    )


def _line_struct(intercept: Column, slope: Column) -> Column:
    return struct(intercept, slope).cast("struct<intercept: double, slope: double>")


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
