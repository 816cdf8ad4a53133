"""Site clustering by location and by daily production profile."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    transform,
    zip_with,
)

from heliospark.folders import materialize
from heliospark.functions.geo import to_point
from heliospark.functions.values import all_not_null, zero_if_null
from heliospark.operators.chains import cluster_by_distance
from heliospark.operators.joins import join_aggregate
from heliospark.session import run_concurrently

_HOURS = range(24)
_SITES_PER_PARTITION = 50_000
# Each initialisation runs a few iterations; only the best one is run to convergence.
_TRIAL_ITERATIONS = 15
_MAX_ITERATIONS = 1000


def forecast_areas(sites_df: DataFrame, threshold_km: float = 3.0) -> DataFrame:
    """Group sites into shared forecast areas by single-linkage clustering at ``threshold_km``.

    An area's ID is its lowest site ID. A site without coordinates forms its own area.
    """
    has_coordinates = all_not_null("latitude", "longitude")
    point = to_point(col("latitude"), col("longitude")).alias("point")
    clustered_df = cluster_by_distance(
        sites_df.where(has_coordinates).select("site_id", point), threshold_km
    )
    areas_df = clustered_df.groupBy("group").agg(
        F.min("site_id").alias("area_id"), count("*").alias("area_sites")
    )
    singletons_df = sites_df.where(~has_coordinates).select(
        "site_id", col("site_id").alias("area_id"), lit(1).alias("area_sites")
    )
    return (
        join_aggregate(clustered_df, areas_df, ["group"])
        .drop("group")
        .unionByName(singletons_df)
    )


def build_day_profiles(values_df: DataFrame) -> DataFrame:
    """Build each site's ``profile``: the fraction of its positive energy by hour of day."""
    positive_df = values_df.where(col("value") > 0).withColumn("hour", F.hour("date"))
    hourly_df = positive_df.groupBy("site_id").pivot("hour", list(_HOURS)).sum("value")
    energies = array(*(zero_if_null(col(str(hour))) for hour in _HOURS))
    totals_df = hourly_df.select("site_id", energies.alias("energies")).withColumn(
        "total", aggregate("energies", lit(0.0), lambda acc, energy: acc + energy)
    )
    profile = transform("energies", lambda energy: energy / col("total"))
    return totals_df.select("site_id", profile.alias("profile"))


def cluster_profiles(
    values_df: DataFrame, num_clusters: int = 3, num_trials: int = 6
) -> DataFrame:
    """Cluster the daily profiles with k-means, numbering clusters from morning to afternoon.

    The best of ``num_trials`` initialisations is kept. Profiles are partitioned and sorted by
    site, so initialisation depends only on the data and not on how it was stored or read.
    """
    profiles_df = materialize(build_day_profiles(values_df))
    centroids = _fit_best_centroids(profiles_df, num_clusters, num_trials)
    distances = array(*(_distance_to(lit(centroid)) for centroid in centroids))
    nearest_index = array_position("distances", array_min("distances")) - 1
    assigned_df = profiles_df.withColumn("distances", distances).select(
        *profiles_df.columns, nearest_index.cast("int").alias("cluster")
    )

    # K-means stops just short of its fixed point, so measure distances to the exact cluster means.
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    cluster_means = dict(assigned_df.groupBy("cluster").agg(mean_profile).collect())
    exact_centroids = [
        lit(np.array(cluster_means.get(i, centroid)))
        for i, centroid in enumerate(centroids)
    ]
    return assigned_df.withColumn(
        "distance", _distance_to(array(*exact_centroids)[col("cluster")])
    )


def _fit_best_centroids(
    profiles_df: DataFrame, num_clusters: int, num_trials: int
) -> list[np.ndarray]:
    num_sites = profiles_df.count()
    if not num_sites:
        return [np.zeros(len(_HOURS))]
    partitioned_df = profiles_df.repartition(
        1 + num_sites // _SITES_PER_PARTITION, "site_id"
    )
    training_df = partitioned_df.sortWithinPartitions("site_id").select(
        array_to_vector("profile").alias("features")
    )

    def fit(seed: int, max_iter: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=1e-5, maxIter=max_iter).fit(
            training_df
        )

    trials = (partial(fit, seed, _TRIAL_ITERATIONS) for seed in range(num_trials))
    trial_models = run_concurrently(profiles_df.sparkSession, trials)
    best_model = min(
        trial_models,
        key=lambda model: round(model.summary.trainingCost / num_sites, 12),
    )
    if best_model.summary.numIter == _TRIAL_ITERATIONS:
        best_model = fit(best_model.getSeed(), _MAX_ITERATIONS)
    if best_model.summary.numIter == _MAX_ITERATIONS:
        raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")
    return sorted(
        best_model.clusterCenters(), key=lambda centroid: centroid @ np.array(_HOURS)
    )


def _distance_to(centroid: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centroid, lambda fraction, mean: (fraction - mean) ** 2
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
