"""Compare operators that avoid materializing whole groups with naive reference implementations."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, expr

from heliospark.functions.geo import EARTH_RADIUS_KM, to_point
from heliospark.functions.times import SECOND
from heliospark.operators.chains import cluster_by_distance
from heliospark.operators.components import connected_components
from heliospark.operators.medians import exact_median
from heliospark.operators.neighbourhoods import with_neighbour_medians
from heliospark.operators.sequences import (
    OrderedGroups,
    detect_skewed_sites,
    max_aggregate,
    total,
)
from heliospark.tables import SOLAR_VALUES, Table
from tests.builders import parse_timestamp, make_df
from tests.comparison import assert_same_rows, collect_sorted_rows

SITE_LOCATIONS = Table(
    "placed",
    {
        "site_id": "bigint",
        "north": "double",
        "east": "double",
        "day": "int",
        "value": "double",
    },
)


def haversine_km(site_a: tuple, site_b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*site_a[1:3], *site_b[1:3]))
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def generate_clustered_sites(rng: Random, spread: float) -> list[tuple]:
    """Generate sites near a town, the antimeridian and a pole; a third are (nearly) co-located."""
    centres = [
        (40.0, -75.0, spread),
        (0.0, 180.0, spread),
        (90 - spread, 0.0, spread),
    ] * 40
    centres += [(40.0, -75.0, spread / 50)] * 40 + [(40.0, -75.0, 0.0)] * 20
    return [
        (
            site,
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for site, (lat, lon, jitter) in enumerate(centres)
    ]


def create_locations_df(spark, rows: list[tuple]):
    point = to_point(col("north"), col("east")).alias("point")
    return make_df(spark, SITE_LOCATIONS, rows).select("site_id", "day", "value", point)


def group_nodes_by_label(node_labels: list[tuple]) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }


@pytest.mark.parametrize("split", [None, "site_id = 1", "true"])
def test_ordered_groups_match_reference_with_and_without_splitting(spark, split):
    rng, rows, expected = Random(0), [], []
    for site in (1, 2):
        timestamps = sorted(
            parse_timestamp("00:00") + second * SECOND
            for second in rng.sample(range(900), 40)
        )
        values = [
            rng.choice([None, None, float(rng.randrange(-9, 9))]) for _ in timestamps
        ]
        rows += [(site, ts, value) for ts, value in zip(timestamps, values)]
        adjacent_timestamps = zip(
            [None, *timestamps], timestamps, [*timestamps[1:], None]
        )
        for i, (prev_ts, ts, next_ts) in enumerate(adjacent_timestamps):
            preceding_values = [value for value in values[:i] if value is not None]
            running_values = [value for value in values[: i + 1] if value is not None]
            aggregates = (
                max(preceding_values, default=None),
                sum(running_values) if running_values else None,
            )
            expected.append((site, ts, prev_ts, next_ts, *aggregates))

    ordering = OrderedGroups.by_time(
        ["site_id"], "date", expr(split) if split else None
    )
    result_df = ordering.with_previous(make_df(spark, SOLAR_VALUES, rows), "date")
    result_df = ordering.fold_before(
        ordering.with_next(result_df, "date"), most=max_aggregate("value")
    )
    result_df = ordering.fold_through(result_df, sum=total("value"))
    columns = ["site_id", "date", col("previous.date").alias("before")]
    columns += [col("next.date").alias("after"), "most", "sum"]
    assert_same_rows(collect_sorted_rows(result_df.select(*columns)), expected)


def test_no_skewed_sites_at_default_threshold(spark):
    assert (
        detect_skewed_sites(
            make_df(spark, SOLAR_VALUES, [(1, parse_timestamp("00:00"))])
        )
        is None
    )


def test_exact_median_with_ties_signs_and_close_values(spark):
    rng = Random(0)
    samplers = [
        rng.random,
        lambda: 5 + rng.random() / 1e6,
        lambda: rng.choice([-3.0, 0.0, 1e9]),
    ]
    groups = [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 3, 4, 100, 101)
    ]
    rows = [(site, None, value) for site, group in enumerate(groups) for value in group]
    result_df = exact_median(make_df(spark, SOLAR_VALUES, rows), ["site_id"], "value")
    assert collect_sorted_rows(result_df) == [
        (site, len(group), median(group)) for site, group in enumerate(groups)
    ]


@pytest.mark.parametrize("short_list, tile_side", [(1000, 1000), (20, 1000), (20, 7)])
def test_neighbour_medians_match_brute_force(spark, short_list, tile_side):
    rng = Random(0)
    rows = [
        (*site, day, rng.choice([0.0, 1.0, rng.random(), rng.random()]))
        for site in generate_clustered_sites(rng, spread=0.4)
        for day in rng.sample(range(3), 2)
    ]
    expected = []
    for row in rows:
        same_day_rows = (
            other for other in rows if other[3] == row[3] and other is not row
        )
        neighbour_values = [
            other[4] for other in same_day_rows if haversine_km(row, other) <= 15
        ]
        expected.append(
            (
                row[0],
                row[3],
                len(neighbour_values),
                median(neighbour_values) if neighbour_values else None,
            )
        )
    result_df = with_neighbour_medians(
        create_locations_df(spark, rows), 15.0, short_list, tile_side
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select("site_id", "day", "neighbours", "median")),
        expected,
    )


@pytest.mark.parametrize(
    "beyond_km, neighbours", [(-1e-10, {1}), (0.0, {0, 1}), (1e-10, {0})]
)
def test_pairs_at_radius_boundary_match_in_sparse_and_dense_cells(
    spark, beyond_km, neighbours
):
    separation_deg = math.degrees((15 + beyond_km) / EARTH_RADIUS_KM)
    rows = [
        (n, n // 2 - 30.3 + n % 2 * separation_deg, n // 2 * 2.7, 0, float(n))
        for n in range(120)
    ]
    sparse_rows, dense_rows = (
        collect_sorted_rows(
            with_neighbour_medians(
                create_locations_df(spark, rows), 15.0, dense_threshold
            ).drop("point")
        )
        for dense_threshold in (128, 0)
    )
    assert sparse_rows == dense_rows and {row[3] for row in sparse_rows} == neighbours


@pytest.mark.parametrize("chunk_size", [256, 2])
def test_cluster_by_distance_matches_brute_force(spark, chunk_size):
    sites = generate_clustered_sites(Random(1), spread=0.09)
    labels = list(range(len(sites)))
    for site_a, site_b in combinations(sites, 2):
        if haversine_km(site_a, site_b) <= 3:
            labels = [
                labels[site_a[0]] if label == labels[site_b[0]] else label
                for label in labels
            ]
    result_df = cluster_by_distance(
        create_locations_df(spark, sites).select("site_id", "point"), 3.0, chunk_size
    )
    assert group_nodes_by_label(collect_sorted_rows(result_df)) == group_nodes_by_label(
        list(enumerate(labels))
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = make_df(
        spark, Table("edges", {"a": "bigint", "b": "bigint"}), chain + star + star
    )
    expected = {frozenset(range(301)), frozenset(range(1000, 1100))}
    assert (
        group_nodes_by_label(collect_sorted_rows(connected_components(edges_df)))
        == expected
    )
