"""Exact medians over each site's neighbours, computed without materialising site pairs.

Space is divided into cubic grid cells twice as wide as the search radius. Each site is replicated
to the eight cells its radius can overlap, so the candidate list of a point's own cell contains all
of its neighbours.

A cell's daily candidate list is usually small enough to search as one array. A large list is
range-partitioned by value into bands, and the cell's query points are hashed into chunks. Each
(band, chunk) pair forms a tile of bounded size. The first pass over the tiles counts each point's
neighbours per band, and the second reads the middle values from the bands that contain them. Sites
at the same point share one query. Both paths use the same arithmetic, so a pair exactly on the
radius boundary gets the same result regardless of cell density.
"""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from heliospark.folders import materialize
from heliospark.functions.geo import (
    AXES,
    grid_cell,
    chord_km,
    is_within_distance,
    build_axis_struct,
)
from heliospark.functions.values import zero_if_null
from heliospark.operators import tiles
from heliospark.operators.joins import join_without_broadcast
from heliospark.operators.sequences import OrderedGroups, total

# Pickle the tiles module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tiles)

_LIST_KEY = ["cell", "day"]
_TILE_KEY = [*_LIST_KEY, "band", "chunk"]
_CENTRE_KEY = ["point", "day"]

# Number of middle values of a sorted list needed for the median excluding a site's own value.
_MIDDLE_VALUES = 3


def with_neighbour_medians(
    df: DataFrame, radius_km: float, max_array_size: int = 128, tile_size: int = 16_384
) -> DataFrame:
    """Add each site-day's count of ``neighbours`` and the ``median`` of their values.

    ``df`` has one row per ``site_id`` and ``day``, with a ``point`` and a ``value``. Neighbours
    are the other rows for that day within ``radius_km``. The median is null if there are none.
    """
    cell_size_km = 2 * chord_km(radius_km)
    site_cells_df = materialize(
        df.withColumn("cell", grid_cell(col("point"), cell_size_km))
    )
    candidates_df = site_cells_df.withColumn(
        "cell", explode(_reachable_cells(col("point"), cell_size_km))
    )
    dense_counts_df = (
        candidates_df.groupBy(*_LIST_KEY).count().where(col("count") > max_array_size)
    )
    dense_cells_df = materialize(
        dense_counts_df.select(
            *_LIST_KEY, ceil(col("count") / tile_size).alias("bands")
        )
    )

    if dense_cells_df.isEmpty():
        result_df = _search_arrays(site_cells_df, candidates_df, radius_km)
    else:
        result_df = _search_arrays(
            site_cells_df,
            candidates_df.join(dense_cells_df, _LIST_KEY, "left_anti"),
            radius_km,
        )
        dense_sites_df = site_cells_df.join(dense_cells_df, _LIST_KEY)
        result_df = result_df.unionByName(
            _search_tiles(dense_sites_df, candidates_df, radius_km, tile_size)
        )
    median = _leave_one_out_median(col("value"), col("middle"), col("neighbours"))
    return result_df.select(*df.columns, "neighbours", median.alias("median"))


def _reachable_cells(point: Column, cell_size_km: float) -> Column:
    """Return the cells that a search radius of half a cell around ``point`` can overlap."""
    min_cell = grid_cell(
        build_axis_struct(lambda axis: point[axis] - cell_size_km / 2), cell_size_km
    )

    def shift_cell(offsets: dict[str, int]) -> Column:
        return build_axis_struct(lambda axis: min_cell[axis] + offsets[axis])

    return array(
        *(shift_cell(dict(zip(AXES, offsets))) for offsets in product((0, 1), repeat=3))
    )


def _search_arrays(
    site_cells_df: DataFrame, candidates_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the rows that have a candidate list, adding ``neighbours`` and ``middle`` values."""
    candidate_lists_df = candidates_df.groupBy(*_LIST_KEY).agg(
        collect_list(struct("value", "point")).alias("members")
    )
    nearby_members = F.filter(
        "members",
        lambda member: is_within_distance(member["point"], col("point"), radius_km),
    )
    return (
        join_without_broadcast(site_cells_df, candidate_lists_df, _LIST_KEY)
        .withColumn("near", sort_array(nearby_members["value"]))
        .withColumn("neighbours", array_size("near").cast("bigint") - 1)
        .withColumn(
            "middle", F.slice("near", _first_middle_rank().cast("int"), _MIDDLE_VALUES)
        )
        .drop("members", "near")
    )


def _search_tiles(
    dense_sites_df: DataFrame,
    candidates_df: DataFrame,
    radius_km: float,
    tile_size: int,
) -> DataFrame:
    """Run the tiled equivalent of ``_search_arrays`` for sites in dense cells."""
    query_points_df = dense_sites_df.select("point", *_LIST_KEY, "bands").distinct()
    num_chunks = ceil(count("*") / tile_size).alias("chunks")
    chunk_counts_df = materialize(query_points_df.groupBy(*_LIST_KEY).agg(num_chunks))
    members_df = materialize(
        _with_bands(candidates_df.join(chunk_counts_df, _LIST_KEY), tile_size)
    )
    members_df = members_df.withColumn("chunk", _explode_range("chunks"))
    queries_df = query_points_df.join(chunk_counts_df, _LIST_KEY).withColumns(
        {"chunk": pmod(xxhash64("point"), "chunks"), "band": _explode_range("bands")}
    )
    band_counts_df = _scan_tiles(queries_df, lit(0), lit(0), members_df, radius_km)

    point_window = Window.partitionBy(*_CENTRE_KEY)
    ranked_df = band_counts_df.withColumns(
        {
            "neighbours": F.sum("near").over(point_window) - 1,
            "below": F.sum("near").over(point_window.orderBy("band")) - col("near"),
        }
    )
    offset = _first_middle_rank() - 1 - col("below")
    start = greatest(offset, lit(0))
    stop = least(offset + _MIDDLE_VALUES, "near")
    slices_df = _scan_tiles(
        ranked_df.where(start < stop), start, stop, members_df, radius_km
    )
    middle_values_df = slices_df.groupBy(*_CENTRE_KEY, "neighbours").agg(
        sort_array(flatten(collect_list("picked"))).alias("middle")
    )
    return dense_sites_df.drop("bands").join(middle_values_df, _CENTRE_KEY)


def _with_bands(candidates_df: DataFrame, band_size: int) -> DataFrame:
    """Range-partition each candidate list into bands numbered in ascending value order."""
    value_counts_df = materialize(candidates_df.groupBy(*_LIST_KEY, "value").count())
    ranks_df = OrderedGroups.by_value(_LIST_KEY, "value").fold_before(
        value_counts_df, below=total("count")
    )
    # The order of tied values does not matter, so a hash distributes them over their rank range.
    rank = zero_if_null(col("below")) + pmod(xxhash64("site_id"), "count")
    return candidates_df.join(ranks_df, [*_LIST_KEY, "value"]).withColumn(
        "band", floor(rank / band_size)
    )


def _scan_tiles(
    queries_df: DataFrame,
    start: Column,
    stop: Column,
    members_df: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Count the tile members ``near`` each query point and slice their values ``[start:stop]``."""
    squared_radius = chord_km(radius_km) ** 2

    def scan(chunk: pa.Table, band: pa.Table) -> pa.Table:
        return tiles.scan_tile(chunk, band, squared_radius)

    slice_queries_df = queries_df.withColumns({"start": start, "stop": stop}).drop(
        "near", "picked"
    )
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in slice_queries_df.dtypes)
    members_by_tile = members_df.select(*_TILE_KEY, "point", "value").groupBy(
        *_TILE_KEY
    )
    cogrouped = slice_queries_df.groupBy(*_TILE_KEY).cogroup(members_by_tile)
    return cogrouped.applyInArrow(
        scan, f"{schema_ddl}, near bigint, picked array<double>"
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _first_middle_rank() -> Column:
    return greatest(floor((col("neighbours") + 1) / 2), lit(1))


def _leave_one_out_median(
    own_value: Column, middle_values: Column, num_neighbours: Column
) -> Column:
    """Compute a sorted list's median excluding ``own_value``, given the list's middle values."""

    def get_remaining(index: int) -> Column:
        value = get(middle_values, index)
        return when(own_value > value, value).otherwise(get(middle_values, index + 1))

    return when(num_neighbours % 2 == 1, get_remaining(0)).otherwise(
        (get_remaining(0) + get_remaining(1)) / 2
    )
