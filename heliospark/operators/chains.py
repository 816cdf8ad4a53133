"""Single-linkage clustering of points without materialising all linked pairs.

Space is divided into cubic grid cells small enough that any two points in a cell are within the
distance threshold. Each cell then becomes one graph node, with a bounded number of candidate
neighbours regardless of how many points it contains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from heliospark.folders import ScratchSpace, materialize
from heliospark.functions.geo import (
    AXES,
    grid_cell,
    chord_km,
    is_offset_within_distance,
    is_within_distance,
    build_axis_struct,
)
from heliospark.operators.components import connected_components
from heliospark.operators.joins import join_without_broadcast

# The distance threshold equals a cell's diagonal, so it spans at most this many cells per axis.
_CELL_SEARCH_RADIUS = 2


def cluster_by_distance(
    sites_df: DataFrame, threshold_km: float, chunk_size: int = 256
) -> DataFrame:
    """Assign each ``site_id`` a ``group`` by single-linkage clustering on ``point``."""
    site_cells_df = sites_df.withColumn(
        "cell", grid_cell(col("point"), chord_km(threshold_km) / math.sqrt(3))
    )
    cells_df = materialize(
        site_cells_df.groupBy("cell").agg(
            F.min("site_id").alias("node"),
            ceil(count("*") / chunk_size).alias("chunks"),
            struct(
                build_axis_struct(lambda axis: F.min(col("point")[axis])).alias("low"),
                build_axis_struct(lambda axis: F.max(col("point")[axis])).alias("high"),
            ).alias("box"),
        )
    )
    members_df = site_cells_df.join(cells_df, "cell")
    with ScratchSpace(sites_df.sparkSession) as scratch:
        by_chunk = members_df.groupBy(
            "node", pmod(xxhash64("point"), "chunks").alias("chunk")
        )
        chunks_df = scratch.save(by_chunk.agg(collect_set("point").alias("points")))
        edges_df = _find_linked_cell_pairs(
            _find_nearby_cell_pairs(cells_df, threshold_km),
            chunks_df,
            threshold_km,
            scratch,
        )
        components_df = connected_components(edges_df)
    labelled_df = members_df.join(components_df, "node", "left")
    return labelled_df.select("site_id", coalesce("component", "node").alias("group"))


def _find_nearby_cell_pairs(cells_df: DataFrame, threshold_km: float) -> DataFrame:
    """Return the cell pairs ``(a, b)`` whose points' bounding boxes are within ``threshold_km``."""

    def alias_cells(side: str) -> DataFrame:
        renames = {"node": side, "chunks": f"{side}_chunks", "box": f"{side}_box"}
        return cells_df.withColumnsRenamed(renames)

    def block_index(axis: str, offset: int = 0) -> Column:
        return floor((col("cell")[axis] + offset) / (2 * _CELL_SEARCH_RADIUS))

    # Blocks of cells are wide enough that a cell's search range overlaps only two per axis.
    left_df = alias_cells("a")
    for axis in AXES:
        blocks = array(
            block_index(axis, -_CELL_SEARCH_RADIUS),
            block_index(axis, _CELL_SEARCH_RADIUS),
        )
        left_df = left_df.withColumn(axis, explode(blocks))
    right_df = alias_cells("b").withColumns({axis: block_index(axis) for axis in AXES})
    joined_df = join_without_broadcast(
        left_df.drop("cell"), right_df.drop("cell"), AXES
    ).drop(*AXES)
    pairs_df = joined_df.where(col("a") < col("b"))
    return pairs_df.where(
        _box_is_near(col("a_box.low"), col("a_box.high"), "b_box", threshold_km)
    )


def _find_linked_cell_pairs(
    pairs_df: DataFrame,
    chunks_df: DataFrame,
    threshold_km: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the cell pairs linked by at least one pair of points within ``threshold_km``.

    Comparing the first chunk of each cell resolves sparse cells and nearly all dense ones. Only
    unresolved pairs have all their chunks compared, and each comparison is bounded in size.
    """
    first_chunks_df = pairs_df.withColumns({"a_chunk": lit(0), "b_chunk": lit(0)})
    first_pass_df = scratch.save(
        _compare_chunks(first_chunks_df, chunks_df, threshold_km)
    )
    unresolved_df = first_pass_df.where(
        ~col("is_linked") & (greatest("a_chunks", "b_chunks") > 1)
    )
    for side in ("a", "b"):
        chunk_index = explode(sequence(lit(0), col(f"{side}_chunks") - 1))
        unresolved_df = unresolved_df.withColumn(f"{side}_chunk", chunk_index)
    compared_df = first_pass_df.unionByName(
        _compare_chunks(unresolved_df, chunks_df, threshold_km)
    )
    return compared_df.where("is_linked").select("a", "b")


def _compare_chunks(
    pairs_df: DataFrame, chunks_df: DataFrame, threshold_km: float
) -> DataFrame:
    def filter_near_box(side: str, other_side: str) -> Column:
        box_col = f"{other_side}_box"
        return F.filter(
            f"{side}_points",
            lambda point: _box_is_near(point, point, box_col, threshold_km),
        )

    for side in ("a", "b"):
        join_keys = [side, f"{side}_chunk"]
        pairs_df = pairs_df.join(
            chunks_df.toDF(*join_keys, f"{side}_points"), join_keys, "left"
        )
    is_linked = exists(
        filter_near_box("a", "b"),
        lambda a: exists("b_points", lambda b: is_within_distance(a, b, threshold_km)),
    )
    pruned_df = pairs_df.withColumn("b_points", filter_near_box("b", "a"))
    flagged_df = pruned_df.withColumn(
        "is_linked", (array_size("b_points") > 0) & is_linked
    )
    return flagged_df.fillna({"is_linked": False}).drop("a_points", "b_points")


def _box_is_near(
    low: Column, high: Column, box_col: str, threshold_km: float
) -> Column:
    def axis_gap(axis: str) -> Column:
        other_low = col(f"{box_col}.low.{axis}")
        other_high = col(f"{box_col}.high.{axis}")
        return greatest(other_low - high[axis], low[axis] - other_high, lit(0.0))

    return is_offset_within_distance(axis_gap, threshold_km)
