"""Radius search within one tile of a dense neighbourhood. Runs on the executors.

Query points are split into compact blocks. Candidates within the radius of a block's entire
bounding box are counted in bulk, those out of range are pruned, and only the borderline ones are
tested point by point. Floating-point rounding is monotonic, so the bounding-box checks give
exactly the same result as pairwise tests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_BLOCK_POINTS = 64


def scan_tile(chunk: pa.Table, band: pa.Table, squared_radius: float) -> pa.Table:
    """Find the neighbours in ``band`` within ``squared_radius`` of each point in ``chunk``.

    Adds ``near``, the neighbour count, and ``picked``, the ``[start:stop]`` slice of the
    neighbours' sorted values.
    """
    band = band.sort_by("value")
    values = band["value"].to_numpy()
    candidates = _extract_coordinates(band)
    points = _extract_coordinates(chunk)
    starts = chunk["start"].to_numpy()
    sizes = chunk["stop"].to_numpy() - starts
    slice_indices = np.arange(sizes.max(initial=0))
    counts = np.zeros(len(chunk), np.int64)
    slice_values = np.zeros((len(chunk), len(slice_indices)))

    for block in _split_into_blocks(points, np.arange(len(chunk))):
        block_points = points[:, block]
        below = block_points.min(axis=1)[:, None] - candidates
        above = candidates - block_points.max(axis=1)[:, None]
        is_near_all = _is_within_distance(np.minimum(below, above), squared_radius)
        borderline = np.flatnonzero(
            _is_within_distance(np.maximum(below, above).clip(0), squared_radius)
            & ~is_near_all
        )
        borderline_matches = _is_within_distance(
            block_points[:, :, None] - candidates[:, None, borderline], squared_radius
        )
        counts[block] = block_counts = is_near_all.sum() + borderline_matches.sum(
            axis=1
        )
        if len(slice_indices):
            is_near = np.tile(is_near_all, (len(block), 1))
            is_near[:, borderline] = borderline_matches
            ranks = (np.cumsum(block_counts) - block_counts + starts[block])[
                :, None
            ] + slice_indices
            slice_values[block] = values[
                np.flatnonzero(is_near).take(ranks, mode="clip") % len(values)
            ]

    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    slices = pa.ListArray.from_arrays(
        offsets, slice_values[slice_indices < sizes[:, None]]
    )
    return chunk.append_column("near", pa.array(counts)).append_column("picked", slices)


def _extract_coordinates(rows: pa.Table) -> np.ndarray:
    return np.array([axis.to_numpy() for axis in rows["point"].flatten()])


def _is_within_distance(offsets: np.ndarray, squared_radius: float) -> np.ndarray:
    """Check the squared distance, matching ``geo.is_offset_within_distance`` term for term."""
    x, y, z = offsets
    return x * x + y * y + z * z <= squared_radius


def _split_into_blocks(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` along the widest axis until each block fits the size limit."""
    if len(rows) > _MAX_BLOCK_POINTS:
        widest_axis = np.ptp(points[:, rows], axis=1).argmax()
        for half in np.array_split(rows[np.argsort(points[widest_axis, rows])], 2):
            yield from _split_into_blocks(points, half)
    elif len(rows):
        yield rows
