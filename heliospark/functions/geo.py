"""Distance calculations between sites.

Latitude and longitude are converted to Earth-centred Cartesian coordinates in kilometres. Chord
length increases monotonically with great-circle distance, so a radius search becomes a 3D grid
search, with no special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import cos, floor, radians, sin, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def build_axis_struct(coordinate: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*(coordinate(axis).alias(axis) for axis in AXES))


def to_point(latitude: Column, longitude: Column) -> Column:
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return build_axis_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the 3D grid cell that contains a point."""
    return build_axis_struct(lambda axis: floor(point[axis] / cell_size_km))


def is_offset_within_distance(
    offset: Callable[[str], Column], great_circle_km: float
) -> Column:
    """Check whether the displacement given by ``offset(axis)`` is within a great-circle distance."""
    x, y, z = (offset(axis) for axis in AXES)
    return x * x + y * y + z * z <= chord_km(great_circle_km) ** 2


def is_within_distance(point: Column, other: Column, great_circle_km: float) -> Column:
    return is_offset_within_distance(
        lambda axis: point[axis] - other[axis], great_circle_km
    )
