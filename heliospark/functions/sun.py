"""Clear-sky insolation estimates based on standard solar geometry."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, cos, dayofyear, radians, sin, tan

from heliospark.functions.times import hours_between
from heliospark.functions.values import clamp

_AXIAL_TILT = math.radians(23.45)
_RADIANS_PER_HOUR = math.pi / 12


def daily_sunshine(latitude: Column, day: Column) -> Column:
    """Return the sine of the solar elevation integrated over a day (about 1 at the equator)."""
    lat = radians(latitude)
    declination = _AXIAL_TILT * sin((dayofyear(day) + 284) * (2 * math.pi / 365))
    sunset_hour_angle = acos(clamp(-tan(lat) * tan(declination), -1, 1))
    seasonal_term = sunset_hour_angle * sin(lat) * sin(declination)
    return F.abs(seasonal_term + cos(lat) * cos(declination) * sin(sunset_hour_angle))


def sun_height(time: Column, sunrise: Column, sunset: Column) -> Column:
    """Return a value proportional to the sine of the solar elevation at ``time``, or 0 at night."""
    half_day_hours = clamp(hours_between(sunrise, sunset) / 2, 0, 12)
    hours_from_noon = hours_between(sunrise, time) - half_day_hours
    return clamp(
        cos(hours_from_noon * _RADIANS_PER_HOUR)
        - cos(half_day_hours * _RADIANS_PER_HOUR),
        0,
        2,
    )
