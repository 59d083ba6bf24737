"""Unit conversions and weather combinations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(c) -> Column:
    return _col(c) - KELVIN_OFFSET


def total_cloud_cover(low, medium, high) -> Column:
    """Combined cloud cover in percent from low, medium and high layers.

    Each layer covers only the sky the layers below left clear:
    ``100 (1 - (1 - L/100)(1 - M/100)(1 - H/100))``; stays within 0-100.
    """
    clear = (1 - _col(low) / 100) * (1 - _col(medium) / 100) * (1 - _col(high) / 100)
    return 100 * (1 - clear)


def circular_mean_deg(mean_sin, mean_cos, min_length: float = 1e-9) -> Column:
    """Direction in [0, 360) of the mean unit vector; null when it is shorter than ``min_length``."""
    s, c = _col(mean_sin), _col(mean_cos)
    deg = F.degrees(F.atan2(s, c))
    wrapped = F.when(deg < 0, deg + 360.0).otherwise(deg)
    wrapped = F.when(wrapped >= 360.0, wrapped - 360.0).otherwise(wrapped)
    return F.when(F.sqrt(s * s + c * c) >= min_length, wrapped)
