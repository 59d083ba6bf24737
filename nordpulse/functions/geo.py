"""Great-circle distance and coordinate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine great-circle distance in km on a sphere of radius 6,371 km.

    ``2R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``; the
    argument of ``asin`` is clamped to 1 against rounding.
    """
    la1, lo1, la2, lo2 = (F.radians(_col(x)) for x in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def geojson_lat(coordinates) -> Column:
    """Latitude of a GeoJSON ``[lon, lat]`` pair; null unless it holds two values."""
    c = _col(coordinates)
    return F.when(F.size(c) == 2, F.element_at(c, 2))


def geojson_lon(coordinates) -> Column:
    """Longitude of a GeoJSON ``[lon, lat]`` pair; null unless it holds two values."""
    c = _col(coordinates)
    return F.when(F.size(c) == 2, F.element_at(c, 1))


def in_box(lat, lon, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> Column:
    """True when the point lies in the box, bounds included."""
    return _col(lat).between(lat_min, lat_max) & _col(lon).between(lon_min, lon_max)


# The forecast box: latitude 54-58, longitude 7-16 (bounds included).
FORECAST_BOX = dict(lat_min=54.0, lat_max=58.0, lon_min=7.0, lon_max=16.0)
