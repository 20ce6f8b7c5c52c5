"""Geospatial functions using a spherical Earth model, with coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # For antipodal points, floating-point error can push the value just above 1, where asin is undefined.
    clamped = when(haversine.between(1, 2), 1.0).otherwise(haversine)
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)


def spatial_grid_cell(
    lat: Column, lon: Column, cell_size_km: float
) -> tuple[Column, Column, Column]:
    """Return the (x, y, z) cell indices of a point in a geocentric 3D grid.

    A chord is never longer than its arc, so points within ``cell_size_km`` fall in the same or adjacent
    cells. Unlike a latitude/longitude grid, this needs no special handling at the poles or the antimeridian.
    """
    phi, theta = radians(lat), radians(lon)
    scale = EARTH_RADIUS_KM / cell_size_km
    return (
        floor(cos(phi) * cos(theta) * scale),
        floor(cos(phi) * sin(theta) * scale),
        floor(sin(phi) * scale),
    )
