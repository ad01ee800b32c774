"""Beam geometry, great circles and map grids on a spherical earth. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    atan2,
    col,
    cos,
    degrees,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    tan,
)

from echofall.functions.numeric import as_column, floor_int, is_finite

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_000.0
CELLS_PER_DEGREE = 4
MERCATOR_MAX_LATITUDE = 85.0


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are finite."""
    return is_finite(latitude) & is_finite(longitude)


def beam_height_km(range_km: Column, sin_elevation: Column) -> Column:
    """Compute the beam height above the radar, accounting for elevation and earth curvature."""
    return range_km * sin_elevation + range_km * range_km / (2 * EARTH_RADIUS_KM)


def flat_earth_altitude(
    north_degrees: Column,
    east_degrees: Column,
    site_altitude: Column,
    tan_elevation: Column,
) -> Column:
    """Compute beam altitude in metres with the flat-earth model used by the rainfall table.

    Assumes 111 km per degree on both axes, so the result differs from ``beam_height_km``.
    """
    distance_degrees = sqrt(north_degrees * north_degrees + east_degrees * east_degrees)
    return site_altitude + METRES_PER_DEGREE * distance_degrees * tan_elevation


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance between two positions; longitudes need not be wrapped."""
    lat_term = sin(radians(lat2 - lat1) / 2)
    lon_term = sin(radians(lon2 - lon1) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat1)) * cos(radians(lat2)) * lon_term * lon_term
    )
    half_chord = sqrt(least(greatest(haversine, lit(0.0)), lit(1.0)))
    return 2 * EARTH_RADIUS_KM * asin(half_chord)


def initial_bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the bearing from the first position to the second, 0 to 360 clockwise from north."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    dlon = radians(lon2 - lon1)
    northward = cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(dlon)
    return pmod(degrees(atan2(sin(dlon) * cos(phi2), northward)), lit(360.0))


def to_ecef_km(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert a position to ECEF x, y and z, which are continuous at the antimeridian and poles."""
    lat = radians(as_column(latitude))
    lon = radians(as_column(longitude))
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]


def to_grid_cell(
    latitude: str = "latitude",
    longitude: str = "longitude",
    per_degree: int = CELLS_PER_DEGREE,
) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices of a position; longitude is not wrapped."""
    return [
        floor_int(col(latitude) * per_degree).alias("cell_y"),
        floor_int(col(longitude) * per_degree).alias("cell_x"),
    ]


def to_mercator_tile(latitude: str, longitude: str, zoom: int) -> list[Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing a position."""
    tiles_per_axis = 2**zoom
    normalized_x = pmod(col(longitude) + 180, lit(360.0)) / 360
    normalized_y = (1 - asinh(tan(radians(latitude))) / math.pi) / 2
    return [
        floor_int(normalized_x * tiles_per_axis).alias("tile_x"),
        floor_int(normalized_y * tiles_per_axis).alias("tile_y"),
    ]
