"""Positions: [lat, lon] arrays, destination quadrants, grid cells, distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0

# Default destination (Birmingham city centre) and the heading to it from London.
DEFAULT_TARGET = (52.4862, -1.8904)
DEFAULT_HEADING = "NW"

# Comparison signs per heading: (latitude must be >= target?, longitude must be >= target?)
HEADINGS = {"NE": (True, True), "NW": (True, False), "SE": (False, True), "SW": (False, False)}


def latitude(location: Column) -> Column:
    """First element of a location array; NULL when it is NULL or too short."""
    return F.get(location, 0)


def longitude(location: Column) -> Column:
    """Second element of a location array; NULL when it is NULL or too short."""
    return F.get(location, 1)


def has_position(location: Column) -> Column:
    """A location counts only when it has at least two elements."""
    return F.coalesce(F.size(location) >= 2, F.lit(False))


def pack_location(lat: Column, lon: Column) -> Column:
    """``[lat, lon]``, or NULL when either coordinate is NULL."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat.cast("double"), lon.cast("double")))


def _beyond(value: Column, target: Column | float, at_least: bool) -> Column:
    return value >= target if at_least else value <= target


def arrived_at(lat: Column, lon: Column, target_lat, target_lon, heading) -> Column:
    """True when the position lies in the closed quadrant beyond the target.

    ``heading`` is the quadrant of the target seen from the start (NE, NW, SE,
    SW), either a Python string or a column.  A NULL coordinate has not arrived.
    """
    t_lat = target_lat if isinstance(target_lat, Column) else F.lit(float(target_lat))
    t_lon = target_lon if isinstance(target_lon, Column) else F.lit(float(target_lon))
    if isinstance(heading, str):
        north, east = HEADINGS[heading.upper()]
        cond = _beyond(lat, t_lat, north) & _beyond(lon, t_lon, east)
    else:
        h = F.upper(heading)
        cond = F.when(h == "NE", (lat >= t_lat) & (lon >= t_lon)) \
            .when(h == "NW", (lat >= t_lat) & (lon <= t_lon)) \
            .when(h == "SE", (lat <= t_lat) & (lon >= t_lon)) \
            .when(h == "SW", (lat <= t_lat) & (lon <= t_lon))
    return F.coalesce(cond, F.lit(False))


def grid_cell(coordinate: Column, cells_per_degree: int) -> Column:
    """Cell index ``floor(coordinate * cells_per_degree)`` as BIGINT (double maths)."""
    return F.floor(coordinate * F.lit(float(cells_per_degree))).cast("bigint")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def earth_xyz_km(lat: Column, lon: Column) -> list[Column]:
    """The place as x, y and z in km from the earth's centre, which works alike at the poles and the date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS_KM for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
