"""Geospatial expressions for distances, regions and grid cells.

A position is anything with ``lat`` and ``lon`` columns in degrees: a :class:`Point` or a struct
column such as a trip's stop.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.rules import Rules

EARTH_RADIUS_KM = 6371.009

# Kilometres per degree of latitude and longitude in the planar projection of the service area.
FLAT_KM_PER_LAT = 111.195
FLAT_KM_PER_LON = 88.07


class Point(NamedTuple):
    lat: Column
    lon: Column


def point(prefix: str = "") -> Point:
    """Build a point from columns ``<prefix>_lat`` and ``<prefix>_lon``, or ``lat`` and ``lon``."""
    col_prefix = f"{prefix}_" if prefix else ""
    return Point(F.col(f"{col_prefix}lat"), F.col(f"{col_prefix}lon"))


def airport(rules: Rules) -> Point:
    """Return the centre of the airport geofence."""
    return Point(F.lit(rules.airport_lat), F.lit(rules.airport_lon))


def distance_km(a: Point, b: Point, earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Return the haversine distance: 0 for equal positions, NaN if any coordinate is non-finite."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(degrees * (math.pi / 360)), 2)

    cos_product = F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat))
    half_chord = F.sqrt(
        haversine(b.lat - a.lat) + cos_product * haversine(b.lon - a.lon)
    )
    return F.asin(half_chord) * (2 * earth_radius_km)


def same_place(a: Point, b: Point) -> Column:
    """Check whether two positions are exactly equal."""
    return (a.lat == b.lat) & (a.lon == b.lon)


def is_within(position: Point, centre: Point, radius_km: Column | float) -> Column:
    """Check whether a position is strictly inside a circle. False for NaN or infinite positions.

    A latitude prefilter rejects most positions before any trigonometry. The prefilter is not valid
    for latitudes outside [-90, 90], so those always get the full distance check.
    """
    radius_degrees = radius_km / 111.0
    is_candidate = (F.abs(position.lat - centre.lat) <= radius_degrees) | (
        F.abs(position.lat) > 90
    )
    return is_candidate & (distance_km(centre, position) < radius_km)


def at_airport(position: Point, rules: Rules) -> Column:
    """Check whether a position is inside the airport geofence."""
    return is_within(position, airport(rules), rules.airport_radius_km)


def in_region(position: Point, rules: Rules) -> Column:
    """Check whether a position is in the billing region, which is unbounded to the north and west.

    NaN latitudes are excluded explicitly because Spark orders NaN above every number.
    """
    return (
        (position.lat > rules.min_lat)
        & ~F.isnan(position.lat)
        & (position.lon < rules.max_lon)
    )


def is_plausible(position: Point, rules: Rules) -> Column:
    """Check whether a position is in the billing region and within valid coordinate ranges."""
    return (
        (position.lat > rules.min_lat)
        & (position.lat <= 90)
        & (position.lon >= -180)
        & (position.lon < rules.max_lon)
    )


def between(a: Point, b: Point, fraction: Column) -> Point:
    """Linearly interpolate, in degrees, ``fraction`` of the way from ``a`` to ``b``."""
    return Point(a.lat + (b.lat - a.lat) * fraction, a.lon + (b.lon - a.lon) * fraction)


def cell(position: Point, name: str = "cell", per_degree: int = 100) -> list[Column]:
    """Return the grid cell of a plausible position as columns ``<name>_y`` and ``<name>_x``."""
    return [
        F.floor(position.lat * per_degree).cast("int").alias(f"{name}_y"),
        F.floor(position.lon * per_degree).cast("int").alias(f"{name}_x"),
    ]


def flat_km(position: Point, origin: Point) -> tuple[Column, Column]:
    """Return the north and east offsets from ``origin`` in km, using the planar projection."""
    return (
        (position.lat - origin.lat) * FLAT_KM_PER_LAT,
        (position.lon - origin.lon) * FLAT_KM_PER_LON,
    )


def to_cartesian_km(position: Point, rules: Rules) -> tuple[Column, Column, Column]:
    """Convert to earth-centred coordinates in km along the airport's north, east and up axes.

    The difference along any axis never exceeds the great-circle distance, so a grid over north and
    east never misses a neighbour, even at the poles or the date line.
    """
    airport_lat = math.radians(rules.airport_lat)
    lat = F.radians(position.lat)
    delta_lon = F.radians(position.lon - rules.airport_lon)
    z = F.sin(lat) * EARTH_RADIUS_KM
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    x = xy_radius * F.cos(delta_lon)
    return (
        z * math.cos(airport_lat) - x * math.sin(airport_lat),
        xy_radius * F.sin(delta_lon),
        z * math.sin(airport_lat) + x * math.cos(airport_lat),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
