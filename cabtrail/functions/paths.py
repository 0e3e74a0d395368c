"""Expressions over a trip's path: an ordered array of ``struct<lat, lon>`` stops."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.functions.geo import at_airport, distance_km
from cabtrail.rules import Rules
from cabtrail.schemas import STOPS_TYPE


def stop(lat: Column, lon: Column) -> Column:
    """Build the ``struct<lat, lon>`` for one stop in a path."""
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def fill_path_nulls(stops: Column) -> Column:
    """Replace a null path with an empty array, and null stops or coordinates with zeros."""
    zero = F.lit(0.0)
    filled = F.transform(
        stops, lambda s: stop(F.coalesce(s.lat, zero), F.coalesce(s.lon, zero))
    )
    return F.coalesce(filled, F.array().cast(STOPS_TYPE))


def explode_stops(stops: Column) -> Column:
    """Explode a path into one row per ``stop`` with its ``next`` stop (null for the last one).

    Before an aggregation, this is several times faster than a higher-order function on the array.
    """
    next_stops = F.slice(stops, 2, F.size(stops))
    return F.inline(F.arrays_zip(stops, next_stops)).alias("stop", "next")


def path_km(stops: Column) -> Column:
    """Return the path length by summing the distances between consecutive stops in order."""
    num_legs = F.greatest(F.size(stops) - 1, F.lit(0))
    starts = F.slice(stops, 1, num_legs)
    ends = F.slice(stops, 2, num_legs)
    leg_distances = F.zip_with(starts, ends, lambda a, b: distance_km(a, b))
    return F.aggregate(leg_distances, F.lit(0.0), lambda acc, leg_km: acc + leg_km)


def touches_airport(stops: Column, rules: Rules) -> Column:
    """Check whether any stop is inside the airport geofence. Legs between stops are ignored."""
    return F.exists(stops, lambda s: at_airport(s, rules))
