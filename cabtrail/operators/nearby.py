"""Shared geometry helpers for neighbour searches.

Positions are converted to 3D Cartesian coordinates, so trigonometry runs only once per row. Comparing
two rows then takes three multiplications and is equivalent to checking their great-circle distance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.functions.geo import Point, chord_km, to_cartesian_km
from cabtrail.plans.joins import Axis
from cabtrail.rules import Rules

_DIRECTIONS = ("north", "east", "up")
# Pad the search radius by 1 mm so that rounding errors cannot drop a match on the boundary.
_MARGIN_KM = 1e-6


def to_cartesian(position: Point, prefix: str, rules: Rules) -> list[Column]:
    """Convert a position to ``<prefix>_north``, ``<prefix>_east`` and ``<prefix>_up`` columns."""
    return [
        coord.alias(f"{prefix}_{axis}")
        for axis, coord in zip(_DIRECTIONS, to_cartesian_km(position, rules))
    ]


def ground_axes(prefix: str, radius_km: float) -> list[Axis]:
    """Return the north and east axes for searching within ``radius_km`` of position ``prefix``."""
    padded_radius = radius_km + _MARGIN_KM
    return [
        Axis(f"{prefix}_{axis}", padded_radius, padded_radius)
        for axis in _DIRECTIONS[:2]
    ]


def closer_than(a: str, b: str, km: float) -> Column:
    """Check whether two :func:`to_cartesian` positions are strictly less than ``km`` apart."""
    deltas = (f"({a}_{axis} - {b}_{axis})" for axis in _DIRECTIONS)
    return (
        F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)) < chord_km(km) ** 2
    )


def bounding_box(prefix: str) -> list[Column]:
    """Return aggregate expressions for the 3D bounding box of the ``prefix`` positions."""
    return [
        agg_func(f"{prefix}_{axis}").alias(f"{prefix}_{axis}_{bound}")
        for axis in _DIRECTIONS
        for bound, agg_func in (("low", F.min), ("high", F.max))
    ]


def _squared_box_distance(delta_template: str, position: str, box: str) -> Column:
    deltas = (
        delta_template.format(at=f"{position}_{axis}", box=f"{box}_{axis}")
        for axis in _DIRECTIONS
    )
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def reaches_box(position: str, box: str, km: float) -> Column:
    """Check whether any part of a :func:`bounding_box` is strictly within ``km`` of a position."""
    min_delta = "greatest({box}_low - {at}, {at} - {box}_high, 0)"
    return _squared_box_distance(min_delta, position, box) < chord_km(km) ** 2


def spans_box(position: str, box: str, km: float) -> Column:
    """Check whether an entire :func:`bounding_box` is strictly within ``km`` of a position."""
    max_delta = "greatest({at} - {box}_low, {box}_high - {at})"
    return _squared_box_distance(max_delta, position, box) < chord_km(km) ** 2
