"""The rules written out as plain loops, for checking the distributed versions on small inputs."""

import math
from collections import defaultdict
from itertools import pairwise

from tests.rows import AIRPORT, HOUR


def km(a, b):
    """Great-circle distance, by way of the chord between two points of a unit sphere."""
    if not all(map(math.isfinite, (*a, *b))):
        return math.nan

    def unit(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371.009 * math.asin(math.dist(unit(*a), unit(*b)) / 2)


def path_length_km(stops):
    return sum((km(a, b) for a, b in pairwise(stops)), 0.0)


def flat(position):
    return complex(position[1] * 88.07, position[0] * 111.195)


def group_segments_by_taxi(segments):
    """Each taxi's segments in order."""
    by_taxi = defaultdict(list)
    for s in sorted(
        segments,
        key=lambda s: (s.start_ms, s.end_ms, s.start_occupied, s.end_occupied, s),
    ):
        by_taxi[s.taxi_id].append(s)
    return by_taxi


def _is_speeding(s):
    hours = (s.end_ms - s.start_ms) / HOUR
    return (
        hours >= 0
        and km((s.start_lat, s.start_lon), (s.end_lat, s.end_lon)) > 200 * hours
    )


def trips(segments):
    """(taxi, trip number, start, end, stops) of every finished trip.

    From each pickup, look ahead for the first segment that is not a harmless middle one.
    """
    finished = []
    for taxi, timeline in group_segments_by_taxi(segments).items():
        ended = []
        for first in (at for at, s in enumerate(timeline) if not s.start_occupied):
            for last in range(first + 1, len(timeline)):
                s = timeline[last]
                if not (s.start_occupied and s.end_occupied) or _is_speeding(s):
                    ended += [timeline[first : last + 1]] * s.start_occupied
                    break
        finished += [
            (
                taxi,
                number,
                run[0].end_ms,
                run[-1].end_ms,
                [(s.end_lat, s.end_lon) for s in run],
            )
            for number, run in enumerate(ended, start=1)
            if not run[-1].end_occupied
        ]
    return finished


def summarize_trips(segments):
    """As :func:`trips`, with the stop count and length in place of the stops."""
    return [
        (*head, len(stops), path_length_km(stops)) for *head, stops in trips(segments)
    ]


def compute_airport_fares(segments):
    """The fares of the finished trips that touch the airport."""
    paths = (stops for *_, stops in trips(segments))
    return [
        3.5 + 1.71 * path_length_km(path)
        for path in paths
        if any(km(AIRPORT, s) < 1 for s in path)
    ]


def douglas_peucker_indexes(stops, tolerance_km):
    """The indexes that the recursive Douglas-Peucker rule keeps."""
    points = [flat(stop) for stop in stops]

    def away(p, a, b):
        share = 0 if a == b else min(1, max(0, ((p - a) / (b - a)).real))
        return round(abs(p - a - share * (b - a)), 9)

    kept = {0, len(stops) - 1}
    open_stretches = [(0, len(stops) - 1)]
    while open_stretches:
        first, last = open_stretches.pop()
        inner = {
            at: away(points[at], points[first], points[last])
            for at in range(first + 1, last)
        }
        if inner and max(inner.values()) > tolerance_km:
            pivot = max(inner, key=inner.get)
            kept.add(pivot)
            open_stretches += [(first, pivot), (pivot, last)]
    return sorted(kept)


def cell(position, per_degree=100):
    return math.floor(position[0] * per_degree), math.floor(position[1] * per_degree)
