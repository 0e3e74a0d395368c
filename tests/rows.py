"""Builders for small input DataFrames. All test rows are synthetic."""

import math
import random
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import functions as F

from cabtrail.operators.curation import clean_trips_with_stops
from cabtrail.plans.frames import literal_table
from cabtrail.schemas import (
    SEGMENT_FEED_SCHEMA,
    SEGMENTS_SCHEMA,
    STOPS_TYPE,
    TRIP_ARCHIVE_SCHEMA,
    column_names,
)

SECOND = 1000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
NAN, INF = math.nan, math.inf

# Noon in Los Angeles on Monday 2022-02-07.
NOON_MS = int(datetime(2022, 2, 7, 20, tzinfo=timezone.utc).timestamp()) * 1000
AIRPORT = (37.62131, -122.37896)
TOWN = (37.785, -122.415)


class Segment(NamedTuple):
    taxi_id: int
    start_ms: int
    start_lat: float
    start_lon: float
    start_occupied: bool
    end_ms: int
    end_lat: float
    end_lon: float
    end_occupied: bool


def segment(kind, minute=0, taxi=1, start=TOWN, end=None, lasts=MINUTE):
    """Build a segment that starts ``minute`` minutes after noon.

    ``kind`` gives the start and end status, e.g. ``"EM"`` for empty to occupied.
    """
    start_ms = NOON_MS + int(minute * MINUTE)
    return Segment(
        taxi,
        start_ms,
        *start,
        kind[0] == "M",
        start_ms + lasts,
        *(end or start),
        kind[1] == "M",
    )


def offset_position(position, north_km=0.0, east_km=0.0):
    """Return ``position`` shifted north and east by approximately the given distances."""
    lat, lon = position
    return lat + north_km / 111.195, lon + east_km / (
        111.195 * math.cos(math.radians(lat))
    )


def create_segments_df(spark, segments):
    return literal_table(spark, segments, SEGMENTS_SCHEMA)


def _with_timestamps(df, **columns):
    return df.withColumns(
        {name: F.timestamp_millis(ms_col) for name, ms_col in columns.items()}
    )


def create_feed_df(spark, segments, received_ms=None):
    """Create a typed segment feed. By default, each row is received a minute after it starts."""
    received_ms = received_ms or [(s.start_ms or NOON_MS) + MINUTE for s in segments]
    rows = [
        (*s, arrival_ms) for s, arrival_ms in zip(segments, received_ms, strict=True)
    ]
    df = literal_table(spark, rows, f"{SEGMENTS_SCHEMA}, received_ms bigint")
    df = _with_timestamps(
        df, start_ts="start_ms", end_ts="end_ms", received_at="received_ms"
    )
    return df.select(*column_names(SEGMENT_FEED_SCHEMA))


def create_readings_df(spark, readings):
    """Create a DataFrame of GPS readings from (taxi, ms, lat, lon, occupied, received ms)."""
    schema = "taxi_id bigint, ts bigint, lat double, lon double, occupied boolean, received_at bigint"
    return _with_timestamps(
        literal_table(spark, readings, schema), ts="ts", received_at="received_at"
    )


def create_archive_df(spark, trips):
    """Create a trip archive from (taxi, start ms, end ms, stops), with ride IDs starting at 1."""
    rows = [
        (ride_id, taxi_id, ride_id, start_ms, end_ms, len(stops or []), stops)
        for ride_id, (taxi_id, start_ms, end_ms, stops) in enumerate(trips, start=1)
    ]
    schema = f"ride_id long, taxi_id long, trip_id long, a long, b long, num_stops int, stops {STOPS_TYPE}"
    df = _with_timestamps(literal_table(spark, rows, schema), start_ts="a", end_ts="b")
    return df.select(*column_names(TRIP_ARCHIVE_SCHEMA))


def create_trips_df(spark, trips):
    """Build an archive with :func:`create_archive_df` and return its cleaned trips."""
    return clean_trips_with_stops(create_archive_df(spark, trips))


def create_lines_df(spark, lines):
    return literal_table(spark, list(enumerate(lines)), "line_id bigint, line string")


def generate_segments(count, seed=0):
    """Generate valid segments near the airport with timestamp ties, duplicates and GPS jumps.

    The data is skewed: about half of the rows belong to taxi 0.
    """
    rng, rows = random.Random(seed), []
    positions = [
        offset_position(AIRPORT, north, east)
        for north in (0, 0.9, 1.8)
        for east in (0, 0.8)
    ]
    for _ in range(count):
        row = segment(
            rng.choice(["EM", "MM", "MM", "MM", "ME"]),
            minute=rng.randrange(count * 2),
            taxi=rng.choice([0, 0, 0, 1, 2, -3]),
            start=rng.choice(positions),
            end=rng.choice(positions * 6 + [TOWN]),
            lasts=rng.choice([MINUTE] * 20 + [0, -MINUTE]),
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def generate_trips(count, spread_km, span_ms, seed=0):
    """Generate two-stop trips in a square near town, using whole-minute times to produce ties."""
    rng = random.Random(seed)

    def random_position():
        return offset_position(
            TOWN, rng.uniform(0, spread_km), rng.uniform(0, spread_km)
        )

    start_times = (
        NOON_MS + rng.randrange(span_ms // MINUTE) * MINUTE for _ in range(count)
    )
    return [
        (
            rng.choice([0, 0, 1, 2, 3]),
            start_ms,
            start_ms + rng.randint(1, 9) * MINUTE,
            [random_position(), random_position()],
        )
        for start_ms in start_times
    ]
