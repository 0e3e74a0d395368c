"""DuckDB reference SQL for the audits, used by the tests."""

from cabtrail.functions.sql import cell, km
from cabtrail.operators.sql import (
    CLEAN_TRACKS,
    IN_REGION,
    DEDUPLICATED_READINGS,
    OCCUPIED,
    SHORT,
    TAXI_TIMELINE,
    TIMELINE_WINDOW,
    TRIPS_WITH_PATHS,
    VALID,
    VALID_SEGMENTS,
    ended_trips,
)
from cabtrail.sources.sql import PARSED_SEGMENT_LINES

CLEANING_FUNNEL = f"""
SELECT file_name, count(*) AS total_lines, count(*) FILTER (NOT whole) AS short_lines,
       count(*) FILTER (whole AND NOT {OCCUPIED}) AS empty_both,
       count(*) FILTER (whole AND {OCCUPIED} AND NOT {IN_REGION}) AS outside_region,
       count(*) FILTER (whole AND {OCCUPIED} AND {IN_REGION} AND NOT {SHORT}) AS too_long,
       count(*) FILTER (whole AND {VALID}) AS valid_lines,
       count(*) FILTER (whole AND {VALID} AND taxi_id = 0) AS valid_taxi_zero
FROM ({PARSED_SEGMENT_LINES}) GROUP BY file_name"""

CONFLICTING_SEGMENTS = f"""
SELECT taxi_id, start_ms, count(*) AS copies, count(DISTINCT v) AS versions,
       count(DISTINCT (start_occupied, end_occupied)) AS kinds,
       max(end_ms) - min(end_ms) AS end_spread_ms
FROM ({VALID_SEGMENTS}) v GROUP BY taxi_id, start_ms HAVING count(*) > 1"""

TIMELINE_BREAKS = f"""
WITH numbered AS (SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS seq FROM ({CLEAN_TRACKS}))
SELECT b.taxi_id, b.seq, b.start_ms,
       CASE WHEN b.start_ms > a.end_ms THEN 'gap' WHEN b.start_ms < a.end_ms THEN 'overlap'
            WHEN b.start_lat <> a.end_lat OR b.start_lon <> a.end_lon THEN 'jump'
            WHEN b.start_occupied <> a.end_occupied THEN 'status' END AS kind,
       b.start_ms - a.end_ms AS gap_ms,
       {km("a.end_lat", "a.end_lon", "b.start_lat", "b.start_lon")} AS jump_km
FROM numbered a JOIN numbered b ON a.taxi_id = b.taxi_id AND b.seq = a.seq + 1
WHERE kind IS NOT NULL"""


def _exceeds_max_speed(a: str, b: str) -> str:
    distance = km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
    return f"({distance} / (({b}.ts_ms - {a}.ts_ms) / 3600000e0) > 200)"


GPS_SPIKES = f"""
WITH kept AS ({DEDUPLICATED_READINGS})
SELECT b.taxi_id, b.ts_ms, b.lat, b.lon,
       a.lat + (c.lat - a.lat) * (b.ts_ms - a.ts_ms) / (c.ts_ms - a.ts_ms) AS repaired_lat,
       a.lon + (c.lon - a.lon) * (b.ts_ms - a.ts_ms) / (c.ts_ms - a.ts_ms) AS repaired_lon
FROM kept b JOIN kept a ON a.taxi_id = b.taxi_id AND a.seq = b.seq - 1
            JOIN kept c ON c.taxi_id = b.taxi_id AND c.seq = b.seq + 1
WHERE {_exceeds_max_speed("a", "b")} AND {_exceeds_max_speed("b", "c")} AND NOT {_exceeds_max_speed("a", "c")}"""

TRIP_OUTCOMES = f"""
WITH timeline AS (
    SELECT *, count(*) FILTER (NOT start_occupied) OVER (PARTITION BY taxi_id ORDER BY seq) AS block
    FROM ({TAXI_TIMELINE})),
blocks AS (
    SELECT taxi_id, block, count(*) AS size,
           block = max(block) OVER (PARTITION BY taxi_id) AS is_last
    FROM timeline GROUP BY taxi_id, block)
SELECT taxi_id, CAST(sum(size) AS BIGINT) AS segments, max(block) AS pickups,
       count(*) FILTER (NOT rejected) AS finished, count(*) FILTER (rejected) AS speed_rejected,
       count(*) FILTER (block > 0 AND rejected IS NULL AND NOT is_last) AS restarted,
       count(*) FILTER (block > 0 AND rejected IS NULL AND is_last) AS unfinished,
       CAST(sum(if(block = 0, size, coalesce(size - num_stops, 0))) AS BIGINT) AS stray_segments
FROM blocks LEFT JOIN ({ended_trips(VALID_SEGMENTS)}) USING (taxi_id, block)
GROUP BY taxi_id"""

BRIDGED_DISTANCE = f"""
WITH legs AS (
    SELECT taxi_id, trip_id, stops[i] <> stops[i - 1] AND origins[i] <> stops[i - 1] AS bridged,
           {km("stops[i - 1].lat", "stops[i - 1].lon", "stops[i].lat", "stops[i].lon")} AS km
    FROM (SELECT *, unnest(generate_series(2, num_stops)) AS i
          FROM ({ended_trips(VALID_SEGMENTS)}) WHERE NOT rejected))
SELECT taxi_id, trip_id, CAST(count(*) FILTER (bridged) AS INT) AS bridged_legs,
       sum(km) FILTER (bridged) AS bridged_km, sum(km) AS distance_km,
       1.71e0 * sum(km) FILTER (bridged) AS bridged_fare
FROM legs GROUP BY taxi_id, trip_id HAVING bool_or(bridged)"""

OVERLAPPING_TRIPS = f"""
WITH trips AS (SELECT ride_id, taxi_id, start_ms, end_ms FROM ({TRIPS_WITH_PATHS})),
pairs AS (
    SELECT a.ride_id, a.taxi_id, greatest(a.start_ms, b.start_ms) AS since,
           least(a.end_ms, b.end_ms) AS until
    FROM trips a JOIN trips b ON a.taxi_id = b.taxi_id AND a.ride_id <> b.ride_id
                             AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms),
merged AS (
    SELECT *, max(until) OVER (PARTITION BY ride_id ORDER BY since
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM pairs)
SELECT ride_id, taxi_id, count(*) AS other_trips,
       CAST(sum(greatest(until - greatest(since, covered), 0)) AS BIGINT) AS shared_ms
FROM merged GROUP BY ride_id, taxi_id"""

MISSED_AIRPORT_CROSSINGS = f"""
WITH trips AS ({TRIPS_WITH_PATHS}),
legs AS (
    SELECT ride_id, (stops[i].lat - 37.62131e0) * 111.195e0 AS y,
           (stops[i].lon + 122.37896e0) * 88.07e0 AS x,
           (stops[i + 1].lat - stops[i].lat) * 111.195e0 AS dy,
           (stops[i + 1].lon - stops[i].lon) * 88.07e0 AS dx
    FROM (SELECT *, unnest(range(1, stop_count)) AS i FROM trips WHERE NOT airport)),
missed AS (
    SELECT DISTINCT ride_id, true AS missed
    FROM (SELECT *, if(dx = 0 AND dy = 0, 0,
                       least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
          FROM legs)
    WHERE sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2) < 1)
SELECT ride_date, count(*) FILTER (airport) AS airport_trips,
       sum(if(airport, fare, 0)) AS airport_revenue, count(missed) AS missed_trips,
       sum(if(missed, fare, 0)) AS missed_revenue
FROM trips LEFT JOIN missed USING (ride_id) GROUP BY ride_date"""

TRIP_DETOURS = f"""
SELECT *, peers >= 5 AND distance_km > 1.5e0 * median_km AS detour,
       if(detour, 1.71e0 * (distance_km - median_km), 0) AS excess_fare
FROM (SELECT ride_id, distance_km, count(*) OVER route AS peers,
             median(distance_km) OVER route AS median_km
      FROM ({TRIPS_WITH_PATHS})
      WINDOW route AS (PARTITION BY {cell("from_lat")}, {cell("from_lon")},
                                    {cell("to_lat")}, {cell("to_lon")}))"""
