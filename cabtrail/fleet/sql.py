"""DuckDB SQL reference implementations of the fleet analyses, used by the tests."""

from cabtrail.functions.sql import (
    airport_km,
    cell,
    inside_fence,
    km,
    local_date,
    local_hour,
)
from cabtrail.operators.sql import (
    CLEAN_TRACKS,
    DEDUPLICATED_READINGS,
    TIMELINE_WINDOW,
    TRIPS_WITH_PATHS,
)

_TRIPS = f"SELECT * EXCLUDE (stops) FROM ({TRIPS_WITH_PATHS})"

DAILY_UTILIZATION = f"""
SELECT *, occupied_ms / (occupied_ms + empty_ms) AS occupied_share
FROM (SELECT taxi_id, {local_date("start_ms")} AS work_date,
             CAST(sum(if(start_occupied, end_ms - start_ms, 0)) AS BIGINT) AS occupied_ms,
             CAST(sum(if(start_occupied, 0, end_ms - start_ms)) AS BIGINT) AS empty_ms,
             sum(if(start_occupied, distance_km, 0)) AS occupied_km,
             sum(if(start_occupied, 0, distance_km)) AS empty_km
      FROM ({CLEAN_TRACKS}) WHERE NOT speeding GROUP BY ALL)"""

SHIFTS = f"""
WITH marked AS (
    SELECT *, coalesce(start_ms - max(end_ms) OVER earlier >= 3600000, true) AS opens
    FROM ({CLEAN_TRACKS})
    WINDOW earlier AS ({TIMELINE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT taxi_id, CAST(shift_no AS INT) AS shift_no, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
       count(*) AS segments, count(*) FILTER (end_occupied AND NOT start_occupied) AS pickups,
       sum(if(speeding, 0, distance_km)) AS distance_km
FROM (SELECT *, count(*) FILTER (opens) OVER ({TIMELINE_WINDOW}) AS shift_no FROM marked)
GROUP BY ALL"""

IDLE_BETWEEN_TRIPS = f"""
WITH trips AS ({_TRIPS})
SELECT a.ride_id, a.taxi_id, b.ride_id AS next_ride_id, b.start_ms - a.end_ms AS idle_ms,
       {km("a.to_lat", "a.to_lon", "b.from_lat", "b.from_lon")} AS reposition_km,
       b.fare AS next_fare
FROM trips a LEFT JOIN trips b ON a.taxi_id = b.taxi_id AND b.start_ms >= a.end_ms
QUALIFY row_number() OVER (PARTITION BY a.ride_id ORDER BY b.start_ms, b.ride_id) = 1"""

PEAK_CONCURRENT_TRIPS = f"""
WITH trips AS (SELECT *, start_ms // 3600000 * 3600000 AS hour_ms FROM ({_TRIPS})),
moments AS (SELECT hour_ms, start_ms AS at_ms FROM trips UNION SELECT hour_ms, hour_ms FROM trips),
levels AS (
    SELECT m.hour_ms, at_ms, count(*) AS running
    FROM moments m JOIN trips ON start_ms <= at_ms AND at_ms < end_ms GROUP BY ALL)
SELECT hour_ms, started, running AS peak_trips, at_ms AS peak_ms
FROM levels JOIN (SELECT hour_ms, count(*) AS started FROM trips GROUP BY ALL) USING (hour_ms)
QUALIFY row_number() OVER (PARTITION BY hour_ms ORDER BY running DESC, at_ms) = 1"""

AIRPORT_QUEUE_WAITS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS seq,
           {airport_km("start_lat", "start_lon")} < 1 AS starts_inside,
           {airport_km("end_lat", "end_lon")} < 1 AS ends_inside
    FROM ({CLEAN_TRACKS})),
queue AS (
    SELECT taxi_id, seq AS pickup, end_ms AS pickup_ms, seq, start_ms FROM numbered
    WHERE end_occupied AND NOT start_occupied AND ends_inside
    UNION ALL
    SELECT q.taxi_id, pickup, pickup_ms, n.seq, n.start_ms
    FROM queue q JOIN numbered n ON n.taxi_id = q.taxi_id AND n.seq = q.seq - 1
    WHERE n.end_ms = q.start_ms AND starts_inside AND ends_inside
      AND NOT start_occupied AND NOT end_occupied)
SELECT {local_hour("pickup_ms")} AS local_hour, count(*) AS pickups, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT pickup_ms, (pickup_ms - min(start_ms)) / 1000 AS seconds
      FROM queue GROUP BY taxi_id, pickup, pickup_ms)
GROUP BY ALL"""

GEOFENCE_VISITS = f"""
WITH fixes AS (
    SELECT *, count(*) FILTER (silent) OVER (PARTITION BY taxi_id ORDER BY seq) AS silences
    FROM (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY taxi_id ORDER BY seq) >= 3600000 AS silent
          FROM ({DEDUPLICATED_READINGS})))
SELECT fence_id, taxi_id, min(ts_ms) AS enter_ms, max(ts_ms) AS leave_ms, count(*) AS readings,
       arg_min(occupied, ts_ms) AS occupied_in, arg_max(occupied, ts_ms) AS occupied_out
FROM (SELECT fence_id, r.*,
             seq - row_number() OVER (PARTITION BY fence_id, taxi_id ORDER BY seq) AS island
      FROM fixes r JOIN geofences f ON {inside_fence("r.lat", "r.lon")})
GROUP BY fence_id, taxi_id, island, silences"""

CELL_SPEED_MAP = f"""
SELECT {cell("start_lat")} AS cell_y, {cell("start_lon")} AS cell_x,
       {local_hour("start_ms")} AS local_hour, count(*) AS segments,
       count(DISTINCT taxi_id) AS taxis,
       sum(distance_km) / sum(hours) AS overall_kmh, median(distance_km / hours) AS median_kmh
FROM (SELECT *, (end_ms - start_ms) / 3600000 AS hours FROM ({CLEAN_TRACKS}))
WHERE start_occupied AND end_occupied AND NOT speeding GROUP BY ALL"""

NEAREST_EMPTY_TAXI = f"""
WITH fixes AS (
    SELECT *, lag(occupied) OVER taxi AS was_occupied, lead(ts_ms) OVER taxi AS next_ms
    FROM ({DEDUPLICATED_READINGS}) WINDOW taxi AS (PARTITION BY taxi_id ORDER BY ts_ms)),
pickups AS (
    SELECT taxi_id, ts_ms AS pickup_ms, lat, lon FROM fixes WHERE occupied AND NOT was_occupied),
offers AS (
    SELECT p.taxi_id, pickup_ms, o.taxi_id AS other_taxi_id,
           {km("p.lat", "p.lon", "o.lat", "o.lon")} AS distance_km, pickup_ms - ts_ms AS age_ms
    FROM pickups p JOIN fixes o ON ts_ms BETWEEN pickup_ms - 120000 AND pickup_ms
    WHERE o.taxi_id <> p.taxi_id AND NOT occupied AND coalesce(next_ms > pickup_ms, true)),
best AS (
    SELECT * FROM offers WHERE distance_km < 2
    QUALIFY row_number() OVER (PARTITION BY taxi_id, pickup_ms
                               ORDER BY round(distance_km, 9), other_taxi_id) = 1)
SELECT * EXCLUDE (lat, lon) FROM pickups LEFT JOIN best USING (taxi_id, pickup_ms)"""

SHAREABLE_TRIPS = f"""
WITH trips AS ({_TRIPS})
SELECT a.ride_id, count(*) AS partners,
       first(b.ride_id ORDER BY abs(a.start_ms - b.start_ms), b.ride_id) AS best_ride_id,
       min(abs(a.start_ms - b.start_ms)) AS start_gap_ms
FROM trips a JOIN trips b ON b.start_ms BETWEEN a.start_ms - 600000 AND a.start_ms + 600000
WHERE a.taxi_id <> b.taxi_id AND {km("a.from_lat", "a.from_lon", "b.from_lat", "b.from_lon")} < 0.5
  AND {km("a.to_lat", "a.to_lon", "b.to_lat", "b.to_lon")} < 0.5
GROUP BY a.ride_id"""

SPLIT_TRACKS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS seq,
           count(*) OVER (PARTITION BY taxi_id, start_ms, start_lat, start_lon) AS starting,
           count(*) OVER (PARTITION BY taxi_id, end_ms, end_lat, end_lon) AS ending
    FROM ({CLEAN_TRACKS})),
links AS MATERIALIZED (
    SELECT a.taxi_id, a.seq AS previous, b.seq
    FROM numbered a JOIN numbered b ON a.taxi_id = b.taxi_id AND a.end_ms = b.start_ms
                                   AND a.end_lat = b.start_lat AND a.end_lon = b.start_lon
    WHERE a.ending = 1 AND b.starting = 1),
walk AS (
    SELECT taxi_id, seq AS head, seq FROM numbered ANTI JOIN links USING (taxi_id, seq)
    UNION ALL
    SELECT w.taxi_id, head, l.seq
    FROM walk w JOIN links l ON l.taxi_id = w.taxi_id AND previous = w.seq)
SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY head) AS track_no,
       min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS segments,
       sum(distance_km) AS distance_km
FROM walk JOIN numbered USING (taxi_id, seq) GROUP BY taxi_id, head"""
