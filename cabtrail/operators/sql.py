"""DuckDB SQL reference implementations of the core queries, used by the tests."""

from cabtrail.functions.sql import (
    airport_km,
    km,
    local_date,
    epoch_millis,
    path_km,
    plausible,
    touches_airport,
)

SEGMENT_SELECT_LIST = """taxi_id, start_ms, start_lat, start_lon, start_occupied,
    end_ms, end_lat, end_lon, end_occupied"""
TIMELINE_WINDOW = """PARTITION BY taxi_id ORDER BY start_ms, end_ms, start_occupied, end_occupied,
    start_lat, start_lon, end_lat, end_lon"""
SEGMENT_KM = km("start_lat", "start_lon", "end_lat", "end_lon")

OCCUPIED = "(start_occupied OR end_occupied)"
IN_REGION = """(start_lat > 30 AND NOT isnan(start_lat) AND start_lon < -100
    AND end_lat > 30 AND NOT isnan(end_lat) AND end_lon < -100)"""
SHORT = "(end_ms - start_ms < 3600000)"
VALID = f"{OCCUPIED} AND {IN_REGION} AND {SHORT}"

FEED = f"""
SELECT coalesce(taxi_id, 0) AS taxi_id,
       coalesce({epoch_millis("start_ts")}, 0) AS start_ms, coalesce(start_lat, 0) AS start_lat,
       coalesce(start_lon, 0) AS start_lon, coalesce(start_occupied, false) AS start_occupied,
       coalesce({epoch_millis("end_ts")}, 0) AS end_ms, coalesce(end_lat, 0) AS end_lat,
       coalesce(end_lon, 0) AS end_lon, coalesce(end_occupied, false) AS end_occupied,
       {epoch_millis("received_at")} AS received_ms
FROM gps_segments"""

OCCUPIED_SEGMENTS = f"SELECT {SEGMENT_SELECT_LIST} FROM ({FEED}) WHERE {OCCUPIED}"
SEGMENTS_IN_REGION = f"SELECT {SEGMENT_SELECT_LIST} FROM ({FEED}) WHERE {IN_REGION}"
SHORT_SEGMENTS = f"SELECT {SEGMENT_SELECT_LIST} FROM ({FEED}) WHERE {SHORT}"
VALID_SEGMENTS = f"SELECT {SEGMENT_SELECT_LIST} FROM ({FEED}) WHERE {VALID}"
SEGMENT_DISTANCE = f"SELECT *, {SEGMENT_KM} AS distance_km FROM ({VALID_SEGMENTS})"


def with_speed(segments: str, max_speed_kmh: int = 200) -> str:
    """Return SQL that adds distance, speed and a speeding flag to each segment."""
    return f"""
SELECT *, NOT isnan(distance_km)
          AND if(end_ms = start_ms, distance_km > 0, speed_kmh > {max_speed_kmh}) AS speeding
FROM (SELECT *, CASE WHEN end_ms <> start_ms AND NOT isnan(distance_km)
                     THEN distance_km / ((end_ms - start_ms) / 3600000e0) END AS speed_kmh
      FROM (SELECT *, {SEGMENT_KM} AS distance_km FROM ({segments})))"""


def ended_trips(valid_segments: str, max_speed_kmh: int = 200) -> str:
    """Return SQL for finished and rejected trips.

    Each pickup starts a block of segments, truncated after its first drop-off or speeding
    mid-trip segment.
    """
    return f"""
WITH ordered AS (SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS seq FROM ({with_speed(valid_segments, max_speed_kmh)})),
blocks AS (
    SELECT *, count(*) FILTER (NOT start_occupied) OVER (PARTITION BY taxi_id ORDER BY seq) AS block
    FROM ordered),
cut AS (
    SELECT * FROM blocks WHERE block > 0
    QUALIFY seq <= min(seq) FILTER (start_occupied AND (speeding OR NOT end_occupied))
                   OVER (PARTITION BY taxi_id, block))
SELECT taxi_id, CAST(row_number() OVER (PARTITION BY taxi_id ORDER BY block) AS INT) AS trip_id,
       arg_min(end_ms, seq) AS start_ms, arg_max(end_ms, seq) AS end_ms,
       CAST(count(*) AS INT) AS num_stops,
       list({{'lat': end_lat, 'lon': end_lon}} ORDER BY seq) AS stops,
       list({{'lat': start_lat, 'lon': start_lon}} ORDER BY seq) AS origins,
       arg_max(end_occupied, seq) AS rejected, block,
       arg_max(cut.start_ms, seq) AS last_start_ms, arg_max(distance_km, seq) AS last_km
FROM cut GROUP BY taxi_id, block"""


def finished_trips(valid_segments: str) -> str:
    """Return SQL for finished trips and their stops."""
    return f"""SELECT taxi_id, trip_id, start_ms, end_ms, num_stops, stops
FROM ({ended_trips(valid_segments)}) WHERE NOT rejected"""


def with_length(trips: str) -> str:
    """Return SQL that replaces each trip's ``stops`` with its path length."""
    return f"SELECT * EXCLUDE (stops), {path_km('stops')} AS distance_km FROM ({trips})"


def stop_rows(trips: str) -> str:
    """Return SQL that unnests ``stops``. An empty path yields one row with ``stop_no`` 0."""
    return f"""
SELECT * EXCLUDE (stops, stop_no), CAST(stop_no AS INT) AS stop_no,
       stops[stop_no].lat AS lat, stops[stop_no].lon AS lon
FROM (SELECT *, unnest(generate_series(least(1, len(stops)), len(stops))) AS stop_no
      FROM ({trips}))"""


def airport_fares(trips: str) -> str:
    """Return SQL that filters ``trips`` to airport trips and adds their date and fare."""
    return f"""
SELECT *, {local_date("start_ms")} AS ride_date, 3.5e0 + 1.71e0 * {path_km("stops")} AS fare
FROM ({trips}) WHERE {touches_airport("stops")}"""


def airport_revenue(trips: str) -> str:
    """Return SQL for the daily count and total fare of the airport trips in ``trips``."""
    return f"""SELECT ride_date, count(*) AS airport_trips, sum(fare) AS revenue
FROM ({airport_fares(trips)}) GROUP BY ride_date"""


SEGMENT_SPEED = f"""SELECT taxi_id, start_ms, end_ms, distance_km, speed_kmh, speeding
FROM ({with_speed(VALID_SEGMENTS)})"""

TAXI_TIMELINE = f"""SELECT taxi_id, row_number() OVER ({TIMELINE_WINDOW}) AS seq, * EXCLUDE (taxi_id)
FROM ({VALID_SEGMENTS})"""

TRIP_RECONSTRUCTION = with_length(finished_trips(VALID_SEGMENTS))
TRIP_STOPS = stop_rows(finished_trips(VALID_SEGMENTS))
TRIP_NUMBERING = (
    f"SELECT taxi_id, trip_id, start_ms, rejected FROM ({ended_trips(VALID_SEGMENTS)})"
)

SPEEDING_TRIP_REJECTION = f"""
SELECT taxi_id, trip_id, start_ms, num_stops - 1 AS stops_before,
       last_start_ms AS segment_start_ms, end_ms AS segment_end_ms, last_km AS segment_km
FROM ({ended_trips(VALID_SEGMENTS)}) WHERE rejected"""

ARCHIVED_TRIPS = f"""
SELECT ride_id, coalesce(taxi_id, 0) AS taxi_id, coalesce(trip_id, 0) AS trip_id,
       coalesce({epoch_millis("start_ts")}, 0) AS start_ms, coalesce({epoch_millis("end_ts")}, 0) AS end_ms,
       CAST(coalesce(len(stops), 0) AS INT) AS num_stops,
       coalesce([{{'lat': coalesce(s.lat, 0), 'lon': coalesce(s.lon, 0)}} FOR s IN stops], [])
       AS stops
FROM trip_archive"""

TRIP_DISTANCE = f"SELECT ride_id, distance_km FROM ({with_length(ARCHIVED_TRIPS)})"

TRIP_LOCAL_DATE = f"""SELECT ride_id, start_ms, {local_date("start_ms")} AS ride_date
FROM ({ARCHIVED_TRIPS})"""

TRIP_FARE = f"""
SELECT ride_id, {local_date("start_ms")} AS ride_date, distance_km,
       3.5e0 + 1.71e0 * distance_km AS fare
FROM ({with_length(ARCHIVED_TRIPS)})"""

AIRPORT_TRIPS = f"""
SELECT ride_id, min(stop_no) AS first_stop_no, CAST(count(*) AS INT) AS stops_inside,
       min(km) AS nearest_km
FROM (SELECT *, {airport_km("lat", "lon")} AS km
      FROM ({stop_rows("SELECT ride_id, stops FROM trip_archive")}))
WHERE km < 1 GROUP BY ride_id"""

DAILY_REVENUE = airport_revenue(ARCHIVED_TRIPS)

USABLE_READINGS = f"""
SELECT taxi_id, {epoch_millis("ts")} AS ts_ms, lat, lon, occupied, {epoch_millis("received_at")} AS received_ms
FROM gps_readings
WHERE taxi_id IS NOT NULL AND ts IS NOT NULL AND occupied IS NOT NULL
  AND {plausible("lat", "lon")}"""

DEDUPLICATED_READINGS = f"""
SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY ts_ms) AS seq
FROM (SELECT * FROM ({USABLE_READINGS})
      QUALIFY row_number() OVER (PARTITION BY taxi_id, ts_ms
                                 ORDER BY received_ms, lat, lon, occupied) = 1)"""


def pair_readings(readings: str) -> str:
    """Return SQL that pairs consecutive deduplicated readings into segments."""
    return f"""
WITH kept AS ({readings})
SELECT a.taxi_id, a.ts_ms AS start_ms, a.lat AS start_lat, a.lon AS start_lon,
       a.occupied AS start_occupied,
       b.ts_ms AS end_ms, b.lat AS end_lat, b.lon AS end_lon, b.occupied AS end_occupied
FROM kept a JOIN kept b ON a.taxi_id = b.taxi_id AND b.seq = a.seq + 1"""


SEGMENTS_FROM_READINGS = pair_readings(DEDUPLICATED_READINGS)

TRACK_RESAMPLING = f"""
SELECT taxi_id, tick_ms,
       start_lat + (end_lat - start_lat) * (tick_ms - start_ms) / (end_ms - start_ms) AS lat,
       start_lon + (end_lon - start_lon) * (tick_ms - start_ms) / (end_ms - start_ms) AS lon,
       start_occupied AS occupied
FROM (SELECT *, 60000 * unnest(generate_series(start_ms // 60000, end_ms // 60000)) AS tick_ms
      FROM ({SEGMENTS_FROM_READINGS}) WHERE end_ms - start_ms <= 300000)
WHERE start_ms <= tick_ms AND tick_ms < end_ms"""

CLEAN_TRACKS = f"""
SELECT *, distance_km / ((end_ms - start_ms) / 3600000e0) > 200 AS speeding
FROM (SELECT {SEGMENT_SELECT_LIST}, count(*) AS deliveries, {SEGMENT_KM} AS distance_km
      FROM (SELECT *, {epoch_millis("start_ts")} AS start_ms, {epoch_millis("end_ts")} AS end_ms
            FROM gps_segments)
      WHERE taxi_id IS NOT NULL AND start_occupied IS NOT NULL AND end_occupied IS NOT NULL
        AND start_ms > 0 AND end_ms - start_ms BETWEEN 1 AND 3599999
        AND {plausible("start_lat", "start_lon")} AND {plausible("end_lat", "end_lon")}
      GROUP BY {SEGMENT_SELECT_LIST})"""

TRIPS_WITH_PATHS = f"""
SELECT *, 3.5e0 + 1.71e0 * distance_km AS fare, {touches_airport("stops")} AS airport,
       stops[1].lat AS from_lat, stops[1].lon AS from_lon,
       stops[-1].lat AS to_lat, stops[-1].lon AS to_lon
FROM (SELECT *, CAST(len(stops) AS INT) AS stop_count, {local_date("start_ms")} AS ride_date,
             {path_km("stops")} AS distance_km
      FROM (SELECT min(ride_id) AS ride_id, taxi_id, {epoch_millis("start_ts")} AS start_ms,
                   {epoch_millis("end_ts")} AS end_ms, stops
            FROM trip_archive GROUP BY ALL)
      WHERE taxi_id IS NOT NULL AND 0 < start_ms AND start_ms < end_ms AND len(stops) >= 2
        AND len([s FOR s IN stops IF {plausible("s.lat", "s.lon")}]) = len(stops))"""

CLEAN_TRIPS = f"""
SELECT ride_id, taxi_id, start_ms, end_ms, stop_count, ride_date, distance_km, fare, airport
FROM ({TRIPS_WITH_PATHS})"""
