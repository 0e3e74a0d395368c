"""DuckDB SQL reference implementations of the reports, used by the tests."""

from cabtrail.audits.sql import GPS_SPIKES
from cabtrail.functions.sql import (
    airport_km,
    cell,
    inside_fence,
    local_hour,
    path_km,
    touches_airport,
)
from cabtrail.operators.sql import (
    DEDUPLICATED_READINGS,
    TRIPS_WITH_PATHS,
    VALID,
    VALID_SEGMENTS,
    airport_revenue,
    ended_trips,
    finished_trips,
    pair_readings,
    stop_rows,
)

REVENUE_ROLLUP = f"""
SELECT CASE grouping(month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       coalesce(day, month, 'all') AS period_label, count(*) AS trips,
       count(DISTINCT taxi_id) AS taxis, sum(fare) AS revenue,
       count(*) FILTER (airport) AS airport_trips, sum(if(airport, fare, 0)) AS airport_revenue,
       sum(if(airport, fare, 0)) / sum(fare) AS airport_share
FROM (SELECT *, strftime(ride_date, '%Y-%m') AS month, strftime(ride_date, '%Y-%m-%d') AS day
      FROM ({TRIPS_WITH_PATHS}))
GROUP BY ROLLUP (month, day) HAVING count(*) > 0"""

AIRPORT_REVENUE_TREND = f"""
WITH daily AS (
    SELECT ride_date, sum(if(airport, fare, 0)) AS revenue FROM ({TRIPS_WITH_PATHS}) GROUP BY 1),
calendar AS (
    SELECT CAST(unnest(generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY)) AS DATE)
           AS ride_date
    FROM daily),
series AS (SELECT ride_date, coalesce(revenue, 0) AS revenue
           FROM calendar LEFT JOIN daily USING (ride_date))
SELECT *, avg(revenue) OVER (ORDER BY ride_date ROWS 6 PRECEDING) AS average_7d,
       lag(revenue, 7) OVER (ORDER BY ride_date) AS week_ago,
       sum(revenue) OVER (PARTITION BY date_trunc('month', ride_date) ORDER BY ride_date)
       AS month_to_date
FROM series"""

TOP_AIRPORT_TAXIS = f"""
SELECT ride_date,
       CAST(row_number() OVER (PARTITION BY ride_date ORDER BY round(revenue, 6) DESC, taxi_id)
            AS INT) AS place,
       taxi_id, airport_trips, revenue,
       revenue / sum(revenue) OVER (PARTITION BY ride_date) AS day_share
FROM (SELECT ride_date, taxi_id, count(*) AS airport_trips, sum(fare) AS revenue
      FROM ({TRIPS_WITH_PATHS}) WHERE airport GROUP BY ALL)
QUALIFY place <= 10"""

AIRPORT_HOURLY_PROFILE = f"""
SELECT CAST(isodow(ride_date) AS INT) AS iso_weekday, {local_hour("start_ms")} AS local_hour,
       CASE WHEN leaves AND arrives THEN 'both' WHEN leaves THEN 'from' WHEN arrives THEN 'to'
            ELSE 'through' END AS direction,
       count(*) AS trips, sum(fare) AS revenue, avg((end_ms - start_ms) / 60000) AS mean_minutes
FROM (SELECT *, {airport_km("from_lat", "from_lon")} < 1 AS leaves,
             {airport_km("to_lat", "to_lon")} < 1 AS arrives
      FROM ({TRIPS_WITH_PATHS}) WHERE airport)
GROUP BY ALL"""

TRIP_LENGTH_DISTRIBUTION = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY airport) AS trip_share,
       sum(trips) OVER (PARTITION BY airport ORDER BY km_bin)
       / sum(trips) OVER (PARTITION BY airport) AS cumulative_share
FROM (SELECT airport, CAST(least(floor(distance_km), 50) AS INT) AS km_bin, count(*) AS trips,
             sum(fare) AS revenue
      FROM ({TRIPS_WITH_PATHS}) GROUP BY ALL)"""

_STOPS = stop_rows(f"SELECT ride_id, ride_date, fare, stops FROM ({TRIPS_WITH_PATHS})")

GEOFENCE_DAILY_REVENUE = f"""
SELECT fence_id, ride_date, fence_name, count(*) AS trips, count(*) FILTER (pickup) AS pickups,
       sum(fare) AS revenue
FROM (SELECT fence_id, fence_name, ride_id, ride_date, fare, bool_or(stop_no = 1) AS pickup
      FROM ({_STOPS}) s JOIN geofences f ON {inside_fence("s.lat", "s.lon")} GROUP BY ALL)
GROUP BY ALL"""

ORIGIN_DESTINATION_MATRIX = f"""
SELECT {cell("from_lat")} AS from_y, {cell("from_lon")} AS from_x,
       {cell("to_lat")} AS to_y, {cell("to_lon")} AS to_x, count(*) AS trips,
       count(*) FILTER (airport) AS airport_trips, sum(fare) AS revenue,
       median((end_ms - start_ms) / 1000) AS median_seconds
FROM ({TRIPS_WITH_PATHS}) GROUP BY ALL"""

AIRPORT_RADIUS_SWEEP = f"""
SELECT radius_m, ride_date, count(*) FILTER (nearest_km * 1000 < radius_m) AS trips,
       sum(if(nearest_km * 1000 < radius_m, fare, 0)) AS revenue
FROM (SELECT ride_date, fare,
             list_min([{airport_km("s.lat", "s.lon")} FOR s IN stops]) AS nearest_km,
             unnest([250, 500, 750, 1000, 1500, 2000, 3000]) AS radius_m
      FROM ({TRIPS_WITH_PATHS}))
GROUP BY ALL"""

SPEED_LIMIT_SWEEP = " UNION ALL ".join(
    f"""
SELECT {limit} AS limit_kmh, count(*) FILTER (NOT rejected) AS trips,
       count(*) FILTER (rejected) AS speed_rejected, count(*) FILTER (billed) AS airport_trips,
       coalesce(sum(3.5e0 + 1.71e0 * {path_km("stops")}) FILTER (billed), 0) AS revenue
FROM (SELECT *, NOT rejected AND {touches_airport("stops")} AS billed
      FROM ({ended_trips(VALID_SEGMENTS, limit)}))"""
    for limit in (80, 120, 160, 200, 300)
)

_REPAIRED_READINGS = f"""
SELECT taxi_id, ts_ms, seq, occupied,
       coalesce(repaired_lat, k.lat) AS lat, coalesce(repaired_lon, k.lon) AS lon
FROM ({DEDUPLICATED_READINGS}) k LEFT JOIN ({GPS_SPIKES}) USING (taxi_id, ts_ms)"""


def _revenue_from_readings(readings: str) -> str:
    return airport_revenue(
        finished_trips(f"SELECT * FROM ({pair_readings(readings)}) WHERE {VALID}")
    )


SPIKE_REPAIRED_REVENUE = f"""
SELECT ride_date,
       coalesce(a.airport_trips, 0) AS recorded_trips, coalesce(a.revenue, 0) AS recorded_revenue,
       coalesce(b.airport_trips, 0) AS repaired_trips, coalesce(b.revenue, 0) AS repaired_revenue
FROM ({_revenue_from_readings(DEDUPLICATED_READINGS)}) a
FULL JOIN ({_revenue_from_readings(_REPAIRED_READINGS)}) b USING (ride_date)"""

TARIFF_REPRICING = f"""
WITH offers AS (
    SELECT * FROM ({TRIPS_WITH_PATHS}) JOIN tariffs ON valid_from <= ride_date WHERE airport
    QUALIFY row_number() OVER (PARTITION BY ride_id, plan_name
                               ORDER BY valid_from DESC, tariff_id DESC) = 1)
SELECT plan_name, ride_date, tariff_id, count(*) AS trips,
       sum(base_fare + fare_per_km * distance_km) AS revenue, sum(fare) AS default_revenue
FROM offers GROUP BY ALL"""
