"""DuckDB reference queries for testing the network analyses that have a unique correct result."""

from cabtrail.functions.sql import airport_km, cell
from cabtrail.operators.sql import CLEAN_TRACKS, TRIPS_WITH_PATHS

PICKUP_ZONES = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT * FROM (SELECT {cell("from_lat", 1000)} AS cell_y, {cell("from_lon", 1000)} AS cell_x,
                          count(*) AS pickups
                   FROM ({TRIPS_WITH_PATHS}) GROUP BY ALL)
    QUALIFY pickups >= 2 AND pickups * 5000 >= sum(pickups) OVER ()),
reach AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x
    FROM reach r JOIN dense d ON abs(d.cell_y - y) <= 1 AND abs(d.cell_x - x) <= 1),
zones AS (SELECT cell_y, cell_x, min({{'y': y, 'x': x}}) AS lowest FROM reach GROUP BY ALL)
SELECT cell_y, cell_x, pickups, lowest.y AS zone_y, lowest.x AS zone_x,
       count(*) OVER (PARTITION BY lowest) AS zone_cells,
       CAST(sum(pickups) OVER (PARTITION BY lowest) AS BIGINT) AS zone_pickups
FROM dense JOIN zones USING (cell_y, cell_x)"""

AIRPORT_TRAVEL_TIMES = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT {cell("start_lat")} AS y, {cell("start_lon")} AS x,
           {cell("end_lat")} AS to_y, {cell("end_lon")} AS to_x, end_ms - start_ms AS ms,
           {airport_km("start_lat", "start_lon")} < 1 AS from_airport
    FROM ({CLEAN_TRACKS}) WHERE NOT speeding),
links AS MATERIALIZED (
    SELECT y, x, to_y, to_x, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS cost
    FROM moves WHERE y <> to_y OR x <> to_x GROUP BY y, x, to_y, to_x HAVING count(*) >= 2),
best(cell_y, cell_x, travel_ms) USING KEY (cell_y, cell_x) AS (
    SELECT DISTINCT y, x, CAST(0 AS BIGINT) FROM moves WHERE from_airport
    UNION ALL
    SELECT to_y, to_x, min(b.travel_ms + cost)
    FROM best b JOIN links ON y = b.cell_y AND x = b.cell_x
    LEFT JOIN recurring.best known ON known.cell_y = to_y AND known.cell_x = to_x
    WHERE known.travel_ms IS NULL OR b.travel_ms + cost < known.travel_ms
    GROUP BY to_y, to_x)
SELECT * FROM best"""
