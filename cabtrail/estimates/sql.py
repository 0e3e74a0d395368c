"""DuckDB reference SQL for testing frequent corridors, the only exact query in this package."""

from cabtrail.functions.sql import cell
from cabtrail.operators.sql import TRIPS_WITH_PATHS, stop_rows

FREQUENT_CORRIDORS = f"""
WITH entered AS (
    SELECT ride_id, stop_no, {cell("lat")} || ':' || {cell("lon")} AS cell
    FROM ({stop_rows(f"SELECT ride_id, stops FROM ({TRIPS_WITH_PATHS})")})
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY ride_id ORDER BY stop_no)),
passes AS (
    SELECT cell || '>' || lead(cell) OVER trip || '>' || lead(cell, 2) OVER trip AS corridor
    FROM entered WINDOW trip AS (PARTITION BY ride_id ORDER BY stop_no))
SELECT corridor, count(*) AS passes, CAST(sum(count(*)) OVER () AS BIGINT) AS total_passes
FROM passes WHERE corridor IS NOT NULL GROUP BY corridor
QUALIFY count(*) * 500 >= total_passes"""
