"""DuckDB SQL reference implementations of the batch jobs, used by the tests."""

from cabtrail.operators.sql import (
    FEED,
    SEGMENT_SELECT_LIST,
    VALID,
    VALID_SEGMENTS,
    airport_revenue,
    finished_trips,
    stop_rows,
)
from cabtrail.sources.sql import PARSED_TRIPS, SEGMENTS_TYPED

VALID_TEXT_SEGMENTS = f"SELECT * FROM ({SEGMENTS_TYPED}) WHERE {VALID}"
ON_TIME_SEGMENTS = f"SELECT {SEGMENT_SELECT_LIST} FROM ({FEED}) WHERE {VALID} AND received_ms - start_ms <= 7200000"

STOPS_OF_SEGMENT_TEXT = stop_rows(finished_trips(VALID_TEXT_SEGMENTS))
REVENUE_OF_TRIP_TEXT = (
    f"SELECT ride_date, revenue FROM ({airport_revenue(PARSED_TRIPS)})"
)
REVENUE_OF_SEGMENT_TEXT = f"SELECT ride_date, revenue FROM ({airport_revenue(finished_trips(VALID_TEXT_SEGMENTS))})"
REVENUE_OF_SEGMENT_TABLE = airport_revenue(finished_trips(VALID_SEGMENTS))
ON_TIME_REVENUE = airport_revenue(finished_trips(ON_TIME_SEGMENTS))

RESTATED_REVENUE = f"""
SELECT ride_date,
       coalesce(a.airport_trips, 0) AS trips_before, coalesce(a.revenue, 0) AS revenue_before,
       coalesce(b.airport_trips, 0) AS trips_after, coalesce(b.revenue, 0) AS revenue_after,
       trips_before <> trips_after OR isnan(revenue_before) <> isnan(revenue_after)
       OR (NOT isnan(revenue_before) AND abs(revenue_before - revenue_after) > 0.005e0) AS restated
FROM ({ON_TIME_REVENUE}) a FULL JOIN ({REVENUE_OF_SEGMENT_TABLE}) b USING (ride_date)"""
