"""Schemas for the library's input and intermediate tables.

Timestamps are represented internally as ``bigint`` epoch milliseconds in ``*_ms`` columns, so
results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

STOPS_TYPE = "array<struct<lat:double,lon:double>>"

SEGMENT_TABLE_SCHEMA = (
    "taxi_id bigint, "
    "start_ts timestamp, start_lat double, start_lon double, start_occupied boolean, "
    "end_ts timestamp, end_lat double, end_lon double, end_occupied boolean"
)
SEGMENT_FEED_SCHEMA = f"{SEGMENT_TABLE_SCHEMA}, received_at timestamp"
READING_FEED_SCHEMA = "taxi_id bigint, ts timestamp, lat double, lon double, occupied boolean, received_at timestamp"
TRIP_ARCHIVE_SCHEMA = (
    "ride_id bigint, taxi_id bigint, trip_id bigint, start_ts timestamp, end_ts timestamp, "
    f"num_stops int, stops {STOPS_TYPE}"
)
LANDING_LOG_SCHEMA = "line_id bigint, file_name string, line string"
GEOFENCES_SCHEMA = (
    "fence_id bigint, fence_name string, lat double, lon double, radius_km double"
)
TARIFFS_SCHEMA = "tariff_id bigint, plan_name string, valid_from date, base_fare double, fare_per_km double"

SEGMENTS_SCHEMA = (
    "taxi_id bigint, "
    "start_ms bigint, start_lat double, start_lon double, start_occupied boolean, "
    "end_ms bigint, end_lat double, end_lon double, end_occupied boolean"
)
LATE_SEGMENTS_SCHEMA = f"{SEGMENTS_SCHEMA}, received_at timestamp"
TRIPS_SCHEMA = "taxi_id bigint, trip_id int, start_ms bigint, end_ms bigint, num_stops int, distance_km double"
DAILY_REVENUE_SCHEMA = "ride_date date, airport_trips bigint, revenue double"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string formatted like those above."""
    return [column.split()[0] for column in schema.split(", ")]


SEGMENT_COLUMNS = column_names(SEGMENTS_SCHEMA)
TRIP_COLUMNS = column_names(TRIPS_SCHEMA)


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("unexpected input columns: " + "; ".join(mismatches))
