"""DuckDB SQL reference implementations of the text formats, used by the tests."""

from cabtrail.functions.sql import ZONE, wall_clock
from cabtrail.operators.sql import (
    ARCHIVED_TRIPS,
    DAILY_REVENUE,
    SEGMENT_SELECT_LIST,
    stop_rows,
)


def _parse_integer(field: str, sql_type: str) -> str:
    return f"""coalesce(CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+')
        THEN TRY_CAST({field} AS {sql_type}) END, 0)"""


def _parse_coordinate(field: str) -> str:
    pattern = (
        r"^\s*([+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))\s*$"
    )
    return f"coalesce(TRY_CAST(regexp_extract({field}, '{pattern}', 1) AS DOUBLE), 0)"


def _clock(field: str) -> str:
    pattern = r"^ *(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})"
    year, month, day, hour, minute, second = (
        f"TRY_CAST(regexp_extract({field}, '{pattern}', {group}) AS INT)"
        for group in range(1, 7)
    )
    return f"""(make_date({year}, 1, 1) + to_months({month} - 1) + to_days({day} - 1)
        + to_seconds({hour} * 3600 + {minute} * 60 + {second}))"""


def _to_epoch_ms(local_time: str) -> str:
    return f"coalesce(epoch_ms(timezone({ZONE}, {local_time})), 0)"


def _kind(local_time: str, epoch_ms: str) -> str:
    return f"""CASE WHEN {local_time} IS NULL THEN 'unreadable'
        WHEN {wall_clock(epoch_ms)} <> {local_time} THEN 'skipped'
        WHEN {wall_clock(f"{epoch_ms} - 3600000")} = {local_time} THEN 'repeated' ELSE 'plain' END"""


PARSED_SEGMENT_LINES = f"""
SELECT *, len(f) >= 9 AS whole, CAST({_parse_integer("f[1]", "INT")} AS BIGINT) AS taxi_id,
       {_to_epoch_ms("start_clock")} AS start_ms, {_parse_coordinate("f[3]")} AS start_lat,
       {_parse_coordinate("f[4]")} AS start_lon, f[5] = 'M' AS start_occupied,
       {_to_epoch_ms("end_clock")} AS end_ms, {_parse_coordinate("f[7]")} AS end_lat,
       {_parse_coordinate("f[8]")} AS end_lon, f[9] = 'M' AS end_occupied
FROM (SELECT *, {_clock("f[2]")} AS start_clock, {_clock("f[6]")} AS end_clock
      FROM (SELECT *, string_split(rtrim(replace(line, '''', ''), ','), ',') AS f
            FROM segment_lines))"""

SEGMENT_FIELDS = f"""
SELECT f[1] AS taxi_id, f[2] AS start_ts, f[3] AS start_lat, f[4] AS start_lon,
       f[5] AS start_occupied, f[6] AS end_ts, f[7] AS end_lat, f[8] AS end_lon,
       f[9] AS end_occupied
FROM ({PARSED_SEGMENT_LINES}) WHERE whole"""

SEGMENTS_TYPED = (
    f"SELECT {SEGMENT_SELECT_LIST} FROM ({PARSED_SEGMENT_LINES}) WHERE whole"
)

SEGMENTS_LOCAL_TIME = f"""
SELECT line_id, start_ms, {_kind("start_clock", "start_ms")} AS start_kind,
       end_ms, {_kind("end_clock", "end_ms")} AS end_kind
FROM ({PARSED_SEGMENT_LINES}) WHERE whole"""

_SPLIT_TRIP_LINES = f"""
SELECT *, len(f) >= 4 + 2 * CAST(greatest(num_stops, 0) AS BIGINT) AS whole
FROM (SELECT *, {_parse_integer("f[4]", "INT")} AS num_stops
      FROM (SELECT *, string_split(line, chr(9))[1] AS head,
                   string_split(rtrim(string_split(line, chr(9))[2], ','), ',') AS f
            FROM trip_lines))"""

PARSED_TRIPS = f"""
SELECT file_name, CAST({_parse_integer("head", "INT")} AS BIGINT) AS taxi_id,
       {_parse_integer("f[1]", "INT")} AS trip_id, {_parse_integer("f[2]", "BIGINT")} AS start_ms,
       {_parse_integer("f[3]", "BIGINT")} AS end_ms, num_stops,
       [{{'lat': {_parse_coordinate("f[5 + 2 * i]")}, 'lon': {_parse_coordinate("f[6 + 2 * i]")}}}
        FOR i IN range(least(num_stops, len(f)))] AS stops
FROM ({_SPLIT_TRIP_LINES}) WHERE whole"""

STOPS_IN_TRIP_LINES = stop_rows(f"SELECT * EXCLUDE (file_name) FROM ({PARSED_TRIPS})")

REJECTED_RECORDS = f"""
SELECT 'segment' AS layout, line_id, line, if(whole, 'bad_date', 'short_line') AS reason,
       NOT whole AS dropped
FROM ({PARSED_SEGMENT_LINES}) WHERE NOT whole OR start_clock IS NULL OR end_clock IS NULL
UNION ALL
SELECT 'trip', line_id, line, if(f IS NULL, 'no_tab', 'short_line'), true
FROM ({_SPLIT_TRIP_LINES}) WHERE f IS NULL OR NOT whole"""

EXPORTED_STOPS = stop_rows(f"SELECT * EXCLUDE (ride_id) FROM ({ARCHIVED_TRIPS})")
EXPORTED_REVENUE = f"SELECT ride_date, revenue FROM ({DAILY_REVENUE})"
