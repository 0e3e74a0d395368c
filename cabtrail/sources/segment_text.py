"""Segment text format: nine comma-separated fields per line, with no header::

    117,'2022-11-04 08:15:02',37.78412,-122.40733,'E','2022-11-04 08:16:01',37.78399,-122.4101,'M'

The taxi id is followed by two readings, each with local time, latitude, longitude and status. The
CSV reader is unsuitable because single quotes must be stripped rather than treated as CSV quoting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.clock import clock_kind, instant_ms
from cabtrail.functions.fields import (
    read_coordinate,
    read_int,
    read_status,
    parse_wall_clock,
    strip_trailing_commas,
)
from cabtrail.plans.frames import prevent_filter_pushdown
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.sources.lines import read_lines

FIELD_COUNT = 9
# Start index of each reading's four fields.
READING_OFFSETS = {"start": 1, "end": 5}


def split_fields(line: Column) -> Column:
    """Return the first nine fields of a line, ignoring trailing empty fields."""
    cleaned_line = strip_trailing_commas(F.replace(line, F.lit("'")))
    return F.slice(F.split(cleaned_line, ",", FIELD_COUNT + 1), 1, FIELD_COUNT)


def parse_taxi_id(line: Column) -> Column:
    """Extract the taxi id without parsing the rest of the line."""
    return read_int(F.replace(F.substring_index(line, ",", 1), F.lit("'")))


def has_all_fields() -> Column:
    """Check whether ``fields`` contains all nine segment fields."""
    return F.size("fields") == FIELD_COUNT


def wall_clock(reading: str) -> Column:
    """Parse the ``start`` or ``end`` reading's local time from ``fields``; null if unparseable."""
    return parse_wall_clock(F.get("fields", READING_OFFSETS[reading]))


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a ``fields`` array, preserving all rows and other columns."""
    return prevent_filter_pushdown(
        lines.withColumn("fields", split_fields(F.col("line"))).drop("line")
    )


def raw_segments(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` and filter out those with too few fields."""
    return with_fields(lines).filter(has_all_fields())


def typed_segments(split_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace ``fields`` with the nine typed segment columns.

    Unparseable values default to 0, so malformed ids map to taxi 0, malformed timestamps map to
    the Unix epoch and malformed coordinates fall outside the valid region.
    """
    columns = {"taxi_id": read_int(F.get("fields", 0)).cast("bigint")}
    for reading, offset in READING_OFFSETS.items():
        columns[f"{reading}_ms"] = wall_clock(reading)
        columns[f"{reading}_lat"] = read_coordinate(F.get("fields", offset + 1))
        columns[f"{reading}_lon"] = read_coordinate(F.get("fields", offset + 2))
        columns[f"{reading}_occupied"] = read_status(F.get("fields", offset + 3))
    epoch_ms_cols = {
        name: F.coalesce(instant_ms(F.col(name), rules.time_zone), F.lit(0))
        for name in ("start_ms", "end_ms")
    }
    return prevent_filter_pushdown(
        split_lines.withColumns(columns).drop("fields").withColumns(epoch_ms_cols)
    )


def local_times(split_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace ``fields`` with start and end epoch milliseconds and their parse or DST status."""
    local_time_cols = {
        f"{reading}_clock": wall_clock(reading) for reading in READING_OFFSETS
    }
    columns = {}
    for reading in READING_OFFSETS:
        local_time = F.col(f"{reading}_clock")
        columns[f"{reading}_ms"] = F.coalesce(
            instant_ms(local_time, rules.time_zone), F.lit(0)
        )
        columns[f"{reading}_kind"] = clock_kind(local_time, rules.time_zone)
    return (
        split_lines.withColumns(local_time_cols)
        .withColumns(columns)
        .drop("fields", *local_time_cols)
    )


def parse_segments(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each line with all nine fields into a segment. Supports batch and streaming input."""
    return typed_segments(raw_segments(lines), rules)


def read_segments(
    spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read segment text files, skipping lines with too few fields."""
    return parse_segments(read_lines(spark, path), rules)
