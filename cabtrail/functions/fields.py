"""Lenient parsers for segment and trip text fields. Malformed input never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that the text formats accept. Spark's casts alone would also accept " 7" and "inf".
INTEGER = r"^[+-]?[0-9]+\z"
NON_FINITE = (
    r"NaN|Infinity|[0-9]"  # Numeric literals such as 1e999 can overflow to infinity.
)
WALL_CLOCK_PATTERN = (
    r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
)
_CLOCK_PARTS = "(.+)-(.+)-(.+) (.+):(.+):(.+)"
_SINCE_YEAR_ZERO = (
    "$1 years $2 months -1 months $3 days -1 days $4 hours $5 minutes $6 seconds"
)
OCCUPIED = "M"


def _parse_integer(field: Column, data_type: str) -> Column:
    return F.coalesce(
        F.when(field.rlike(INTEGER), field.try_cast(data_type)),
        F.lit(0).cast(data_type),
    )


def read_int(field: Column) -> Column:
    """Parse a signed 32-bit integer with no surrounding whitespace, or return 0 if invalid."""
    return _parse_integer(field, "int")


def read_long(field: Column) -> Column:
    """Parse a signed 64-bit integer with no surrounding whitespace, or return 0 if invalid."""
    return _parse_integer(field, "bigint")


def read_coordinate(field: Column) -> Column:
    """Parse a double, ``NaN`` or ``Infinity`` with optional sign and whitespace, or return 0."""
    number = field.try_cast("double")
    is_valid_format = (F.abs(number) < math.inf) | field.rlike(NON_FINITE)
    return F.coalesce(F.when(is_valid_format, number), F.lit(0.0))


def parse_coordinates(fields: Column) -> Column:
    """Apply :func:`read_coordinate` to an array, using a single cast if all values are finite."""
    numbers = fields.try_cast("array<double>")
    # If any field failed to cast, array_contains yields null, so its negation is not true either.
    all_parsed = ~F.array_contains(numbers, math.nan)
    all_finite = all_parsed & (F.array_max(numbers) - F.array_min(numbers) < math.inf)
    return F.when(all_finite, numbers).otherwise(F.transform(fields, read_coordinate))


def strip_trailing_commas(text: Column) -> Column:
    """Drop a line's trailing empty fields. Trimming is slow, so it is done only if needed."""
    return F.when(text.endswith(","), F.rtrim(text, F.lit(","))).otherwise(text)


def read_status(field: Column) -> Column:
    """Return whether the taxi is occupied. Anything but the exact flag means empty."""
    return field == OCCUPIED


def parse_wall_clock(field: Column) -> Column:
    """Parse a leading date and time into wall-clock milliseconds, or return null if there is none.

    Out-of-range values roll over, months first: February 30 falls in March, and day 0 is the last
    day of the previous month.
    """
    text = F.regexp_extract(field, WALL_CLOCK_PATTERN, 1)
    interval = F.regexp_replace(text, _CLOCK_PARTS, _SINCE_YEAR_ZERO).try_cast(
        "interval"
    )
    lenient_timestamp = F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'") + interval
    timestamp = F.coalesce(text.try_cast("timestamp_ntz"), lenient_timestamp)
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    ) * 1000
