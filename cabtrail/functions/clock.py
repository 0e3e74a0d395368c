"""Conversions between UTC instants and local wall-clock time, independent of the session time zone.

Both are represented in milliseconds: an instant since the Unix epoch, and a wall-clock time since
1970-01-01 00:00 local time in the given zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# 0001-01-03 and 9999-12-31 12:00 UTC. Corrupt input can hold 64-bit values beyond the valid dates.
_EARLIEST_MS = -62_135_424_000_000
_LATEST_MS = 253_402_257_600_000

# Upper bound on the size of a daylight saving time (DST) shift.
_OFFSET_CHANGE_MS = 3 * HOUR_MS


def _utc_to_local_ms(epoch_ms: Column, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def _local_to_earliest_utc_ms(wall_ms: Column, zone: str) -> Column:
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms), zone))


def wall_clock_ms(epoch_ms: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time, first clamping it to the supported date range."""
    return _utc_to_local_ms(
        F.least(F.greatest(epoch_ms, F.lit(_EARLIEST_MS)), F.lit(_LATEST_MS)), zone
    )


def instant_ms(wall_ms: Column, zone: str) -> Column:
    """Convert a wall-clock time to epoch milliseconds.

    A time in a DST gap is shifted forward by the length of the gap. An ambiguous time resolves to
    its second occurrence, whereas Spark defaults to the first.
    """
    first_ms = _local_to_earliest_utc_ms(wall_ms, zone)
    second_ms = (
        _local_to_earliest_utc_ms(wall_ms + _OFFSET_CHANGE_MS, zone) - _OFFSET_CHANGE_MS
    )
    is_ambiguous = (second_ms > first_ms) & (
        _utc_to_local_ms(second_ms, zone) == wall_ms
    )
    return first_ms + F.when(is_ambiguous, second_ms - first_ms).otherwise(0)


def clock_kind(wall_ms: Column, zone: str) -> Column:
    """Classify a wall-clock time.

    Return ``unreadable`` for null, ``skipped`` in a DST gap, ``repeated`` in a DST overlap and
    ``plain`` otherwise.
    """
    first_ms = _local_to_earliest_utc_ms(wall_ms, zone)
    return (
        F.when(wall_ms.isNull(), "unreadable")
        .when(_utc_to_local_ms(first_ms, zone) != wall_ms, "skipped")
        .when(instant_ms(wall_ms, zone) != first_ms, "repeated")
        .otherwise("plain")
    )


def local_date(epoch_ms: Column, zone: str) -> Column:
    """Return the local calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(wall_clock_ms(epoch_ms, zone) / DAY_MS).cast("int")
    )


def local_hour(epoch_ms: Column, zone: str) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return F.pmod(F.floor(wall_clock_ms(epoch_ms, zone) / HOUR_MS), F.lit(24)).cast(
        "int"
    )


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def floor_to(epoch_ms: Column, step_ms: int) -> Column:
    """Round an instant down to a multiple of ``step_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))
