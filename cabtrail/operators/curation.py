"""Build the two curated tables used by reports and models: clean tracks and clean trips.

Billing uses the data as received. Analytics is stricter: valid rows are deduplicated, and invalid
rows are quarantined with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.checks import Checks, all_of, first_failed_check
from cabtrail.functions.geo import at_airport, distance_km, is_plausible, point
from cabtrail.functions.paths import (
    explode_stops,
    path_km,
    touches_airport,
    fill_path_nulls,
)
from cabtrail.operators.fares import calculate_fare, price_trips, with_path_distance
from cabtrail.operators.segments import (
    duration_ms,
    in_milliseconds,
    with_speed,
    with_start_date,
)
from cabtrail.plans.frames import alias_columns
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS, TRIP_ARCHIVE_SCHEMA, require_columns
from cabtrail.sources.tables import write_table

# Deduplication keys for archived trips. Paths are compared by a 128-bit hash so that queries that
# do not need the stops, which make up most of the archive's size, can avoid shuffling them.
_TRIP_DEDUP_KEYS = {
    "start_ms": "unix_millis(start_ts)",
    "end_ms": "unix_millis(end_ts)",
    "taxi_id": "taxi_id",
    "digest_high": "xxhash64(1, stops)",
    "digest_low": "xxhash64(2, stops)",
}
_TRIP_SUMMARY_EXPRS = {
    "stop_count": "size(stops)",
    "from_lat": "stops[0].lat",
    "from_lon": "stops[0].lon",
    "to_lat": "element_at(stops, -1).lat",
    "to_lon": "element_at(stops, -1).lon",
}


def _track_checks(rules: Rules) -> Checks:
    return {
        "missing_value": F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in SEGMENT_COLUMNS)
        ),
        "bad_start": F.expr("start_ms > 0"),
        "bad_duration": (duration_ms() > 0) & (duration_ms() < rules.max_duration_ms),
        "bad_position": is_plausible(point("start"), rules)
        & is_plausible(point("end"), rules),
    }


def _trip_checks(rules: Rules) -> Checks:
    return {
        "missing_taxi": F.expr("taxi_id IS NOT NULL"),
        "bad_start": F.expr("unix_millis(start_ts) > 0"),
        "bad_duration": F.expr("unix_millis(end_ts) > unix_millis(start_ts)"),
        "too_few_stops": F.expr("size(stops) >= 2"),
        "bad_position": F.forall("stops", lambda stop: is_plausible(stop, rules)),
    }


def _invalid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    return df.withColumn("reason", first_failed_check(checks)).filter(
        "reason IS NOT NULL"
    )


def plausible_segments(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`clean_tracks` rows before deduplication, for duplicate-insensitive queries."""
    return in_milliseconds(feed).filter(all_of(_track_checks(rules).values()))


def clean_tracks(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate and deduplicate segments, empty or occupied, counting occurrences as ``deliveries``.

    Adds ``distance_km``, ``speed_kmh``, ``speeding`` and the local ``start_date``.
    """
    grouped = plausible_segments(feed, rules).groupBy(*SEGMENT_COLUMNS)
    return with_start_date(
        with_speed(grouped.agg(*alias_columns(deliveries="count(*)")), rules), rules
    )


def invalid_tracks(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the feed rows rejected by :func:`clean_tracks`, with a ``reason``."""
    return _invalid_rows(in_milliseconds(feed), _track_checks(rules))


def _valid_trips(archive: DataFrame, rules: Rules) -> DataFrame:
    require_columns(archive, TRIP_ARCHIVE_SCHEMA)
    valid = archive.filter(all_of(_trip_checks(rules).values()))
    return valid.select("ride_id", "stops", *alias_columns(**_TRIP_DEDUP_KEYS))


def clean_trips(
    archive: DataFrame, rules: Rules = DEFAULT_RULES, **path_aggs: Column | str
) -> DataFrame:
    """Validate, deduplicate and summarise trips, keeping the lowest ``ride_id`` and dropping stops.

    The result includes ``stop_count``, the endpoints (``from_lat``, ``from_lon``, ``to_lat``,
    ``to_lon``), the ``airport`` flag, ``distance_km``, ``ride_date`` and ``fare``.

    ``path_aggs`` are extra aggregates over each ``stop``, the ``next`` stop and the ``leg_km``
    between them. Their input includes duplicate trips, so they should use ``min`` or ``max``.
    """
    stop = F.col("stop")
    stops = (
        _valid_trips(archive, rules)
        .select("*", *alias_columns(**_TRIP_SUMMARY_EXPRS))
        .select("*", explode_stops(F.col("stops")))
        .select(
            "*",
            *alias_columns(
                leg_km=distance_km(stop, F.col("next")), inside=at_airport(stop, rules)
            ),
        )
    )
    agg_exprs = {
        **{name: f"first({name})" for name in _TRIP_SUMMARY_EXPRS},
        "airport": "bool_or(inside)",
        "distance_km": "sum(leg_km) / count_if(next IS NULL)",
        **path_aggs,
    }
    deduped = stops.groupBy(*_TRIP_DEDUP_KEYS).agg(
        *alias_columns(ride_id="min(ride_id)", **agg_exprs)
    )
    return price_trips(
        deduped.select("ride_id", "taxi_id", "start_ms", "end_ms", *agg_exprs), rules
    )


def clean_trips_with_stops(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the same rows and columns as :func:`clean_trips`, plus each trip's ``stops``."""
    deduped = (
        _valid_trips(archive, rules)
        .groupBy(*_TRIP_DEDUP_KEYS)
        .agg(*alias_columns(ride_id="min(ride_id)", stops="first(stops)"))
    )
    summary_cols = alias_columns(
        **_TRIP_SUMMARY_EXPRS, airport=touches_airport(F.col("stops"), rules)
    )
    trips = deduped.select(
        "ride_id", "taxi_id", "start_ms", "end_ms", "stops", *summary_cols
    )
    return price_trips(with_path_distance(trips), rules)


def invalid_trips(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the archive rows rejected by :func:`clean_trips`, with a ``reason``."""
    return _invalid_rows(archive, _trip_checks(rules))


def distinct_invalid_trips(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated invalid trips with their lowest ``ride_id``, ``reason`` and ``fare``."""
    fare = calculate_fare(path_km(fill_path_nulls(F.col("stops"))), rules)
    # xxhash64 skips nulls, so serialise the stops to JSON first to make nulls affect the hash.
    invalid = invalid_trips(archive, rules).withColumns(
        {"fare": fare, "stops": F.to_json("stops")}
    )
    grouped = invalid.groupBy("reason", *alias_columns(**_TRIP_DEDUP_KEYS))
    agg_exprs = alias_columns(ride_id="min(ride_id)", fare="first(fare)")
    return grouped.agg(*agg_exprs).select("ride_id", "taxi_id", "fare", "reason")


def curate_tracks(
    feed: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``<path>/quarantine``, then write and return ``<path>/tracks`` by start date."""
    write_table(invalid_tracks(feed, rules), f"{path}/quarantine")
    return write_table(clean_tracks(feed, rules), f"{path}/tracks", by="start_date")


def curate_trips(
    archive: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``<path>/quarantine``, then write and return ``<path>/trips`` by ride date."""
    write_table(invalid_trips(archive, rules), f"{path}/quarantine")
    return write_table(
        clean_trips_with_stops(archive, rules), f"{path}/trips", by="ride_date"
    )
