"""Reconstruct passenger trips by sessionizing each taxi's valid segments.

A pickup (unoccupied to occupied) opens a trip and abandons any trip already open. Mid-trip segments
(occupied at both endpoints) extend it, and a drop-off (occupied to unoccupied) finishes it. A
speeding mid-trip segment rejects it. Segments outside a trip are ignored, and each taxi is
processed independently.

This requires no loop over a taxi's history. A segment belongs to a trip if and only if it is a
pickup or the last event before it was a pickup. The running count of pickups identifies the trip.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import at_airport, distance_km, point, same_place
from cabtrail.functions.paths import stop
from cabtrail.operators.segments import (
    TIMELINE_SORT_KEYS,
    skew_aware_timelines,
    with_speed,
)
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import SLICE, OrderedGroups, last_before, sum_before
from cabtrail.rules import DEFAULT_RULES, Rules

# Codes for the events that open or close a trip. Regular mid-trip segments have a null event.
_PICKUP, _DROP_OFF, _SPEEDING = 1, 2, 3

# A DataFrame of valid segments, or the timelines built from it by ``skew_aware_timelines``.
ValidSegments = DataFrame | Sequence[OrderedGroups]


def _assign_attempts(ordered: OrderedGroups, rules: Rules) -> DataFrame:
    """Assign each segment to an ``attempt`` and compute the ``new_stops`` and ``leg_km`` it adds.

    A pickup ``opens`` a trip. While the trip is open, a mid-trip segment or drop-off ``extends``
    it, and a drop-off or speeding segment ``closes`` it. Duplicates add extra stops only for
    mid-trip segments.
    """
    event_expr = f"""CASE WHEN NOT start_occupied THEN {_PICKUP}
                     WHEN NOT end_occupied THEN {_DROP_OFF}
                     WHEN speeding THEN {_SPEEDING} END"""
    events = with_speed(ordered.rows, rules).select(
        "*", *alias_columns(event=event_expr, pickups="if(start_occupied, 0, copies)")
    )
    df = ordered.extend(events).scan(
        seq=sum_before("copies"),
        earlier_pickups=sum_before("pickups"),
        last_event=last_before("event"),
        previous_lat=last_before("end_lat"),
        previous_lon=last_before("end_lon"),
    )
    df = df.select(
        "*",
        *alias_columns(
            attempt="earlier_pickups + pickups",
            opens="NOT start_occupied",
            closes=f"start_occupied AND last_event <=> {_PICKUP} AND event IS NOT NULL",
            extends=f"start_occupied AND last_event <=> {_PICKUP} AND NOT event <=> {_SPEEDING}",
            joins_up=same_place(point("previous"), point("start")),
        ),
    )
    bridged_km = distance_km(point("previous"), point("end"))
    leg_km = F.when(F.col("joins_up"), F.col("distance_km")).otherwise(bridged_km)
    has_moved = ~same_place(point("previous"), point("end"))
    return df.select(
        "*",
        *alias_columns(
            new_stops="if(opens OR extends, if(event IS NULL, copies, 1), 0)",
            leg_km=F.when(F.col("extends"), leg_km).otherwise(0.0),
            bridged=F.expr("extends AND NOT joins_up") & has_moved,
        ),
    )


def _collect_stops() -> Column:
    """Return an aggregate expression that collects an attempt's stops in order."""
    entry = F.struct("seq", "new_stops", stop(*point("end")).alias("stop"))
    entries = F.sort_array(F.collect_list(F.when(F.expr("new_stops > 0"), entry)))
    repeated_stops = F.transform(
        entries, lambda e: F.array_repeat(e.stop, e.new_stops.cast("int"))
    )
    return F.flatten(repeated_stops)


def _attempt_aggregates(rules: Rules) -> dict[str, Column | str]:
    closing_fields = (
        F.expr(f"max(if(closes, {c}, NULL)) AS {c}") for c in TIMELINE_SORT_KEYS
    )
    return {
        "finished": f"bool_or(closes AND event = {_DROP_OFF})",
        "rejected": f"bool_or(closes AND event = {_SPEEDING})",
        "start_ms": "max(if(opens, end_ms, NULL))",
        "end_ms": "max(if(closes, end_ms, NULL))",
        "num_stops": "CAST(sum(new_stops) AS int)",
        "stops": _collect_stops(),
        "last_stop": stop(
            *(F.max_by(c, F.expr("if(new_stops > 0, seq, NULL)")) for c in point("end"))
        ),
        "distance_km": "sum(leg_km)",
        "airport": F.bool_or(F.expr("new_stops > 0") & at_airport(point("end"), rules)),
        "top_kmh": "max(if(extends AND end_occupied, speed_kmh, NULL))",
        "closed_by": F.struct(*closing_fields),
        "bridged_legs": "CAST(count_if(bridged) AS int)",
        "bridged_km": "sum(if(bridged, leg_km, 0))",
        "segments": "sum(copies)",
        "pickups": "sum(pickups)",
        "stray_segments": "sum(if(opens, 0, copies - if(closes, 1, new_stops)))",
    }


def _aggregate_attempts(
    ordered: OrderedGroups, measures: list[str], rules: Rules
) -> DataFrame:
    all_aggs = _attempt_aggregates(rules)
    selected_aggs = {
        name: all_aggs[name] for name in ("finished", "rejected", *measures)
    }
    return (
        _assign_attempts(ordered, rules)
        .groupBy("taxi_id", "attempt")
        .agg(F.min(SLICE).alias(SLICE), *alias_columns(**selected_aggs))
    )


def _number_attempts(
    ordered: OrderedGroups, measures: list[str], rules: Rules
) -> DataFrame:
    def with_trip_ids(attempts: DataFrame) -> DataFrame:
        prior_trip_count = sum_before("CAST(finished OR rejected AS int)")
        numbered = ordered.derive(attempts.filter("attempt > 0"), ["attempt"]).scan(
            trip_id=prior_trip_count
        )
        return numbered.withColumn("trip_id", F.expr("CAST(trip_id + 1 AS int)"))

    attempts = _aggregate_attempts(ordered, measures, rules)
    if ordered.is_cut is None:
        return with_trip_ids(attempts)
    # Trip IDs depend only on events. Compute them separately and join them back to avoid
    # reshuffling the paths.
    events = with_speed(ordered.rows, rules).filter(
        "start_occupied != end_occupied OR speeding"
    )
    trip_ids = with_trip_ids(_aggregate_attempts(ordered.extend(events), [], rules))
    return attempts.join(
        trip_ids.select("taxi_id", "attempt", "trip_id"), ["taxi_id", "attempt"]
    )


def _map_and_union_timelines(
    segments: ValidSegments, transform: Callable[[OrderedGroups], DataFrame]
) -> DataFrame:
    parts = (
        skew_aware_timelines(segments) if isinstance(segments, DataFrame) else segments
    )
    return reduce(DataFrame.unionByName, map(transform, parts)).drop(SLICE)


def trip_attempts(
    segments: ValidSegments, *measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate segments into one row per ``taxi_id`` and ``attempt``.

    An attempt spans from one pickup up to the next; attempt 0 holds the segments before a taxi's
    first pickup. An attempt that is neither ``finished`` nor ``rejected`` was restarted or is still
    open. ``measures`` selects additional columns to compute:

    - ``start_ms``, ``end_ms``: the end times of the pickup and the closing segment
    - ``stops``, ``num_stops``, ``last_stop``: the end positions of the trip's segments
    - ``distance_km``: the total length of the straight legs between stops
    - ``airport``: whether any stop is at the airport
    - ``top_kmh``: the maximum speed among accepted mid-trip segments
    - ``closed_by``: the drop-off or speeding segment that ended the trip
    - ``bridged_legs``, ``bridged_km``: the count and length of legs with no recorded segment
    - ``segments``, ``pickups``, ``stray_segments``: counts of all rows, pickup rows (including
      duplicates) and ignored rows

    Only ``stops`` holds a whole trip in memory. The others are fixed-size partial aggregates.
    """
    return _map_and_union_timelines(
        segments, lambda part: _aggregate_attempts(part, list(measures), rules)
    )


def numbered_attempts(
    segments: ValidSegments, *measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return :func:`trip_attempts` with a 1-based ``trip_id`` per taxi.

    Finished and rejected trips consume an ID. A restarted attempt shares its ID with the next one.
    """
    return _map_and_union_timelines(
        segments, lambda part: _number_attempts(part, list(measures), rules)
    )


def reconstruct_trips(
    segments: ValidSegments, *measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return finished trips with their IDs, times, stop count and any requested ``measures``."""
    columns = ["start_ms", "end_ms", "num_stops", *measures]
    attempts = numbered_attempts(segments, *columns, rules=rules)
    return attempts.filter("finished").select("taxi_id", "trip_id", *columns)


def rejected_trips(
    valid_segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return trips rejected for an implausible speed, each with the offending segment."""
    attempts = numbered_attempts(
        valid_segments, "start_ms", "num_stops", "closed_by", rules=rules
    )
    return attempts.filter("rejected").select(
        "taxi_id",
        "trip_id",
        "start_ms",
        *alias_columns(
            stops_before="num_stops",
            segment_start_ms="closed_by.start_ms",
            segment_end_ms="closed_by.end_ms",
            segment_km=distance_km(point("closed_by.start"), point("closed_by.end")),
        ),
    )


def explode_stops(trips: DataFrame) -> DataFrame:
    """Explode ``stops`` into rows with a 1-based ``stop_no``, ``lat`` and ``lon``.

    An empty path yields one row with ``stop_no`` 0.
    """
    other_columns = [name for name in trips.columns if name != "stops"]
    stops = trips.select(
        *other_columns, F.posexplode_outer("stops").alias("index", "stop")
    )
    return stops.selectExpr(
        *other_columns, "coalesce(index + 1, 0) AS stop_no", "stop.lat", "stop.lon"
    )
