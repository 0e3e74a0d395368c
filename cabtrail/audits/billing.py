"""Data-quality audits of trip reconstruction and billing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import airport, cell, flat_km, point
from cabtrail.operators.curation import clean_trips
from cabtrail.operators.trips import reconstruct_trips, trip_attempts
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.plans.medians import exact_medians
from cabtrail.plans.ordered import OrderedGroups, last_before, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules


def count_trip_outcomes(
    valid_segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each taxi's pickups by outcome, along with the segments not assigned to a trip."""
    attempts = trip_attempts(
        valid_segments, "segments", "pickups", "stray_segments", rules=rules
    )
    unfinished_expr = (
        "bigint(max_by(attempt > 0 AND NOT (finished OR rejected), attempt))"
    )
    return attempts.groupBy("taxi_id").agg(
        *alias_columns(
            segments="sum(segments)",
            pickups="sum(pickups)",
            finished="count_if(finished)",
            speed_rejected="count_if(rejected)",
            restarted=f"sum(pickups) - count_if(finished OR rejected) - {unfinished_expr}",
            unfinished=unfinished_expr,
            stray_segments="sum(stray_segments)",
        )
    )


def find_trips_with_billed_gaps(
    valid_segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return finished trips billed for straight-line distance over missing or dropped segments."""
    metric_cols = ["bridged_legs", "bridged_km", "distance_km"]
    trips = reconstruct_trips(valid_segments, *metric_cols, rules=rules).filter(
        "bridged_legs > 0"
    )
    fare = (F.col("bridged_km") * rules.fare_per_km).alias("bridged_fare")
    return trips.select("taxi_id", "trip_id", *metric_cols, fare)


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return clean trips that overlap in time with other trips of the same taxi id.

    A sweep line over start and end events avoids pairwise comparison. A trip overlaps all trips
    that started before its end, minus those that ended by its start. Its overlap duration is the
    increase, between its start and end, in the cumulative time with at least two active trips.
    """
    intervals = checkpoint(trips.select("ride_id", "taxi_id", "start_ms", "end_ms"))
    events = intervals.selectExpr(
        "ride_id",
        "taxi_id",
        "stack(2, start_ms, true, end_ms, false) AS (at_ms, starts)",
    )
    ordered = OrderedGroups.of(events, ["taxi_id"], ["at_ms", "starts", "ride_id"])
    running_counts = ordered.scan(
        started=sum_before("int(starts)"),
        ended=sum_before("int(NOT starts)"),
        previous_ms=last_before("at_ms"),
    )
    steps = running_counts.withColumn(
        "step_ms", F.expr("if(started - ended > 1, at_ms - previous_ms, 0)")
    )
    cumulative_overlap = ordered.derive(steps).scan(earlier_ms=sum_before("step_ms"))
    overlaps = cumulative_overlap.groupBy("ride_id", "taxi_id").agg(
        *alias_columns(
            other_trips="sum(if(starts, -ended, started)) - 1",
            shared_ms="sum(if(starts, -1, 1) * (earlier_ms + step_ms))",
        )
    )
    return overlaps.filter("other_trips > 0")


def _enters_airport(start: Column, end: Column, rules: Rules) -> Column:
    """Check whether a straight leg intersects the airport geofence, using a planar projection."""
    (north, east), (d_north, d_east) = flat_km(start, airport(rules)), flat_km(
        end, start
    )
    projection = F.try_divide(
        -(north * d_north + east * d_east), d_north**2 + d_east**2
    )
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    squared_km = (north + fraction * d_north) ** 2 + (east + fraction * d_east) ** 2
    return squared_km < rules.airport_radius_km**2


def audit_missed_airport_crossings(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily airport revenue with that of clean trips crossing only between GPS readings."""
    crosses_airport = F.bool_or(_enters_airport(F.col("stop"), F.col("next"), rules))
    trips = clean_trips(archive, rules, crosses=crosses_airport)
    flagged_trips = trips.withColumn("missed", F.expr("crosses AND NOT airport"))
    return flagged_trips.groupBy("ride_date").agg(
        *alias_columns(
            airport_trips="count_if(airport)",
            airport_revenue="sum(if(airport, fare, 0))",
            missed_trips="count_if(missed)",
            missed_revenue="sum(if(missed, fare, 0))",
        )
    )


def detect_trip_detours(
    trips: DataFrame,
    min_peers: int = 5,
    factor: float = 1.5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag detours and compute excess fares against the median distance between the same cells."""
    route_keys = ["from_y", "from_x", "to_y", "to_x"]
    cell_cols = [*cell(point("from"), "from"), *cell(point("to"), "to")]
    trip_routes = checkpoint(trips.select("ride_id", "distance_km", *cell_cols))
    route_medians = exact_medians(trip_routes, route_keys, "distance_km").selectExpr(
        *route_keys, "members AS peers", "median AS median_km"
    )
    km = F.col("distance_km")
    median = F.col("median_km")
    is_detour = (F.col("peers") >= min_peers) & (km > median * factor)
    excess_fare = F.when(is_detour, (km - median) * rules.fare_per_km).otherwise(0.0)
    return join_lookup(trip_routes, route_medians, route_keys, ["ride_id"]).select(
        "ride_id",
        "distance_km",
        "peers",
        "median_km",
        *alias_columns(detour=is_detour, excess_fare=excess_fare),
    )
