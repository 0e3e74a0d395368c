"""Taxi utilization, shifts, idle time and fleet-wide trip concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.clock import HOUR_MS, floor_to
from cabtrail.functions.geo import distance_km, point
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, first_after, sum_before
from cabtrail.plans.scratch import checkpoint


def compute_daily_utilization(tracks: DataFrame) -> DataFrame:
    """Compute occupied and empty time and distance per taxi and local date."""
    totals = (
        tracks.filter("NOT speeding")
        .groupBy("taxi_id", F.col("start_date").alias("work_date"))
        .agg(
            *alias_columns(
                occupied_ms="sum(if(start_occupied, end_ms - start_ms, 0))",
                empty_ms="sum(if(start_occupied, 0, end_ms - start_ms))",
                occupied_km="sum(if(start_occupied, distance_km, 0))",
                empty_km="sum(if(start_occupied, 0, distance_km))",
            )
        )
    )
    return totals.withColumn(
        "occupied_share", F.expr("occupied_ms / (occupied_ms + empty_ms)")
    )


def sessionize_shifts(tracks: DataFrame, min_break_ms: int = HOUR_MS) -> DataFrame:
    """Sessionize each taxi's clean segments into shifts, split on gaps of ``min_break_ms`` or more.

    Segments that start in the same time bucket of that length cannot have a break between them.
    They are pre-aggregated, so the window processes one row per bucket regardless of how many
    vehicles share the taxi id.
    """
    period = floor_to(F.col("start_ms"), min_break_ms).alias("period")
    period_totals = tracks.groupBy("taxi_id", period).agg(
        *alias_columns(
            start_ms="min(start_ms)",
            end_ms="max(end_ms)",
            segments="count(*)",
            pickups="count_if(end_occupied AND NOT start_occupied)",
            distance_km="sum(if(speeding, 0, distance_km))",
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("period")
    previous_end_ms = F.max("end_ms").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_shift_start = F.coalesce(
        F.col("start_ms") - previous_end_ms >= min_break_ms, F.lit(True)
    )
    return (
        period_totals.withColumn("opens", is_shift_start)
        .withColumn("shift_no", F.count_if("opens").over(taxi_window).cast("int"))
        .groupBy("taxi_id", "shift_no")
        .agg(
            *alias_columns(
                start_ms="min(start_ms)",
                end_ms="max(end_ms)",
                segments="sum(segments)",
                pickups="sum(pickups)",
                distance_km="sum(distance_km)",
            )
        )
    )


def compute_idle_between_trips(trips: DataFrame) -> DataFrame:
    """Compute idle time and repositioning distance from each clean trip to its taxi's next trip.

    This is a forward as-of join implemented as a sweep line. End events sort before start events
    with the same timestamp, so each trip matches the first one starting at or after its end.
    """
    events = checkpoint(
        trips.selectExpr(
            "ride_id",
            "taxi_id",
            "fare",
            "stack(2, start_ms, true, from_lat, from_lon, end_ms, false, to_lat, to_lon)"
            " AS (at_ms, starts, lat, lon)",
        )
    )
    ordered = OrderedGroups.of(events, ["taxi_id"], ["at_ms", "starts", "ride_id"])
    with_next_trip = ordered.scan(
        next=first_after("if(starts, struct(ride_id, at_ms, lat, lon, fare), NULL)")
    )
    return with_next_trip.filter("NOT starts").select(
        "ride_id",
        "taxi_id",
        *alias_columns(
            next_ride_id="next.ride_id",
            idle_ms="next.at_ms - at_ms",
            reposition_km=distance_km(point(), F.col("next")),
            next_fare="next.fare",
        ),
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak trip concurrency and its timestamp for each hour in which a clean trip starts.

    Starts and ends are netted per millisecond, which bounds the size of each hourly partition.
    Each peak is computed relative to the start of its hour, then offset by the running total of
    all earlier hours.
    """
    deltas = (
        trips.selectExpr("stack(2, start_ms, 1, end_ms, -1) AS (at_ms, change)")
        .groupBy("at_ms")
        .agg(*alias_columns(change="sum(change)", started="count_if(change > 0)"))
        .withColumn("hour_ms", floor_to(F.col("at_ms"), HOUR_MS))
    )
    running_delta = F.sum("change").over(Window.partitionBy("hour_ms").orderBy("at_ms"))
    hourly_stats = (
        deltas.withColumn("rise", running_delta)
        .groupBy("hour_ms")
        .agg(
            *alias_columns(
                started="sum(started)",
                change="sum(change)",
                top_rise="max(rise)",
                top_ms="min_by(at_ms, struct(-rise, at_ms))",
                opens_at_peak="min(at_ms) > hour_ms AND max(rise) <= 0",
            )
        )
    )
    with_baseline = OrderedGroups.of(checkpoint(hourly_stats), [], ["hour_ms"]).scan(
        level=sum_before("change")
    )
    return with_baseline.filter("started > 0").selectExpr(
        "hour_ms",
        "started",
        "level + if(opens_at_peak, 0, top_rise) AS peak_trips",
        "if(opens_at_peak, hour_ms, top_ms) AS peak_ms",
    )
