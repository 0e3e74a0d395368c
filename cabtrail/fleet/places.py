"""Location-based analyses: airport queue waits, geofence visits and traffic speeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import HOUR_MS, local_hour
from cabtrail.functions.geo import at_airport, cell, point
from cabtrail.operators.geofences import inside_fence, match_fences
from cabtrail.operators.readings import with_neighbours
from cabtrail.operators.segments import TIMELINE_SORT_KEYS
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.medians import exact_medians
from cabtrail.plans.ordered import OrderedGroups, last_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS


def compute_airport_pickup_waits(
    tracks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each airport pickup with the taxi's queue time in ``seconds``.

    Queue time covers the contiguous run of empty segments at the airport leading up to the pickup.
    """
    segments = checkpoint(tracks.select(*SEGMENT_COLUMNS))
    ordered = OrderedGroups.of(segments, ["taxi_id"], TIMELINE_SORT_KEYS)
    arrives_empty = ~F.col("start_occupied") & at_airport(point("end"), rules)
    flags = alias_columns(
        pickup=F.col("end_occupied") & arrives_empty,
        queueing=~F.col("end_occupied")
        & arrives_empty
        & at_airport(point("start"), rules),
    )
    with_previous = ordered.extend(ordered.rows.select("*", *flags)).scan(
        was_queueing=last_before("queueing"), previous_ms=last_before("end_ms")
    )
    queue_segments = with_previous.filter("pickup OR queueing").withColumn(
        "arrived_ms",
        F.expr("if(was_queueing AND previous_ms = start_ms, NULL, start_ms)"),
    )
    with_queue_start = ordered.derive(queue_segments).scan(
        queue_ms=last_before("arrived_ms")
    )
    return with_queue_start.filter("pickup").selectExpr(
        "taxi_id",
        "end_ms AS pickup_ms",
        "(end_ms - coalesce(arrived_ms, queue_ms)) / 1000 AS seconds",
    )


def summarize_airport_queue_waits(
    tracks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean, exact median and maximum wait for an airport pickup by hour of day."""
    hour = local_hour(F.col("pickup_ms"), rules.time_zone).alias("local_hour")
    waits = checkpoint(
        compute_airport_pickup_waits(tracks, rules).select(hour, "seconds")
    )
    stats = waits.groupBy("local_hour").agg(
        *alias_columns(mean="avg(seconds)", longest="max(seconds)")
    )
    return stats.join(
        exact_medians(waits, ["local_hour"], "seconds"), "local_hour"
    ).select(
        "local_hour",
        *alias_columns(
            pickups="members",
            mean_seconds="mean",
            median_seconds="median",
            max_seconds="longest",
        ),
    )


def find_geofence_visits(
    readings: DataFrame,
    fences: DataFrame,
    max_gap_ms: int = HOUR_MS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize deduplicated readings into one row per continuous taxi visit to a geofence.

    Comparing a reading with its neighbours shows whether it starts or ends a visit. Only these
    boundary readings are sorted again, which places each exit directly after its entry.
    """

    def is_same_visit(neighbour: Column) -> Column:
        within_max_gap = F.abs(neighbour.ts_ms - F.col("ts_ms")) < max_gap_ms
        return F.coalesce(within_max_gap & inside_fence(neighbour), F.lit(False))

    fence_readings = match_fences(
        with_neighbours(readings), point(), fences, rules
    ).select(
        "fence_id",
        "taxi_id",
        "seq",
        "ts_ms",
        "occupied",
        *alias_columns(
            enters=~is_same_visit(F.col("previous")),
            leaves=~is_same_visit(F.col("next")),
        ),
    )
    boundaries = checkpoint(fence_readings.filter("enters OR leaves"))
    reading_struct = "struct(seq, ts_ms, occupied)"
    paired = OrderedGroups.of(boundaries, ["taxi_id", "fence_id"], ["seq"]).scan(
        before=last_before(reading_struct)
    )
    visits = paired.filter("leaves").withColumn(
        "entry", F.expr(f"if(enters, {reading_struct}, before)")
    )
    return visits.select(
        "fence_id",
        "taxi_id",
        *alias_columns(
            enter_ms="entry.ts_ms",
            leave_ms="ts_ms",
            readings="seq - entry.seq + 1",
            occupied_in="entry.occupied",
            occupied_out="occupied",
        ),
    )


def compute_cell_speeds(tracks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute traffic speed by grid cell and hour of day from occupied taxis' segments."""
    keys = ["cell_y", "cell_x", "local_hour"]
    occupied_segments = checkpoint(
        tracks.filter("start_occupied AND end_occupied AND NOT speeding").select(
            *cell(point("start")),
            *alias_columns(
                local_hour=local_hour(F.col("start_ms"), rules.time_zone),
                ms="end_ms - start_ms",
            ),
            "taxi_id",
            "distance_km",
            "speed_kmh",
        )
    )
    stats = occupied_segments.groupBy(*keys).agg(
        *alias_columns(
            segments="count(*)",
            taxis="count(DISTINCT taxi_id)",
            overall_kmh=f"sum(distance_km) / (sum(ms) / {HOUR_MS})",
        )
    )
    medians = exact_medians(occupied_segments, keys, "speed_kmh").selectExpr(
        *keys, "median AS median_kmh"
    )
    return stats.join(medians, keys)
