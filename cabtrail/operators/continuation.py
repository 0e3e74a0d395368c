"""Build trips incrementally using a fixed-size state per taxi.

A taxi's state holds the number of trip IDs it has used and its open trip, if any.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.operators.segments import skew_aware_timelines
from cabtrail.operators.trips import numbered_attempts
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS, column_names

TAXI_STATE_SCHEMA = (
    "taxi_id bigint, used_ids int, open struct<start_ms:bigint,num_stops:int,distance_km:double,"
    "airport:boolean,last_stop:struct<lat:double,lon:double>>"
)
_OPEN_TRIP_FIELDS = ["start_ms", "num_stops", "distance_km", "airport", "last_stop"]
# Sorts before any real timestamp, but can be subtracted from one without overflow.
MIN_SENTINEL_MS = -(2**62)


def _open_trips_as_pickups(taxi_states: DataFrame) -> DataFrame:
    """Convert each open trip to a synthetic pickup at its last stop, sorted first as attempt 1."""
    return taxi_states.filter("open IS NOT NULL").select(
        "taxi_id",
        *alias_columns(
            start_ms=F.lit(MIN_SENTINEL_MS),
            start_lat="open.last_stop.lat",
            start_lon="open.last_stop.lon",
            start_occupied="false",
            end_ms="open.start_ms",
            end_lat="open.last_stop.lat",
            end_lon="open.last_stop.lon",
            end_occupied="true",
        ),
    )


def resume_attempts(
    valid_segments: DataFrame,
    taxi_states: DataFrame,
    *measures: str,
    rules: Rules = DEFAULT_RULES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build numbered trip attempts from new segments, resuming from ``taxi_states``.

    All segments must be later than those already covered by the state. If each taxi's segment
    ``count`` is already known, pass it as ``counts`` to avoid an extra scan of ``valid_segments``.
    """
    timeline = valid_segments.select(*SEGMENT_COLUMNS).unionByName(
        _open_trips_as_pickups(taxi_states)
    )
    timeline_parts = skew_aware_timelines(timeline, counts=counts)
    attempts = numbered_attempts(
        timeline_parts, "end_ms", *_OPEN_TRIP_FIELDS, *measures, rules=rules
    )
    resumed = join_lookup(
        attempts, taxi_states[column_names(TAXI_STATE_SCHEMA)], ["taxi_id"], ["attempt"]
    )
    totals = {
        "trip_id": F.expr("trip_id + coalesce(used_ids, 0)"),
        "num_stops": F.expr("num_stops + coalesce(open.num_stops - 1, 0)"),
        "distance_km": F.expr("distance_km + coalesce(open.distance_km, 0)"),
        "airport": F.expr("airport OR open.airport <=> true"),
    }
    resumed = resumed.withColumn("open", F.expr("if(attempt = 1, open, NULL)"))
    return resumed.withColumns(totals).drop("used_ids", "open")


def latest_taxi_states(attempts: DataFrame) -> DataFrame:
    """Return the state after the latest attempt for each taxi in ``attempts``."""
    state_expr = f"""struct(if(finished OR rejected, trip_id, trip_id - 1) AS used_ids,
                       if(finished OR rejected, NULL, struct({', '.join(_OPEN_TRIP_FIELDS)})) AS open)"""
    latest = attempts.groupBy("taxi_id").agg(
        *alias_columns(latest=f"max_by({state_expr}, attempt)")
    )
    return latest.select("taxi_id", "latest.*")
