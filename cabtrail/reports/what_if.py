"""What-if analyses of airport revenue: geofence radii, speed limits, tariffs and spike repair."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import airport, distance_km
from cabtrail.operators.curation import clean_trips
from cabtrail.operators.fares import airport_revenue_of_segments, with_fare
from cabtrail.operators.readings import pair_readings, with_spike_repairs
from cabtrail.operators.segments import keep_valid
from cabtrail.operators.trips import trip_attempts
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import checkpoint, stage_with_metrics
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import TARIFFS_SCHEMA, require_columns

RADII_M = (250, 500, 750, 1000, 1500, 2000, 3000)
SPEED_LIMITS_KMH = (80, 120, 160, 200, 300)


def airport_radius_sweep(
    archive: DataFrame, radii_m: Sequence[int] = RADII_M, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily count and revenue of clean trips within each airport geofence radius."""
    trips = clean_trips(
        archive, rules, nearest_km=F.min(distance_km(airport(rules), F.col("stop")))
    )
    scenarios = []
    for radius in radii_m:
        in_radius = F.col("nearest_km") < radius / 1000
        revenue = F.sum(F.when(in_radius, F.col("fare")).otherwise(0.0))
        scenarios.append(
            F.struct(
                *alias_columns(
                    radius_m=F.lit(radius), trips=F.count_if(in_radius), revenue=revenue
                )
            )
        )
    daily = trips.groupBy("ride_date").agg(F.array(*scenarios).alias("outcomes"))
    daily_by_radius = daily.select("ride_date", F.inline("outcomes"))
    return daily_by_radius.select("radius_m", "ride_date", "trips", "revenue")


def speed_limit_sweep(
    valid_segments: DataFrame,
    limits_kmh: Sequence[int] = SPEED_LIMITS_KMH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return accepted and rejected trip counts and airport revenue for each speed limit.

    Trips are built once, under the highest limit. A lower limit also rejects exactly those attempts
    whose fastest accepted middle segment exceeds it.
    """
    lenient_rules = replace(rules, max_speed_kmh=float(max(limits_kmh)))
    attempts = trip_attempts(
        valid_segments, "distance_km", "airport", "top_kmh", rules=lenient_rules
    )
    scenarios = []
    for limit in limits_kmh:
        is_accepted = f"finished AND coalesce(top_kmh, 0) <= {limit}"
        metrics = alias_columns(
            limit_kmh=F.lit(limit),
            trips=f"count_if({is_accepted})",
            speed_rejected=f"count_if(rejected OR top_kmh > {limit})",
            airport_trips=f"count_if({is_accepted} AND airport)",
            revenue=f"coalesce(sum(if({is_accepted} AND airport, fare, 0)), 0)",
        )
        scenarios.append(F.struct(*metrics))
    totals = with_fare(attempts, rules).agg(F.array(*scenarios).alias("outcomes"))
    return totals.select(F.inline("outcomes"))


def spike_repaired_revenue(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily airport revenue from deduplicated readings before and after spike repair.

    One spike gets a whole trip rejected, so the difference is mostly revenue lost to GPS errors.
    """

    def compute_revenue(df: DataFrame) -> DataFrame:
        return airport_revenue_of_segments(
            checkpoint(keep_valid(pair_readings(df), rules)), rules
        )

    recorded = checkpoint(with_spike_repairs(readings, rules))
    repaired = recorded.withColumns(
        {
            axis: F.expr(f"if(is_spike, repaired_{axis}, {axis})")
            for axis in ("lat", "lon")
        }
    )
    before, after = (
        compute_revenue(df.select(*readings.columns)) for df in (recorded, repaired)
    )
    comparison = before.alias("recorded").join(
        after.alias("repaired"), "ride_date", "full"
    )
    return comparison.select(
        "ride_date",
        *alias_columns(
            recorded_trips="nvl(recorded.airport_trips, 0)",
            recorded_revenue="nvl(recorded.revenue, 0)",
            repaired_trips="nvl(repaired.airport_trips, 0)",
            repaired_revenue="nvl(repaired.revenue, 0)",
        ),
    )


def tariff_repricing(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return airport revenue per price plan and date, using the revision effective on that date.

    Fares are linear in distance, so plans are applied to daily totals rather than to trips.
    """
    require_columns(tariffs, TARIFFS_SCHEMA)
    # Group zero-distance trips separately: an infinite rate gives NaN for them, not infinity.
    totals = (
        trips.filter("airport")
        .groupBy("ride_date", F.expr("distance_km > 0 AS moved"))
        .agg(*alias_columns(trips="count(*)", km="sum(distance_km)", fares="sum(fare)"))
    )
    daily, date_range = stage_with_metrics(
        totals,
        first=F.min(F.unix_date("ride_date")),
        last=F.max(F.unix_date("ride_date")),
    )
    min_date, max_date = (
        F.date_from_unix_date(F.lit(date_range[key]).cast("int"))
        for key in ("first", "last")
    )

    revision_window = Window.partitionBy("plan_name").orderBy("valid_from", "tariff_id")
    effective_periods = tariffs.withColumns(
        {
            "since": F.greatest("valid_from", min_date),
            "until": F.least(F.lead("valid_from").over(revision_window) - 1, max_date),
        }
    )
    daily_tariffs = effective_periods.filter("since <= until").withColumn(
        "ride_date", F.explode(F.sequence("since", "until"))
    )
    return (
        daily_tariffs.join(daily, "ride_date")
        .groupBy("plan_name", "ride_date", "tariff_id")
        .agg(
            *alias_columns(
                trips="sum(trips)",
                revenue="sum(base_fare * trips + fare_per_km * km)",
                default_revenue="sum(fares)",
            )
        )
    )
