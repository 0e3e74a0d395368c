"""Exact nearest-neighbour search for empty taxis, without materializing candidate pairs."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.functions.geo import distance_km, point
from cabtrail.operators.nearby import ground_axes, to_cartesian
from cabtrail.operators.readings import with_neighbours
from cabtrail.plans.frames import alias_columns, prefix_columns
from cabtrail.plans.joins import BLOCK, Axis, Candidates, with_blocks
from cabtrail.plans.scratch import checkpoint, stage
from cabtrail.rules import DEFAULT_RULES, Rules

# Factor by which the search radius grows from one ring to the next.
_RING_GROWTH = 4
_MAX_INNER_RINGS = 6


def _find_nearest_in_blocks(
    pickups: DataFrame,
    empty_taxis: DataFrame,
    axes: list[Axis],
    condition: Column,
    part_rows: int,
) -> DataFrame:
    """Return each pickup's nearest empty taxi meeting ``condition``, if its blocks contain one."""
    others = prefix_columns(with_blocks(empty_taxis, axes), "other")
    candidates = Candidates(others, ["other_taxi_id", "other_ts_ms"], part_rows)
    pairs = candidates.meet_all(with_blocks(pickups, axes, search=axes))
    distances = (
        pairs.filter("ts_ms BETWEEN other_ts_ms AND other_until_ms")
        .withColumn("distance_km", distance_km(point(), point("other")))
        .withColumn("rounded_km", F.expr("rint(distance_km * 1e9) / 1e9"))
    )
    nearest = "min(struct(rounded_km, other_taxi_id, distance_km, ts_ms - other_ts_ms AS age_ms))"
    return (
        distances.filter(condition)
        .groupBy("ts_ms", "taxi_id")
        .agg(F.expr(nearest).alias("best"))
    )


def find_nearest_empty_taxi(
    readings: DataFrame,
    reach_km: float = 2.0,
    max_age_ms: int = 2 * MINUTE_MS,
    part_rows: int = 256,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the nearest other empty taxi at the time of each pickup in the deduplicated readings.

    The denser the fleet, the smaller the initial search radius. Only unmatched pickups are retried
    with a larger radius, so the work per pickup does not grow with the fleet. A taxi cannot match
    itself, because its latest reading at pickup time is the occupied one.
    """
    positions = checkpoint(
        with_neighbours(readings)
        .filter("NOT occupied OR NOT previous.occupied")
        .select(
            *readings.columns,
            *to_cartesian(point(), "at", rules),
            *alias_columns(until_ms=f"least(ts_ms + {max_age_ms}, next.ts_ms - 1)"),
        )
    )
    pickups = positions.filter("occupied")
    dedup_keys = [
        name for name in positions.columns if name not in ("taxi_id", "occupied")
    ]
    # Deduplicate empty taxis with the same position and time range, since ties go to the lowest id.
    empty_taxis = checkpoint(
        positions.filter("NOT occupied")
        .groupBy(*dedup_keys)
        .agg(*alias_columns(taxi_id="min(taxi_id)"))
    )

    def build_axes(radius_km: float) -> list[Axis]:
        return [Axis("ts_ms", max_age_ms, 0), *ground_axes("at", radius_km)]

    block_sizes = with_blocks(empty_taxis, build_axes(reach_km)).groupBy(BLOCK).count()
    density_ratio = max(
        (block_sizes.agg(F.max("count")).first()[0] or 0) / part_rows, 1
    )
    num_inner_rings = min(
        math.ceil(math.log(density_ratio, _RING_GROWTH**2)), _MAX_INNER_RINGS
    )

    unmatched, results = pickups, []
    for ring in range(num_inner_rings, 0, -1):
        radius_km = reach_km / _RING_GROWTH**ring
        within_radius = F.col("rounded_km") < radius_km
        matches = stage(
            _find_nearest_in_blocks(
                unmatched, empty_taxis, build_axes(radius_km), within_radius, part_rows
            )
        )
        unmatched = stage(unmatched.join(matches, ["ts_ms", "taxi_id"], "left_anti"))
        results.append(matches)
    within_radius = F.col("distance_km") < reach_km
    results.append(
        _find_nearest_in_blocks(
            unmatched, empty_taxis, build_axes(reach_km), within_radius, part_rows
        )
    )

    pickups_with_nearest = pickups.join(
        reduce(DataFrame.union, results), ["ts_ms", "taxi_id"], "left"
    )
    return pickups_with_nearest.selectExpr(
        "taxi_id",
        "ts_ms AS pickup_ms",
        "best.other_taxi_id",
        "best.distance_km",
        "best.age_ms",
    )
