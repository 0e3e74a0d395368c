"""Deduplicate GPS readings, pair them into segments and resample them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.checks import all_of
from cabtrail.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from cabtrail.functions.geo import between, distance_km, is_plausible, point
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, first_after, last_before, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import READING_FEED_SCHEMA, column_names, require_columns

_READING = "struct(ts_ms, lat, lon, occupied)"


def usable_readings(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop readings with nulls or implausible positions and convert times to epoch milliseconds.

    Supports both batch and streaming input.
    """
    require_columns(feed, READING_FEED_SCHEMA)
    has_no_nulls = all_of(
        F.col(name).isNotNull() for name in column_names(READING_FEED_SCHEMA)
    )
    return feed.filter(has_no_nulls & is_plausible(point(), rules)).selectExpr(
        "taxi_id",
        "unix_millis(ts) AS ts_ms",
        "lat",
        "lon",
        "occupied",
        "unix_millis(received_at) AS received_ms",
    )


def deduplicate_readings(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the first usable reading received for each taxi and timestamp.

    Ties are broken by the lowest ``lat``, ``lon`` and ``occupied``, in that order.
    """
    first_received = F.min(F.struct("received_ms", "lat", "lon", "occupied")).alias(
        "first"
    )
    deduplicated = (
        usable_readings(feed, rules).groupBy("ts_ms", "taxi_id").agg(first_received)
    )
    return deduplicated.select(
        "taxi_id", "ts_ms", "first.lat", "first.lon", "first.occupied"
    )


def with_neighbours(readings: DataFrame) -> DataFrame:
    """Add the taxi's ``previous`` and ``next`` readings as structs, and sequence number ``seq``."""
    ordered = OrderedGroups.of(checkpoint(readings), ["taxi_id"], ["ts_ms"])
    df = ordered.scan(
        seq=sum_before("1"), previous=last_before(_READING), next=first_after(_READING)
    )
    return df.select(*readings.columns, "seq", "previous", "next")


def with_spike_repairs(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_spike``, plus ``repaired_lat`` and ``repaired_lon`` interpolated from neighbours.

    A reading is a spike if the implied speeds to both neighbours exceed the limit while the speed
    directly between the neighbours does not.
    """

    def exceeds_max_speed(a: Column, b: Column) -> Column:
        return distance_km(a, b) / ((b.ts_ms - a.ts_ms) / HOUR_MS) > rules.max_speed_kmh

    prev = F.col("previous")
    curr = F.expr(_READING)
    next_ = F.col("next")
    is_spike = (
        exceeds_max_speed(prev, curr)
        & exceeds_max_speed(curr, next_)
        & ~exceeds_max_speed(prev, next_)
    )
    lat, lon = between(
        prev, next_, (curr.ts_ms - prev.ts_ms) / (next_.ts_ms - prev.ts_ms)
    )
    repair_columns = alias_columns(
        is_spike=is_spike.eqNullSafe(True), repaired_lat=lat, repaired_lon=lon
    )
    return with_neighbours(readings).select(*readings.columns, *repair_columns)


def pair_readings(readings: DataFrame) -> DataFrame:
    """Build a segment from each pair of a taxi's consecutive readings, regardless of the gap."""
    pairs = with_neighbours(readings).filter("previous IS NOT NULL")
    return pairs.select(
        "taxi_id",
        *alias_columns(
            start_ms="previous.ts_ms",
            start_lat="previous.lat",
            start_lon="previous.lon",
            start_occupied="previous.occupied",
            end_ms="ts_ms",
            end_lat="lat",
            end_lon="lon",
            end_occupied="occupied",
        ),
    )


def resample(
    segments: DataFrame, step_ms: int = MINUTE_MS, max_gap_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Interpolate each taxi's position at every multiple of ``step_ms`` covered by a segment.

    Gaps longer than ``max_gap_ms`` are not filled, and positions are never extrapolated.
    """
    first_tick = floor_to(F.col("start_ms") + (step_ms - 1), step_ms)
    eligible_segments = segments.filter(f"end_ms - start_ms <= {max_gap_ms}").filter(
        first_tick < F.col("end_ms")
    )
    ticks = F.sequence(first_tick, F.expr("end_ms - 1"), F.lit(step_ms).cast("bigint"))
    fraction = F.expr("(tick_ms - start_ms) / (end_ms - start_ms)")
    position = between(point("start"), point("end"), fraction)
    return eligible_segments.withColumn("tick_ms", F.explode(ticks)).select(
        "taxi_id",
        "tick_ms",
        *alias_columns(lat=position.lat, lon=position.lon, occupied="start_occupied"),
    )
