"""Clean, enrich and order segments, which are pairs of consecutive readings from one taxi."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.checks import Checks, all_of
from cabtrail.functions.clock import HOUR_MS, local_date
from cabtrail.functions.geo import distance_km, in_region, point
from cabtrail.plans.ordered import OrderedGroups, in_large_group, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS, SEGMENT_TABLE_SCHEMA, require_columns
from cabtrail.session import get_shuffle_partitions

# Sort each taxi's segments by start time. The remaining columns are tie-breakers that keep
# results deterministic regardless of input order.
TIMELINE_SORT_KEYS = [
    "start_ms",
    "end_ms",
    "start_occupied",
    "end_occupied",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
]

_COPIES_PER_CHUNK = 10_000


def in_milliseconds(feed: DataFrame) -> DataFrame:
    """Validate a segment table's schema and floor its timestamps to ``start_ms`` and ``end_ms``.

    Extra columns, such as ``received_at``, are passed through after the nine segment columns.
    """
    require_columns(feed, SEGMENT_TABLE_SCHEMA)
    time_columns = {
        "start_ms": F.unix_millis("start_ts"),
        "end_ms": F.unix_millis("end_ts"),
    }
    extra_columns = [
        c for c in feed.columns if c not in (*SEGMENT_COLUMNS, "start_ts", "end_ts")
    ]
    return feed.withColumns(time_columns).select(*SEGMENT_COLUMNS, *extra_columns)


def from_feed(feed: DataFrame) -> DataFrame:
    """Convert a typed feed table to segments.

    Nulls get the same defaults as unparseable text fields: 0, the epoch or unoccupied.
    """
    segments = in_milliseconds(feed)
    dtypes = dict(segments.dtypes)
    # Avoid fillna: it also replaces NaN, which must be preserved to fail the region check.
    return segments.withColumns(
        {
            name: F.expr(f"coalesce({name}, CAST(0 AS {dtypes[name]}))")
            for name in SEGMENT_COLUMNS
        }
    )


def is_on_time(event_ms_column: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a feed row was received within the allowed delay after its event time."""
    return (
        F.unix_millis("received_at") - F.col(event_ms_column) <= rules.allowed_delay_ms
    )


def duration_ms() -> Column:
    """Return the duration of a segment or trip, which can be zero or negative in corrupt rows."""
    return F.expr("end_ms - start_ms")


def validity_checks(rules: Rules = DEFAULT_RULES) -> Checks:
    """Return the checks a segment must pass to be part of a trip, keyed by failure reason."""
    return {
        "empty_both": F.expr("start_occupied OR end_occupied"),
        "outside_region": in_region(point("start"), rules)
        & in_region(point("end"), rules),
        "too_long": duration_ms() < rules.max_duration_ms,
    }


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a segment passes all validity checks."""
    return all_of(validity_checks(rules).values())


def keep_occupied(segments: DataFrame) -> DataFrame:
    """Drop segments that are unoccupied at both endpoints."""
    return segments.filter(validity_checks()["empty_both"])


def keep_in_region(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop segments with an endpoint outside the region or a NaN coordinate."""
    return segments.filter(validity_checks(rules)["outside_region"])


def keep_short(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop segments at or above the maximum duration. Zero and negative durations are kept."""
    return segments.filter(validity_checks(rules)["too_long"])


def keep_valid(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the occupancy, region and duration filters. Duplicate rows are kept."""
    return segments.filter(is_valid(rules))


def with_start_date(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``start_date``, the local date on which a segment starts."""
    return segments.withColumn(
        "start_date", local_date(F.col("start_ms"), rules.time_zone)
    )


def with_distance(segments: DataFrame) -> DataFrame:
    """Add ``distance_km``, the great-circle distance between a segment's endpoints."""
    return segments.withColumn("distance_km", distance_km(point("start"), point("end")))


def with_speed(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``distance_km``, ``speed_kmh`` and ``speeding``.

    Speed is null if the duration is zero or null, or the distance is NaN or null. A zero-duration
    segment counts as speeding only if its distance is positive. Negative durations and NaN
    distances never count as speeding.
    """
    km = F.nanvl("distance_km", F.lit(None))
    is_speeding = F.coalesce(
        F.col("speed_kmh") > rules.max_speed_kmh, km > 0, F.lit(False)
    )
    return (
        with_distance(segments)
        .withColumn("speed_kmh", F.try_divide(km, duration_ms() / HOUR_MS))
        .withColumn("speeding", is_speeding)
    )


def timelines(segments: DataFrame) -> OrderedGroups:
    """Order each taxi's segments by time. Each row represents ``copies`` identical segments."""
    df = segments.select(*SEGMENT_COLUMNS)
    return OrderedGroups.of(df, ["taxi_id"], TIMELINE_SORT_KEYS, copies="copies")


def skew_aware_timelines(
    df: DataFrame,
    taxi_key: Column | None = None,
    to_segments: Callable[[DataFrame], DataFrame] = lambda segments: segments,
    counts: DataFrame | None = None,
) -> list[OrderedGroups]:
    """Build unsliced timelines for non-skewed taxi IDs and sliced timelines for any hot keys.

    Only hot keys are checkpointed, sampled and sliced. ``df`` may be raw input if ``taxi_key`` is
    cheap to extract: ``to_segments`` runs after the split, so each row is parsed only once.
    Pass ``counts`` with a precomputed row ``count`` per taxi to avoid an extra scan of ``df``.
    """
    is_hot_key = in_large_group(
        df, F.col("taxi_id") if taxi_key is None else taxi_key, counts
    )
    non_skewed = to_segments(df if is_hot_key is None else df.filter(~is_hot_key))
    parts = [
        OrderedGroups.uncut(
            non_skewed[SEGMENT_COLUMNS], ["taxi_id"], TIMELINE_SORT_KEYS, "copies"
        )
    ]
    if is_hot_key is not None:
        parts.append(
            timelines(checkpoint(to_segments(df.filter(is_hot_key))[SEGMENT_COLUMNS]))
        )
    return parts


def number_segments(segments: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based sequence number per taxi. Duplicate rows get consecutive numbers."""
    ordered = timelines(segments)
    df = ordered.scan(earlier=sum_before("copies"))
    if ordered.has_heaps:
        # To avoid skew, split heavily duplicated rows into chunks and repartition before exploding.
        chunk_expr = (
            f"explode(sequence(earlier + 1, earlier + copies, {_COPIES_PER_CHUNK}))"
        )
        seq_expr = f"explode(sequence(chunk, least(chunk + {_COPIES_PER_CHUNK - 1}, earlier + copies)))"
        num_partitions = get_shuffle_partitions(segments.sparkSession)
        df = df.withColumn("chunk", F.expr(chunk_expr)).repartition(
            num_partitions, "taxi_id", "chunk"
        )
    else:
        seq_expr = "earlier + 1"
    return df.select("taxi_id", F.expr(seq_expr).alias("seq"), *SEGMENT_COLUMNS[1:])
