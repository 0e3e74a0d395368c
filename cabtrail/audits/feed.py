"""Data-quality audits of raw lines, segments and GPS readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.checks import first_failed_check
from cabtrail.functions.geo import distance_km, point, same_place
from cabtrail.operators.readings import with_spike_repairs
from cabtrail.operators.segments import TIMELINE_SORT_KEYS, validity_checks
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, last_before, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS
from cabtrail.sources.segment_text import has_all_fields, typed_segments, with_fields


def compute_cleaning_funnel(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the lines of each ``file_name`` by the first cleaning rule they fail."""
    split_lines = with_fields(lines.select("file_name", "line")).withColumn(
        "whole", has_all_fields()
    )
    checks = {"short_lines": F.col("whole"), **validity_checks(rules)}
    validated = typed_segments(split_lines, rules).withColumn(
        "fault", first_failed_check(checks)
    )
    return validated.groupBy("file_name").agg(
        *alias_columns(
            total_lines="count(*)",
            **{
                check_name: f"count_if(fault = '{check_name}')" for check_name in checks
            },
            valid_lines="count_if(fault IS NULL)",
            valid_taxi_zero="count_if(fault IS NULL AND taxi_id = 0)",
        )
    )


def find_conflicting_segments(valid_segments: DataFrame) -> DataFrame:
    """Return the ``(taxi_id, start_ms)`` keys that have more than one segment.

    A single version means the rows are harmless exact duplicates. Multiple occupancy ``kinds``
    mean that the tie-break between conflicting rows can change the reconstructed trips.
    """
    versions = valid_segments.groupBy(*SEGMENT_COLUMNS).count()
    occupancy_bit = "shiftleft(1, 2 * int(start_occupied) + int(end_occupied))"
    conflicts = versions.groupBy("taxi_id", "start_ms").agg(
        *alias_columns(
            copies="sum(count)",
            versions="count(*)",
            kinds=f"bigint(bit_count(bit_or({occupancy_bit})))",
            end_spread_ms="max(end_ms) - min(end_ms)",
        )
    )
    return conflicts.filter("copies > 1")


def find_timeline_breaks(tracks: DataFrame) -> DataFrame:
    """Return clean segments whose start time, position or status differs from the previous end."""
    segments = checkpoint(tracks.select(*SEGMENT_COLUMNS))
    previous_ends = {
        f"previous_{field}": last_before(f"end_{field}")
        for field in ("ms", "lat", "lon", "occupied")
    }
    with_previous = OrderedGroups.of(segments, ["taxi_id"], TIMELINE_SORT_KEYS).scan(
        seq=sum_before("1"), **previous_ends
    )
    checks = {
        "gap": F.expr("start_ms <= previous_ms"),
        "overlap": F.expr("start_ms >= previous_ms"),
        "jump": same_place(point("previous"), point("start")),
        "status": F.expr("start_occupied = previous_occupied"),
    }
    classified = with_previous.filter("seq > 0").select(
        "taxi_id",
        *alias_columns(
            seq="seq + 1",
            start_ms="start_ms",
            kind=first_failed_check(checks),
            gap_ms="start_ms - previous_ms",
            jump_km=distance_km(point("previous"), point("start")),
        ),
    )
    return classified.filter("kind IS NOT NULL")


def detect_gps_spikes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return isolated outliers in deduplicated GPS readings, with their repaired positions."""
    spikes = with_spike_repairs(readings, rules).filter("is_spike")
    return spikes.select(
        "taxi_id", "ts_ms", "lat", "lon", "repaired_lat", "repaired_lon"
    )
