"""Separate vehicles that share a taxi id by chaining segments whose endpoints match exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.operators.segments import TIMELINE_SORT_KEYS
from cabtrail.plans.chains import find_chain_heads
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, sum_before
from cabtrail.plans.scratch import checkpoint, stage
from cabtrail.schemas import SEGMENT_COLUMNS

_SEGMENTS_PER_PAGE = 16_384

_TRACK_AGGREGATIONS = {
    "start_ms": "min(start_ms)",
    "end_ms": "max(end_ms)",
    "segments": "sum(segments)",
    "distance_km": "sum(distance_km)",
}


def _find_segment_links(segments: DataFrame) -> DataFrame:
    """Link ``seq`` to ``previous_seq`` wherever exactly one segment ends and exactly one starts."""
    endpoints = segments.selectExpr(
        "taxi_id",
        "stack(2, start_ms, start_lat, start_lon, seq, NULL, end_ms, end_lat, end_lon, NULL, seq)"
        " AS (at_ms, lat, lon, starting, ending)",
    )
    candidate_links = endpoints.groupBy("at_ms", "taxi_id", "lat", "lon").agg(
        *alias_columns(
            seq="max(starting)",
            previous_seq="max(ending)",
            is_plain="count(starting) = 1 AND count(ending) = 1",
        )
    )
    return candidate_links.filter("is_plain").select("taxi_id", "seq", "previous_seq")


def _collapse_contiguous_segments(segments: DataFrame) -> DataFrame:
    """Collapse each run of consecutive, linked segments into one row.

    This leaves very few links to traverse for a vehicle that does not share its id. Runs are split
    at the boundaries of fixed-size pages of ``seq`` values, which bounds the window partition size.
    """
    linked = segments.join(
        _find_segment_links(segments), ["taxi_id", "seq"], "left"
    ).selectExpr("*", f"seq DIV {_SEGMENTS_PER_PAGE} AS page", "1 AS segments")
    is_run_start = F.expr(
        f"seq % {_SEGMENTS_PER_PAGE} = 0 OR NOT previous_seq <=> seq - 1"
    )
    page_window = Window.partitionBy("taxi_id", "page").orderBy("seq")
    return (
        linked.withColumn(
            "first_seq", F.max(F.when(is_run_start, F.col("seq"))).over(page_window)
        )
        .groupBy("taxi_id", "page", "first_seq")
        .agg(
            *alias_columns(
                last_seq="max(seq)",
                previous_seq="min_by(previous_seq, seq)",
                **_TRACK_AGGREGATIONS,
            )
        )
    )


def split_tracks(tracks: DataFrame) -> DataFrame:
    """Return one row per maximal chain of a taxi's unambiguously linked clean segments."""
    segments = checkpoint(tracks.select(*SEGMENT_COLUMNS, "distance_km"))
    numbered_segments = OrderedGroups.of(
        segments, ["taxi_id"], TIMELINE_SORT_KEYS
    ).scan(seq=sum_before("1"))
    runs = stage(
        _collapse_contiguous_segments(checkpoint(numbered_segments)).select(
            *("taxi_id", "first_seq", *_TRACK_AGGREGATIONS),
            *alias_columns(
                node="struct(last_seq AS seq, taxi_id)",
                previous="if(previous_seq IS NULL, NULL, struct(previous_seq AS seq, taxi_id))",
            ),
        )
    )
    chains = (
        runs.join(find_chain_heads(runs.select("node", "previous")), "node")
        .groupBy("taxi_id", F.col("head.seq").alias("head_seq"))
        .agg(*alias_columns(**_TRACK_AGGREGATIONS))
    )
    numbered_chains = OrderedGroups.of(
        checkpoint(chains), ["taxi_id"], ["head_seq"]
    ).scan(earlier=sum_before("1"))
    return numbered_chains.selectExpr(
        "taxi_id", "earlier + 1 AS track_no", *_TRACK_AGGREGATIONS
    )
