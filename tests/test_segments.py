"""Tests for segment cleaning, speed calculation and ordering."""

import pytest
from pyspark.sql import functions as F

from cabtrail import Rules
from cabtrail.operators import segments
from cabtrail.operators.curation import clean_tracks, curate_tracks
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import (
    HOUR,
    INF,
    MINUTE,
    NAN,
    TOWN,
    Segment,
    create_feed_df,
    offset_position,
    generate_segments,
    segment,
    create_segments_df,
)


def test_keep_valid_handles_boundary_values(spark):
    valid_rows = [
        *(segment(kind) for kind in ("EM", "MM", "MM", "ME")),
        *(segment("MM", lasts=ms) for ms in (HOUR - 1, 0, -MINUTE)),
        *(
            segment("MM", end=position)
            for position in [(95.0, -122.0), (INF, -122.0), (37.0, -INF)]
        ),
    ]
    invalid_positions = [
        (30.0, -122.0),
        (37.0, -100.0),
        (NAN, -122.0),
        (37.0, NAN),
        (0.0, 0.0),
    ]
    invalid_rows = [
        segment("EE"),
        segment("MM", lasts=HOUR),
        *(segment("MM", end=position) for position in invalid_positions),
        *(segment("MM", start=position, end=TOWN) for position in invalid_positions),
    ]
    assert_rows_equal(
        segments.keep_valid(create_segments_df(spark, valid_rows + invalid_rows)),
        valid_rows,
    )


def test_validation_limits_are_configurable(spark):
    rows = [segment("MM", lasts=2 * HOUR), segment("MM", start=(10.0, 10.0))]
    lenient_rules = Rules(max_duration_ms=3 * HOUR, min_lat=0, max_lon=20)
    assert (
        segments.keep_valid(create_segments_df(spark, rows), lenient_rules).count() == 2
    )


def test_from_feed_fills_nulls_and_preserves_nan(spark):
    feed_df = create_feed_df(spark, [Segment(*[None] * 9)._replace(end_lat=NAN)])
    filled_df = segments.from_feed(feed_df).drop("received_at")
    assert_rows_equal(filled_df, [(0, 0, 0.0, 0.0, False, 0, NAN, 0.0, False)])


def test_from_feed_floors_timestamps_to_milliseconds(spark):
    timestamp_cols = {
        "start_ts": F.timestamp_micros(F.lit(-1)),
        "end_ts": F.timestamp_micros(F.lit(1999)),
    }
    row = segments.from_feed(
        create_feed_df(spark, [segment("MM")]).withColumns(timestamp_cols)
    ).first()
    assert (row.start_ms, row.end_ms) == (-1, 1)


def test_from_feed_rejects_invalid_schema(spark):
    feed_df = (
        create_feed_df(spark, [segment("MM")])
        .drop("end_lat")
        .withColumn("taxi_id", F.lit("7"))
    )
    with pytest.raises(
        ValueError, match="taxi_id should be bigint but is string.*end_lat.*missing"
    ):
        segments.from_feed(feed_df)


def test_with_speed_handles_duration_and_distance_edge_cases(spark):
    cases = [
        (offset_position(TOWN, 3.3), MINUTE, "positive", False),
        (offset_position(TOWN, 3.4), MINUTE, "positive", True),
        (offset_position(TOWN, 0.001), 0, None, True),
        (TOWN, 0, None, False),
        (offset_position(TOWN, 50), -MINUTE, "negative", False),
        ((INF, -122.0), MINUTE, None, False),
        ((INF, -122.0), 0, None, False),
    ]
    rows = [
        segment("MM", taxi=n, end=end, lasts=ms)
        for n, (end, ms, *_) in enumerate(cases)
    ]
    sign_expr = (
        "CASE WHEN speed_kmh > 0 THEN 'positive' WHEN speed_kmh < 0 THEN 'negative' END"
    )
    speed_df = segments.with_speed(create_segments_df(spark, rows)).selectExpr(
        "taxi_id", sign_expr, "speeding"
    )
    assert_rows_equal(speed_df, [(n, *case[2:]) for n, case in enumerate(cases)])


@pytest.mark.parametrize("heap", [0, 25_000])
def test_number_segments_assigns_sequential_numbers_per_taxi(spark, any_slicing, heap):
    rows = generate_segments(600) + [segment("MM", minute=300, taxi=0)] * heap
    expected = [
        (taxi_id, seq, *row[1:])
        for taxi_id, timeline in brute_force.group_segments_by_taxi(rows).items()
        for seq, row in enumerate(timeline, start=1)
    ]
    assert_rows_equal(
        segments.number_segments(create_segments_df(spark, rows).repartition(3)),
        expected,
    )


def test_curate_tracks_deduplicates_and_quarantines_invalid_rows(spark, tmp_path):
    valid_row = segment("EE")
    invalid_by_reason = {
        "missing_value": valid_row._replace(taxi_id=None),
        "bad_start": valid_row._replace(start_ms=0, end_ms=MINUTE),
        "bad_duration": segment("MM", lasts=0),
        "bad_position": segment("MM", end=(95.0, -122.0)),
    }
    feed_df = create_feed_df(spark, [valid_row, valid_row, *invalid_by_reason.values()])
    curated_df = curate_tracks(feed_df, str(tmp_path))

    assert_rows_equal(curated_df, clean_tracks(feed_df))
    assert [row.deliveries for row in curated_df.collect()] == [2]
    assert (tmp_path / "tracks" / "start_date=2022-02-07").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("received_at")
    assert_rows_equal(
        quarantine_df, [(*row, reason) for reason, row in invalid_by_reason.items()]
    )
