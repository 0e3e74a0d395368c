"""Tests for reading and writing segment, trip and revenue text. Malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cabtrail.plans.frames import literal_table
from cabtrail.schemas import STOPS_TYPE
from cabtrail.sources import rejects
from cabtrail.sources.revenue_text import read_revenue, write_revenue
from cabtrail.sources.segment_text import parse_segments
from cabtrail.sources.trip_text import parse_trips, read_trips, write_trips
from tests.compare import assert_rows_equal
from tests.rows import INF, NAN, create_lines_df

SAMPLE_LINE = (
    "7,'2010-03-01 23:59:00',37.5,-122.5,'E','2010-03-02 00:00:00',37.6,-122.6,'M'"
)
EXPECTED_ROW = (
    7,
    1267516740000,
    37.5,
    -122.5,
    False,
    1267516800000,
    37.6,
    -122.6,
    True,
)


def test_parse_segments_requires_nine_fields_and_ignores_extras(spark):
    complete_lines = [
        SAMPLE_LINE,
        SAMPLE_LINE + ",,",
        SAMPLE_LINE + ",x" * 20_000,
        SAMPLE_LINE.replace("'", ""),
        SAMPLE_LINE.replace("3", "'3'"),
    ]
    short_lines = [
        "",
        " ",
        ",,,,,,,,,,",
        SAMPLE_LINE[:40],
        SAMPLE_LINE.replace("'M'", "''"),
        SAMPLE_LINE.replace(",", ";"),
    ]
    empty_inner_field_line = SAMPLE_LINE.replace("'M'", "'',retry")
    parsed_df = parse_segments(
        create_lines_df(spark, [*complete_lines, *short_lines, empty_inner_field_line])
    )
    assert_rows_equal(
        parsed_df.drop("line_id"),
        [EXPECTED_ROW] * len(complete_lines) + [(*EXPECTED_ROW[:-1], False)],
    )


def test_parse_segments_defaults_unparseable_values_to_zero(spark):
    parsed_df = parse_segments(
        create_lines_df(spark, ["id,time,lat,lon,status,time,lat,lon,status"])
    )
    assert_rows_equal(
        parsed_df.drop("line_id"), [(0, 0, 0.0, 0.0, False, 0, 0.0, 0.0, False)]
    )


def test_parse_trips_uses_declared_stop_count(spark):
    expected = {
        "1\t1,1000,2000,2,1,2,3,4": (2, [(1, 2), (3, 4)]),
        "1\t1,1000,2000,1,1,2,3,4": (1, [(1, 2)]),
        "1\t1,1000,2000,1,'1',2\t3,4": (1, [(0, 2)]),
        "1\t1,1000,2000,1,nan,2": (1, [(0, 2)]),
        "1\t1,1000,2000,1,-inf,-Infinity": (1, [(0, -INF)]),
        "1\t1,1000,2000,x,1,2": (0, []),
        "1\t1,1000,2000,-1": (-1, []),
        "1\t1,1000,2000,3,1,2,3,4": None,
        "1\t1,1000,2000,1,1,,,": None,
        "1\t1,1000,2000,2147483647,1,1": None,
        "1\t\t1,1000,2000,0": None,
        "1,1,1000,2000,0": None,
        "": None,
    }
    parsed_rows = parse_trips(create_lines_df(spark, expected)).collect()
    actual = {row.line_id: (row.num_stops, row.stops) for row in parsed_rows}
    assert [actual.get(line_id) for line_id in range(len(expected))] == list(
        expected.values()
    )


def test_trips_round_trip_preserves_values(spark, tmp_path):
    trips = [
        (1, 4, -5, 2**62, [(0.1 + 0.2, -122.40000000000002), (1e-7, 1.5e300)]),
        (2, 1, 0, 0, [(NAN, INF), (-INF, 0.0)]),
        (3, 1, 1000, 2000, []),
    ]
    schema = f"taxi_id bigint, trip_id int, start_ms bigint, end_ms bigint, stops {STOPS_TYPE}"
    trips_df = literal_table(spark, trips, schema)
    path = str(tmp_path / "trips")
    write_trips(trips_df, path)

    assert trips_df.exceptAll(read_trips(spark, path).drop("num_stops")).isEmpty()
    lines = sorted(row.value for row in spark.read.text(path).collect())
    assert lines[1:] == ["2\t1,0,0,2,NaN,Infinity,-Infinity,0.0", "3\t1,1000,2000,0"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_trips(trips_df, path)


def test_revenue_round_trip_preserves_values_and_sorts_by_date(spark, tmp_path):
    daily_revenue = [
        (date(2010, 3, 2), 12345678.9),
        (date(1969, 12, 31), NAN),
        (date(2010, 3, 1), 0.1 + 0.2),
    ]
    path = str(tmp_path / "revenue")
    write_revenue(
        literal_table(spark, daily_revenue, "ride_date date, revenue double").coalesce(
            1
        ),
        path,
    )
    actual = read_revenue(spark, path).collect()
    assert_rows_equal(actual, daily_revenue)
    assert [row.ride_date for row in actual] == sorted(day for day, _ in daily_revenue)


def test_malformed_lines_are_quarantined_and_counted(spark, tmp_path):
    bad_date_line = SAMPLE_LINE.replace("03-02", "03/02")
    bad_id_line = "x" + SAMPLE_LINE
    segment_lines_df = rejects.check_segment_lines(
        create_lines_df(spark, [SAMPLE_LINE, "", bad_date_line, bad_id_line])
    )
    trip_lines_df = rejects.check_trip_lines(
        create_lines_df(spark, ["1\tx,x,x,0", "no tab", "1\t1,2,3,1"])
    )
    quarantine_df = rejects.quarantine_lines(
        segment_lines_df.union(trip_lines_df), str(tmp_path)
    )
    expected = [
        ("segment", 1, "", "short_line", True),
        ("segment", 2, bad_date_line, "bad_date", False),
        ("trip", 1, "no tab", "no_tab", True),
        ("trip", 2, "1\t1,2,3,1", "short_line", True),
    ]
    assert_rows_equal(quarantine_df, expected)
    reason_counts = [(layout, reason, 1) for layout, _, _, reason, _ in expected]
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_rows_equal(
        counts_df, [("segment", "read", 4), ("trip", "read", 3), *reason_counts]
    )
