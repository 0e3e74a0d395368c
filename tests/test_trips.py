"""Tests for trip reconstruction, pricing, curation and simplification."""

import math
import random
from datetime import date
from itertools import product

import pytest

from cabtrail import Rules
from cabtrail.audits.billing import find_trips_with_billed_gaps, count_trip_outcomes
from cabtrail.operators.curation import clean_trips, curate_trips
from cabtrail.operators.fares import (
    airport_trips_with_stop_stats,
    airport_revenue_of_segments,
)
from cabtrail.operators.simplification import simplify_routes
from cabtrail.operators.trips import reconstruct_trips, rejected_trips
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    INF,
    MINUTE,
    NAN,
    NOON_MS,
    TOWN,
    create_archive_df,
    offset_position,
    generate_segments,
    segment,
    create_segments_df,
    create_trips_df,
)


def make_consecutive_segments(kinds, taxi=1, origin=TOWN, minute=0):
    """Build consecutive northbound segments. A kind ending in ``!`` exceeds the speed limit."""
    rows, start = [], origin
    for step, kind in enumerate(kinds):
        end = offset_position(start, 9 if kind.endswith("!") else 0.4)
        rows.append(segment(kind, minute + step, taxi, start, end))
        start = end
    return rows


def test_reconstruction_matches_reference_for_all_sequences_up_to_six_segments(spark):
    sequences = (
        s
        for size in range(1, 7)
        for s in product(["EM", "MM", "MM!", "ME"], repeat=size)
    )
    rows = [
        row
        for taxi_id, kinds in enumerate(sequences)
        for row in make_consecutive_segments(kinds, taxi_id)
    ]
    trips_df = reconstruct_trips(create_segments_df(spark, rows), "stops").drop(
        "num_stops"
    )
    assert sorted(trips_df.collect()) == sorted(brute_force.trips(rows))


def test_restart_reuses_trip_id_and_rejection_consumes_it(spark):
    cases = {
        "EM MM ME EM ME": [(1, 3), (2, 2)],
        "EM MM EM ME": [(1, 2)],
        "EM MM! ME EM ME": [(2, 2)],
        "EM ME MM! ME": [(1, 2)],
        "EM! ME!": [(1, 2)],
        "EM MM": [],
        "MM ME": [],
    }
    rows = [
        row
        for taxi_id, kinds in enumerate(cases)
        for row in make_consecutive_segments(kinds.split(), taxi_id)
    ]
    trips_df = reconstruct_trips(create_segments_df(spark, rows)).select(
        "taxi_id", "trip_id", "num_stops"
    )
    assert_rows_equal(
        trips_df,
        [
            (taxi_id, *trip)
            for taxi_id, expected in enumerate(cases.values())
            for trip in expected
        ],
    )


@pytest.mark.parametrize("heap", [None, "EM", "MM", "ME"])
def test_reconstruction_matches_reference_with_skewed_key_and_duplicates(
    spark, small_slices, heap
):
    last_trip_rows = make_consecutive_segments(["EM", "MM", "ME"], taxi=0, minute=5000)
    rows = generate_segments(900) + last_trip_rows
    rows += [
        row for row, kind in zip(last_trip_rows, ["EM", "MM", "ME"]) if kind == heap
    ] * 500
    random.Random(1).shuffle(rows)
    segments_df = create_segments_df(spark, rows)

    trips = reconstruct_trips(segments_df, "distance_km", "stops").collect()
    assert_rows_equal([trip[:-1] for trip in trips], brute_force.summarize_trips(rows))
    assert [trip.stops for trip in sorted(trips)] == [
        t[-1] for t in sorted(brute_force.trips(rows))
    ]
    for counts in count_trip_outcomes(segments_df).collect():
        taxi_rows = [row for row in rows if row.taxi_id == counts.taxi_id]
        assert (counts.segments, counts.pickups) == (
            len(taxi_rows),
            sum(not s.start_occupied for s in taxi_rows),
        )
        assert (
            counts.finished
            + counts.speed_rejected
            + counts.restarted
            + counts.unfinished
            == counts.pickups
        )


def test_reconstructs_trip_spanning_all_slices(spark, small_slices):
    rows = make_consecutive_segments(["EM", *["MM"] * 2000, "ME"])
    trips_df = reconstruct_trips(create_segments_df(spark, rows), "distance_km")
    assert_rows_equal(trips_df, brute_force.summarize_trips(rows))


def test_rejected_trip_reports_first_speeding_segment(spark):
    rows = make_consecutive_segments(["MM!", "EM", "MM", "MM!", "MM!"])
    rejected_rows = rejected_trips(create_segments_df(spark, rows)).collect()
    assert [row[:-1] for row in rejected_rows] == [
        (1, 1, rows[1].end_ms, 2, rows[3].start_ms, rows[3].end_ms)
    ]
    assert rejected_rows[0].segment_km == pytest.approx(9, rel=1e-5)


def test_billed_gaps_include_missing_segments_but_not_duplicates(spark):
    pickup, _, mid_trip_row, drop_off = make_consecutive_segments(
        ["EM", "MM!", "MM", "ME"]
    )
    (trip,) = find_trips_with_billed_gaps(
        create_segments_df(spark, [pickup, mid_trip_row, mid_trip_row, drop_off])
    ).collect()
    assert trip.bridged_legs == 1
    assert (trip.bridged_km, trip.distance_km) == pytest.approx((9.4, 9.8), rel=1e-5)


def test_revenue_groups_by_start_date_and_infinite_stop_affects_only_its_date(spark):
    overnight_rows = make_consecutive_segments(
        ["EM", "MM", "ME"], origin=AIRPORT, minute=12 * 60 - 2
    )
    pickup, drop_off = make_consecutive_segments(
        ["EM", "ME"], taxi=2, origin=AIRPORT, minute=24 * 60
    )
    rows = [
        *overnight_rows,
        pickup,
        drop_off._replace(end_lat=INF),
        *make_consecutive_segments(["EM", "ME"], taxi=3),
    ]
    expected = [
        (date(2022, 2, 7), 1, *brute_force.compute_airport_fares(overnight_rows)),
        (date(2022, 2, 8), 1, NAN),
    ]
    assert_rows_equal(
        airport_revenue_of_segments(create_segments_df(spark, rows)), expected
    )


def test_airport_location_time_zone_and_fares_are_configurable(spark):
    rules = Rules(
        airport_lat=TOWN[0],
        airport_lon=TOWN[1],
        time_zone="Asia/Tokyo",
        base_fare=10,
        fare_per_km=0,
    )
    revenue_df = airport_revenue_of_segments(
        create_segments_df(spark, make_consecutive_segments(["EM", "ME"])), rules
    )
    assert_rows_equal(revenue_df, [(date(2022, 2, 8), 1, 10.0)])


def test_invalid_stops_keep_their_index_but_never_match_airport(spark):
    crossing_path = [offset_position(AIRPORT, -2), offset_position(AIRPORT, 2)]
    paths = [[None, (NAN, None), AIRPORT, TOWN, AIRPORT], crossing_path, [], None]
    airport_trips_df = airport_trips_with_stop_stats(
        create_archive_df(spark, [(1, NOON_MS, NOON_MS, path) for path in paths])
    )
    actual_df = airport_trips_df.select(
        "ride_id", "first_stop_no", "stops_inside", "nearest_km"
    )
    assert_rows_equal(actual_df, [(1, 3, 2, 0.0)])


def test_curate_trips_deduplicates_and_quarantines_invalid_rows(spark, tmp_path):
    start = NOON_MS
    end = NOON_MS + MINUTE
    path = [AIRPORT, TOWN]
    valid_trips = [
        (1, start, end, path),
        (1, start, end, path),
        (1, start, end, path[::-1]),
    ]
    invalid_cases = [
        ("missing_taxi", (None, start, end, path)),
        ("bad_start", (1, None, end, path)),
        ("bad_duration", (1, start, start, path)),
        ("too_few_stops", (1, start, end, None)),
        ("too_few_stops", (1, start, end, [TOWN])),
        ("bad_position", (1, start, end, [TOWN, None])),
        ("bad_position", (1, start, end, [TOWN, (NAN, -122.0)])),
    ]
    archive_df = create_archive_df(
        spark, valid_trips + [trip for _, trip in invalid_cases]
    )
    curated_df = curate_trips(archive_df, str(tmp_path))

    assert_rows_equal(clean_trips(archive_df), curated_df.drop("stops"))
    assert sorted(curated_df.select("ride_id", "stops").collect()) == [
        (1, path),
        (3, path[::-1]),
    ]
    assert (tmp_path / "trips" / "ride_date=2022-02-07").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).orderBy("ride_id")
    assert [row.reason for row in quarantine_df.collect()] == [
        reason for reason, _ in invalid_cases
    ]


def test_simplify_routes_matches_recursive_douglas_peucker(spark):
    rng = random.Random(0)
    random_paths = [
        [
            offset_position(TOWN, rng.randint(0, 5) / 25, rng.randint(0, 5) / 25)
            for _ in range(rng.randint(2, 40))
        ]
        for _ in range(200)
    ]
    spiral = [
        offset_position(
            TOWN, angle / 300 * math.sin(angle), angle / 300 * math.cos(angle)
        )
        for angle in range(900)
    ]
    paths = [
        *random_paths,
        spiral,
        [TOWN] * 5,
        [TOWN, AIRPORT],
        [TOWN, AIRPORT, AIRPORT, TOWN],
    ]
    trips_df = create_trips_df(
        spark,
        [(taxi_id, NOON_MS, NOON_MS + 1, path) for taxi_id, path in enumerate(paths)],
    )
    expected = [
        (ride_id, index + 1, *path[index])
        for ride_id, path in enumerate(paths, start=1)
        for index in brute_force.douglas_peucker_indexes(path, 0.05)
    ]
    assert_rows_equal(simplify_routes(trips_df), expected)
