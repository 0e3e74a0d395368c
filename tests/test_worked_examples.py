"""Test audits, reports and spatial metrics on small datasets against hand-computed results.

Most test coordinates share a meridian, so distance depends only on the latitude difference.
"""

import math
from datetime import date

from cabtrail.audits import billing, feed
from cabtrail.fleet.activity import compute_daily_utilization
from cabtrail.fleet.places import compute_cell_speeds
from cabtrail.functions.geo import EARTH_RADIUS_KM
from cabtrail.networks.travel_times import airport_travel_times
from cabtrail.operators.curation import clean_tracks
from cabtrail.operators.readings import deduplicate_readings
from cabtrail.plans.frames import literal_table
from cabtrail.reports import revenue, what_if
from cabtrail.schemas import GEOFENCES_SCHEMA
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    HOUR,
    MINUTE,
    NAN,
    NOON_MS,
    create_archive_df,
    create_feed_df,
    create_readings_df,
    segment,
    create_segments_df,
    create_trips_df,
)

MONDAY = date(2022, 2, 7)
TUESDAY = date(2022, 2, 8)
MIDNIGHT_MS = NOON_MS + 12 * HOUR
# Grid column of the airport, and grid rows of the points 0, 5 and 10 km north of it.
COLUMN = -12238
ROW_0 = 3762
ROW_5 = 3766
ROW_10 = 3771


def north(km):
    """Return the (latitude, longitude) of the point `km` kilometres north of the airport."""
    return AIRPORT[0] + math.degrees(km / EARTH_RADIUS_KM), AIRPORT[1]


def fare(*distances_km):
    """Return the total fare for trips of the given distances."""
    return sum(3.5 + 1.71 * km for km in distances_km)


def trip(*offsets_km, taxi=1, start=NOON_MS, minutes=10):
    return taxi, start, start + minutes * MINUTE, [north(km) for km in offsets_km]


def make_segment_from_offsets(
    statuses, start_minute, start_km, end_km, taxi=1, minutes=1
):
    return segment(
        statuses, start_minute, taxi, north(start_km), north(end_km), minutes * MINUTE
    )


def tracks(spark, rows):
    return clean_tracks(create_feed_df(spark, rows))


def test_cleaning_funnel_counts_each_line_under_first_failed_rule(spark):
    # Synthetic segment lines, some deliberately invalid.
    valid_line = (
        "7,'2010-03-01 10:00:00',37.5,-122.5,'E','2010-03-01 10:59:59',37.6,-122.6,'M'"
    )
    one_hour_line = valid_line.replace("10:59:59", "11:00:00")
    boundary_line = valid_line.replace("37.5", "30")
    lines = [
        valid_line,
        valid_line,
        f"x{valid_line}",
        "",
        one_hour_line,
        boundary_line,
        boundary_line.replace("'M'", "'E'"),
    ]
    rows = [("a", line) for line in lines] + [
        ("A", one_hour_line.replace("37.6", "NaN"))
    ]
    funnel_df = feed.compute_cleaning_funnel(
        literal_table(spark, rows, "file_name string, line string")
    )
    assert_rows_equal(
        funnel_df, [("a", 7, 1, 1, 1, 1, 3, 1), ("A", 1, 0, 0, 1, 0, 0, 0)]
    )


def test_duplicate_and_conflicting_segments_match_on_exact_start_time(spark):
    base_segment = segment("MM", 5)
    rows = [segment("MM")] * 2 + [
        base_segment,
        base_segment._replace(start_ms=base_segment.start_ms + 1),
        segment("MM", 5, 2),
    ]
    rows += [segment("MM", 9)] * 2 + [segment("MM", 9, lasts=90_000), segment("ME", 9)]
    assert_rows_equal(
        feed.find_conflicting_segments(create_segments_df(spark, rows)),
        [(1, NOON_MS, 2, 1, 1, 0), (1, NOON_MS + 9 * MINUTE, 4, 3, 2, 30_000)],
    )


def test_timeline_breaks_are_classified_by_time_then_location_then_status(spark):
    rows = [
        make_segment_from_offsets("EE", 0, 0, 1),
        make_segment_from_offsets("EE", 1, 1, 2),
        make_segment_from_offsets("MM", 2, 2, 3),
        make_segment_from_offsets("EE", 3, 5, 6),
    ]
    rows += [
        make_segment_from_offsets("EE", 3.5, 6, 7),
        make_segment_from_offsets("MM", 10, 8, 9),
        make_segment_from_offsets("MM", 20, 0, 1, taxi=2),
    ]
    expected = [
        (1, 3, NOON_MS + 2 * MINUTE, "status", 0, 0.0),
        (1, 4, NOON_MS + 3 * MINUTE, "jump", 0, 2.0),
        (1, 5, NOON_MS + 210_000, "overlap", -30_000, 0.0),
        (1, 6, NOON_MS + 10 * MINUTE, "gap", 330_000, 1.0),
    ]
    assert_rows_equal(
        feed.find_timeline_breaks(tracks(spark, rows + rows[:2])), expected
    )


def test_detour_detection_requires_five_trips_in_same_direction(spark):
    outbound_paths = [(0, 2), (0, 2), (0, 2), (0, 2.49, 2), (0, 3, 2)]
    inbound_paths = [(2, 0), (2, 0), (2, 4, 0), (2, 9, 0)]
    trips = [
        trip(*path, taxi=taxi)
        for taxi, path in enumerate(outbound_paths + inbound_paths)
    ]
    expected = [
        (trip_id, km, 5, 2.0, False, 0.0)
        for trip_id, km in enumerate([2.0, 2.0, 2.0, 2.98], 1)
    ]
    expected += [(5, 4.0, 5, 2.0, True, 3.42)]
    expected += [
        (trip_id, km, 4, 4.0, False, 0.0)
        for trip_id, km in enumerate([2.0, 2.0, 6.0, 16.0], 6)
    ]
    assert_rows_equal(
        billing.detect_trip_detours(create_trips_df(spark, trips)), expected
    )


def test_revenue_rollup_splits_periods_at_local_midnight_and_counts_distinct_taxis(
    spark,
):
    march_start_ms = MIDNIGHT_MS + 21 * DAY
    trips = [
        trip(0, 2),
        trip(5, 6, taxi=2),
        trip(5, 8, start=march_start_ms - 1),
        trip(0, 4, start=march_start_ms),
    ]
    expected = [
        ("day", "2022-02-07", 2, 2, fare(2, 1), 1, fare(2)),
        ("day", "2022-02-28", 1, 1, fare(3), 0, 0.0),
        ("day", "2022-03-01", 1, 1, fare(4), 1, fare(4)),
        ("month", "2022-02", 3, 2, fare(2, 1, 3), 1, fare(2)),
        ("month", "2022-03", 1, 1, fare(4), 1, fare(4)),
        ("total", "all", 4, 2, fare(2, 1, 3, 4), 2, fare(2, 4)),
    ]
    expected_with_shares = [(*row, row[6] / row[4]) for row in expected]
    assert_rows_equal(
        revenue.revenue_rollup(create_trips_df(spark, trips)), expected_with_shares
    )


def test_airport_hourly_profile_groups_by_direction_and_start_hour(spark):
    trips = [
        trip(0, 5),
        trip(0.99, 3.99, start=NOON_MS + HOUR - 1, minutes=20),
        trip(1.01, 5),
    ]
    trips += [
        trip(5, 0, start=NOON_MS + HOUR),
        trip(0, 3, 0),
        trip(-2, 0, 2, start=MIDNIGHT_MS),
    ]
    expected = [
        (1, 12, "from", 2, fare(5, 3), 15.0),
        (1, 12, "both", 1, fare(6), 10.0),
        (1, 13, "to", 1, fare(5), 10.0),
        (2, 0, "through", 1, fare(4), 10.0),
    ]
    assert_rows_equal(
        revenue.airport_hourly_profile(create_trips_df(spark, trips)), expected
    )


def test_trip_length_distribution_floors_distances_and_has_overflow_bin(spark):
    trips = [trip(0, km) for km in (0, 49.99, 50.01, 80)] + [trip(5, 7.5)]
    expected = [
        (True, 0, 1, fare(0), 0.25, 0.25),
        (True, 49, 1, fare(49.99), 0.25, 0.5),
        (True, 50, 2, fare(50.01, 80), 0.5, 1.0),
        (False, 2, 1, fare(2.5), 1.0, 1.0),
    ]
    assert_rows_equal(
        revenue.trip_length_distribution(create_trips_df(spark, trips)), expected
    )


def test_geofence_revenue_counts_trip_once_per_geofence_containing_a_stop(spark):
    geofence_specs = [
        ("near", 1.0),
        ("near", 1.0),
        (None, 9.0),
        ("point", 0.0),
        ("unknown", NAN),
    ]
    geofences = [
        (geofence_id, name, *north(5), radius)
        for geofence_id, (name, radius) in enumerate(geofence_specs, 1)
    ]
    trips_df = create_trips_df(
        spark, [trip(5, 5.5, 7), trip(0, 4.01), trip(3.99, 6.01)]
    )
    expected = [
        (geofence_id, MONDAY, "near", 2, 1, fare(2, 4.01)) for geofence_id in (1, 2)
    ]
    expected += [(3, MONDAY, None, 3, 3, fare(2, 4.01, 2.02))]
    assert_rows_equal(
        revenue.geofence_daily_revenue(
            trips_df, literal_table(spark, geofences, GEOFENCES_SCHEMA)
        ),
        expected,
    )


def test_origin_destination_matrix_is_directional_and_uses_exact_median(spark):
    trips = [trip(0, 5, minutes=minutes) for minutes in (1, 2, 5, 60)] + [
        trip(5, 0),
        trip(5, 10, 5),
    ]
    expected = [
        (ROW_0, COLUMN, ROW_5, COLUMN, 4, 4, fare(5, 5, 5, 5), 210.0),
        (ROW_5, COLUMN, ROW_0, COLUMN, 1, 1, fare(5), 600.0),
        (ROW_5, COLUMN, ROW_5, COLUMN, 1, 0, fare(10), 600.0),
    ]
    assert_rows_equal(
        revenue.origin_destination_matrix(create_trips_df(spark, trips)), expected
    )


def test_radius_sweep_counts_trips_strictly_inside_radius_and_keeps_zero_count_days(
    spark,
):
    trips = [
        trip(2.499, 0.499),
        trip(0.501, 1.501),
        trip(1.001, 2),
        trip(9, 10, start=MIDNIGHT_MS),
    ]
    expected = [(500, MONDAY, 1, fare(2)), (1000, MONDAY, 2, fare(2, 1))]
    expected += [(500, TUESDAY, 0, 0.0), (1000, TUESDAY, 0, 0.0)]
    assert_rows_equal(
        what_if.airport_radius_sweep(create_archive_df(spark, trips * 2), [500, 1000]),
        expected,
    )


def test_speed_limit_sweep_rejects_trips_with_middle_segment_over_limit(spark):
    def make_trip_segments(taxi, start_km, distance_km, minutes=1, is_complete=True):
        end_km = start_km + distance_km
        rows = [make_segment_from_offsets("EM", 0, start_km + 50, start_km, taxi)]
        rows += [make_segment_from_offsets("MM", 1, start_km, end_km, taxi, minutes)]
        return (
            rows
            + [make_segment_from_offsets("ME", 2, end_km, end_km, taxi)] * is_complete
        )

    # Taxis 1-3: 60, 119.4 and 120.6 km/h. Taxi 4: non-airport trip at 240 km/h.
    # Taxi 5: movement with zero duration. Taxi 6: incomplete trip at 180 km/h.
    rows = (
        make_trip_segments(1, 0, 1)
        + make_trip_segments(2, 0, 1.99)
        + make_trip_segments(3, 0, 2.01)
        + make_trip_segments(4, 10, 4)
    )
    rows += make_trip_segments(5, 0, 0.001, minutes=0) + make_trip_segments(
        6, 0, 3, is_complete=False
    )
    expected = [
        (80, 1, 5, 1, fare(1)),
        (120, 2, 4, 2, fare(1, 1.99)),
        (160, 3, 3, 3, fare(1, 1.99, 2.01)),
        (200, 3, 2, 3, fare(1, 1.99, 2.01)),
        (300, 4, 1, 3, fare(1, 1.99, 2.01)),
    ]
    assert_rows_equal(
        what_if.speed_limit_sweep(create_segments_df(spark, rows)), expected
    )


def test_repairs_isolated_gps_spikes_but_not_consecutive_spikes(spark):
    def make_trip_readings(taxi, start, *offsets_km):
        return [
            (taxi, start + i * MINUTE, *north(km), 0 < i < len(offsets_km) - 1, start)
            for i, km in enumerate(offsets_km)
        ]

    readings = make_trip_readings(1, NOON_MS, 0, 0, 1, 2) + make_trip_readings(
        2, NOON_MS, 0, 0, 40, 2, 3
    )
    readings += make_trip_readings(3, NOON_MS, 0, 0, 40, 40, 3, 4) + make_trip_readings(
        4, MIDNIGHT_MS, 0, 0, 40, 2, 5
    )
    actual_df = what_if.spike_repaired_revenue(
        deduplicate_readings(create_readings_df(spark, readings))
    )
    assert_rows_equal(
        actual_df, [(MONDAY, 1, fare(2), 2, fare(2, 3)), (TUESDAY, 0, 0.0, 1, fare(5))]
    )


def test_daily_utilization_attributes_whole_segment_to_start_status_and_date(spark):
    rows = [
        make_segment_from_offsets("EM", 0, 0, 1),
        make_segment_from_offsets("ME", 1, 1, 3, minutes=3),
        make_segment_from_offsets("MM", 5, 0, 50),
    ]
    rows += [
        make_segment_from_offsets("MM", 719, 3, 5, minutes=4),
        make_segment_from_offsets("EE", 720, 5, 6),
    ]
    expected = [
        (1, MONDAY, 7 * MINUTE, MINUTE, 4.0, 1.0, 0.875),
        (1, TUESDAY, 0, MINUTE, 0.0, 1.0, 0.0),
    ]
    assert_rows_equal(compute_daily_utilization(tracks(spark, rows * 2)), expected)


def test_cell_speeds_use_occupied_segments_including_stationary_ones(spark):
    rows = [
        make_segment_from_offsets("MM", 0, 5, 5, minutes=3),
        make_segment_from_offsets("MM", 5, 5, 5.5),
        make_segment_from_offsets("MM", 6, 5, 6, taxi=2),
    ]
    rows += [
        make_segment_from_offsets("MM", 59.99, 5, 8),
        make_segment_from_offsets("MM", 60, 5, 7),
        make_segment_from_offsets("ME", 7, 5, 6),
        make_segment_from_offsets("MM", 8, 5, 9),
    ]
    expected = [
        (ROW_5, COLUMN, 12, 4, 2, 45.0, 45.0),
        (ROW_5, COLUMN, 13, 1, 1, 120.0, 120.0),
    ]
    assert_rows_equal(compute_cell_speeds(tracks(spark, rows)), expected)


def test_travel_times_use_lower_median_of_directed_edges_with_at_least_two_traversals(
    spark,
):
    minutes = {
        (0, 5): [4, 9],
        (5, 10): [3, 5, 30],
        (0, 10): [10, 10],
        (10, 15): [5],
        (20, 10): [9, 9],
    }
    traversals = [
        (*edge, duration)
        for edge, durations in minutes.items()
        for duration in durations
    ]
    rows = [
        make_segment_from_offsets("EE", 0, start_km, end_km, taxi, duration)
        for taxi, (start_km, end_km, duration) in enumerate(traversals)
    ]
    expected = [
        (ROW_0, COLUMN, 0),
        (ROW_5, COLUMN, 4 * MINUTE),
        (ROW_10, COLUMN, 9 * MINUTE),
    ]
    assert_rows_equal(airport_travel_times(tracks(spark, rows)), expected)
