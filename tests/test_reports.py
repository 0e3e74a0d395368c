"""Tests for reports and audits on edge cases not covered by the fleet dataset."""

import random
from datetime import date

from cabtrail.audits.billing import audit_missed_airport_crossings
from cabtrail.audits.feed import detect_gps_spikes
from cabtrail.functions.geo import point
from cabtrail.operators.geofences import match_fences
from cabtrail.operators.readings import deduplicate_readings, pair_readings, resample
from cabtrail.plans.frames import literal_table
from cabtrail.reports import revenue, what_if
from cabtrail.schemas import GEOFENCES_SCHEMA, TARIFFS_SCHEMA
from tests.brute_force import km
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    INF,
    MINUTE,
    NAN,
    NOON_MS,
    TOWN,
    create_archive_df,
    offset_position,
    create_readings_df,
    create_trips_df,
)


def make_trip_on_day(day_offset, taxi_id=1, stops=(AIRPORT, AIRPORT)):
    """Build a trip ``day_offset`` days after 2022-02-07, by default a base-fare airport trip."""
    return (
        taxi_id,
        NOON_MS + day_offset * DAY,
        NOON_MS + day_offset * DAY + MINUTE,
        list(stops),
    )


def test_match_fences_handles_any_radius_and_location(spark):
    rng = random.Random(0)
    centers = [TOWN, (89.9, 0.0), (40.0, 179.95), (-TOWN[0], TOWN[1] + 180)]

    def sample_position():
        (lat, lon), spread = rng.choice(centers), rng.choice([0.002, 0.1])
        return (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    valid_fences = [
        (n, None, *sample_position(), radius)
        for n, radius in enumerate([0.1, 2.0, 2.1, 9.0, 500.0] * 8 + [1e300])
    ]
    invalid_circles = [(*TOWN, r) for r in (0.0, -1.0, NAN, INF)] + [
        (*center, 1e5) for center in [(NAN, 0.0), (91.0, 0.0), (0.0, 181.0)]
    ]
    invalid_fences = [
        (-n, None, *circle) for n, circle in enumerate(invalid_circles, start=1)
    ]
    positions = list(enumerate([TOWN, *(sample_position() for _ in range(300))]))

    positions_df = literal_table(
        spark, [(n, *pos) for n, pos in positions], "n int, lat double, lon double"
    )
    matched_df = match_fences(
        positions_df,
        point(),
        literal_table(spark, valid_fences + invalid_fences, GEOFENCES_SCHEMA),
    )
    expected = [
        (n, fence[0])
        for n, pos in positions
        for fence in valid_fences
        if km(pos, fence[2:4]) < fence[4]
    ]
    assert_rows_equal(matched_df.select("n", "fence_id"), expected)


def test_revenue_trend_fills_missing_dates_and_resets_total_monthly(spark):
    trips = [
        make_trip_on_day(19),
        make_trip_on_day(21),
        make_trip_on_day(22),
        make_trip_on_day(26, stops=[TOWN, TOWN]),
    ]
    daily_rows = sorted(
        revenue.airport_revenue_trend(create_trips_df(spark, trips)).collect()
    )
    assert [row.revenue for row in daily_rows] == [3.5, 0, 3.5, 3.5, 0, 0, 0, 0]
    assert daily_rows[2] == (date(2022, 2, 28), 3.5, 7 / 3, None, 7.0)
    assert daily_rows[-1] == (date(2022, 3, 5), 0.0, 1.0, 3.5, 3.5)


def test_top_taxis_breaks_ties_by_id_and_computes_share_of_daily_total(spark):
    top_taxis_df = revenue.top_airport_taxis(
        create_trips_df(
            spark, [make_trip_on_day(0, taxi_id) for taxi_id in (9, 0, 5, 7)]
        ),
        places=2,
    )
    assert_rows_equal(
        top_taxis_df.select("place", "taxi_id", "day_share"),
        [(1, 0, 0.25), (2, 5, 0.25)],
    )


def test_repricing_applies_latest_tariff_version_regardless_of_rates(spark):
    tariffs = [
        (1, "plan", date(1990, 1, 1), 1.0, 0.0),
        (3, "plan", date(2022, 2, 8), -3.0, 0.0),
        (2, "plan", date(2022, 2, 8), 2.0, 0.0),
        (4, "Plan ", date(2022, 2, 7), 0.0, INF),
        (5, "later", date(2022, 2, 9), 5.0, 0.0),
    ]
    trips = [
        make_trip_on_day(0),
        make_trip_on_day(0, stops=[AIRPORT, TOWN]),
        make_trip_on_day(1, stops=[AIRPORT, TOWN]),
    ]
    repriced_df = what_if.tariff_repricing(
        create_trips_df(spark, trips), literal_table(spark, tariffs, TARIFFS_SCHEMA)
    )
    expected = [(1, 7, 2.0), (3, 8, -3.0), (4, 7, NAN), (4, 8, INF)]
    assert_rows_equal(
        repriced_df.selectExpr("tariff_id", "day(ride_date)", "revenue"), expected
    )


def test_missed_crossing_requires_leg_to_intersect_geofence(spark):
    offsets = [
        [(-2, 0.9), (2, 0.9)],
        [(-2, 1.1), (2, 1.1)],
        [(3, 0), (2, 0)],
        [(0.9, 0.9)] * 2,
        [(0, 0), (2, 0)],
    ]
    trips = [
        make_trip_on_day(
            0, stops=[offset_position(AIRPORT, *offset) for offset in path]
        )
        for path in offsets
    ]
    audit_df = audit_missed_airport_crossings(create_archive_df(spark, trips))
    assert_rows_equal(audit_df.select("airport_trips", "missed_trips"), [(1, 1)])


def test_spike_detection_flags_isolated_outlier_but_not_sustained_shift(spark):
    path = [AIRPORT, TOWN, TOWN, AIRPORT, TOWN, TOWN, AIRPORT, AIRPORT]
    readings_df = create_readings_df(
        spark,
        [
            (1, minute * MINUTE, *position, False, 0)
            for minute, position in enumerate(path)
        ],
    )
    assert_rows_equal(
        detect_gps_spikes(deduplicate_readings(readings_df)),
        [(1, 3 * MINUTE, *AIRPORT, *TOWN)],
    )


def test_resample_includes_start_tick_and_skips_long_gaps(spark):
    readings = [(-1.5, 37.0), (0, 37.3), (0.5, 37.0), (0.9, 37.0), (6, 37.0), (7, 37.5)]
    readings_df = create_readings_df(
        spark,
        [(1, int(minute * MINUTE), lat, -122.0, True, 0) for minute, lat in readings],
    )
    resampled_df = resample(pair_readings(deduplicate_readings(readings_df))).select(
        "tick_ms", "lat"
    )
    assert_rows_equal(resampled_df, [(-MINUTE, 37.1), (0, 37.3), (6 * MINUTE, 37.0)])
