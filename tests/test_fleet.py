"""Test fleet analyses on small, dense datasets against brute-force pairwise results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabtrail.audits.billing import find_overlapping_trips
from cabtrail.fleet import activity, nearest, places, sharing
from cabtrail.fleet.chaining import chain_trips
from cabtrail.fleet.shared_ids import split_tracks
from cabtrail.operators.curation import clean_tracks
from cabtrail.operators.readings import deduplicate_readings
from cabtrail.plans.frames import literal_table
from cabtrail.plans.joins import Candidates
from cabtrail.schemas import GEOFENCES_SCHEMA
from tests.brute_force import km
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    HOUR,
    MINUTE,
    NOON_MS,
    SECOND,
    TOWN,
    create_feed_df,
    offset_position,
    generate_trips,
    create_readings_df,
    segment,
    create_trips_df,
)

# Two positions near the pole with very different longitudes, only a few hundred metres apart.
NEAR_POLE_POSITIONS = [(89.998, -179.0), (89.998, -101.0)]


def test_overlapping_trips_report_overlap_count_and_duration(spark):
    trips = generate_trips(120, 1, 4 * HOUR)
    trip_minutes = [
        set(range(start_ms, end_ms, MINUTE)) for _, start_ms, end_ms, _ in trips
    ]
    expected = []
    for i, (taxi_id, *_) in enumerate(trips):
        overlaps = [
            trip_minutes[i] & trip_minutes[j]
            for j, other in enumerate(trips)
            if j != i and other[0] == taxi_id
        ]
        if any(overlaps):
            expected.append(
                (
                    i + 1,
                    taxi_id,
                    sum(map(bool, overlaps)),
                    len(set().union(*overlaps)) * MINUTE,
                )
            )
    assert_rows_equal(find_overlapping_trips(create_trips_df(spark, trips)), expected)


def test_idle_between_trips_allows_zero_gap(spark):
    trips = generate_trips(120, 1, 2 * HOUR)
    expected = []
    for ride_id, (taxi_id, _, end_ms, _) in enumerate(trips, start=1):
        candidates = [
            (t[1] - end_ms, next_id)
            for next_id, t in enumerate(trips, start=1)
            if t[0] == taxi_id and t[1] >= end_ms
        ]
        expected.append((ride_id, *min(candidates, default=(None, None))))
    actual = activity.compute_idle_between_trips(create_trips_df(spark, trips))
    assert_rows_equal(actual.select("ride_id", "idle_ms", "next_ride_id"), expected)


def test_peak_concurrency_handles_hour_boundaries_and_multi_day_trips(spark):
    intervals = [
        (0, 60),
        (10, 60),
        (70, 71),
        (110, 125),
        (115, 125),
        (130, 131),
        (180, 181),
        (5, 9000),
        (5000, 5001),
    ]
    trips = [
        (1, NOON_MS + start * MINUTE, NOON_MS + end * MINUTE, [TOWN, TOWN])
        for start, end in intervals
    ]
    expected = []
    for hour, num_started in Counter(start // 60 for start, _ in intervals).items():
        concurrency = {
            minute: sum(start <= minute < end for start, end in intervals)
            for minute in range(hour * 60, hour * 60 + 60)
        }
        peak_minute = max(concurrency, key=concurrency.get)
        expected.append(
            (
                NOON_MS + hour * HOUR,
                num_started,
                concurrency[peak_minute],
                NOON_MS + peak_minute * MINUTE,
            )
        )
    assert_rows_equal(
        activity.compute_peak_concurrent_trips(create_trips_df(spark, trips)), expected
    )


def test_shift_times_out_one_hour_after_latest_segment_end(spark):
    rows = [
        segment("EE", 0, lasts=50 * MINUTE),
        segment("EM", 1),
        segment("MM", 109.99),
        segment("EE", 170.99),
    ]
    actual = activity.sessionize_shifts(clean_tracks(create_feed_df(spark, rows)))
    assert_rows_equal(
        actual.select("shift_no", "segments", "pickups"), [(1, 3, 1), (2, 1, 0)]
    )


def test_airport_wait_resets_after_time_gap_or_position_outside_geofence(spark):
    def build_wait(taxi_id, *minutes):
        kinds = ["EE"] * (len(minutes) - 1) + ["EM"]
        return [
            segment(kind, minute, taxi_id, AIRPORT)
            for kind, minute in zip(kinds, minutes)
        ]

    arrival = segment("EE", 0, taxi=3, start=offset_position(AIRPORT, 1.5), end=AIRPORT)
    rows = [
        *build_wait(1, 0, 1, 2, 3),
        *build_wait(2, 0, 2, 3),
        arrival,
        *build_wait(3, 1),
        segment("EM", taxi=4),
    ]
    waits = places.compute_airport_pickup_waits(
        clean_tracks(create_feed_df(spark, rows))
    )
    assert_rows_equal(
        waits.select("taxi_id", "seconds"), [(1, 240.0), (2, 120.0), (3, 60.0)]
    )


def test_visit_ends_on_reading_outside_geofence_or_one_hour_gap(spark):
    readings = [(0, TOWN), (1, TOWN), (2, AIRPORT), (3, TOWN), (63, TOWN), (122, TOWN)]
    readings_df = create_readings_df(
        spark,
        [
            (1, NOON_MS + minute * MINUTE, *position, minute > 0, NOON_MS)
            for minute, position in readings
        ],
    )
    geofences = literal_table(
        spark, [(1, "small", *TOWN, 0.1), (2, "large", *TOWN, 99.0)], GEOFENCES_SCHEMA
    )
    visits = places.find_geofence_visits(deduplicate_readings(readings_df), geofences)
    expected = [
        (1, 0, 1, 2),
        (1, 3, 3, 1),
        (1, 63, 122, 2),
        (2, 0, 3, 4),
        (2, 63, 122, 2),
    ]
    assert_rows_equal(
        visits,
        [
            (
                fence_id,
                1,
                NOON_MS + start * MINUTE,
                NOON_MS + end * MINUTE,
                n,
                start > 0,
                True,
            )
            for fence_id, start, end, n in expected
        ],
    )


def test_split_tracks_separates_interleaved_vehicles_except_at_intersections(spark):
    def build_track(east_km, minutes):
        positions = [
            offset_position(TOWN, minute / 10, east_km * abs(minute - 150))
            for minute in range(minutes + 1)
        ]
        return [
            segment("EE", minute, 0, positions[minute], positions[minute + 1])
            for minute in range(minutes)
        ]

    rows = build_track(0.001, 200) + build_track(0.002, 170) + build_track(0.003, 100)
    tracks = split_tracks(clean_tracks(create_feed_df(spark, rows + rows[:5])))
    assert_rows_equal(
        tracks.select("track_no", "segments"),
        enumerate([150, 150, 100, 50, 20], start=1),
    )


@pytest.mark.parametrize("part_rows", [2, 1000], ids=["in rings", "at once"])
def test_nearest_empty_taxi(spark, part_rows):
    rng = random.Random(0)
    positions = [
        offset_position(TOWN, rng.gauss(0, spread), rng.gauss(0, spread))
        for spread in [0.05, 0.5, 4] * 60
    ]
    readings = [
        (
            taxi_id,
            NOON_MS + step * 30 * SECOND,
            rng.choice(positions),
            rng.random() < 0.3,
        )
        for taxi_id in range(150)
        for step in sorted(rng.sample(range(20), 5))
    ]
    readings += [
        (-1, NOON_MS - DAY, TOWN, False),
        (-1, NOON_MS, NEAR_POLE_POSITIONS[0], True),
        (-2, NOON_MS, NEAR_POLE_POSITIONS[1], False),
    ]

    expected = []
    for previous, (taxi_id, ts, position, occupied) in zip(readings, readings[1:]):
        if occupied and previous[0] == taxi_id and not previous[3]:
            latest_readings = {
                reading[0]: reading for reading in readings if reading[1] <= ts
            }.values()
            candidates = [
                (
                    round(km(position, other_position), 9),
                    other_id,
                    km(position, other_position),
                    ts - other_ts,
                )
                for other_id, other_ts, other_position, other_occupied in latest_readings
                if not other_occupied
                and ts - other_ts <= 2 * MINUTE
                and km(position, other_position) < 2
            ]
            expected.append((taxi_id, ts, *min(candidates, default=[None] * 4)[1:]))
    readings_df = create_readings_df(
        spark,
        [
            (taxi_id, ts, *position, occupied, ts)
            for taxi_id, ts, position, occupied in readings
        ],
    )
    assert_rows_equal(
        nearest.find_nearest_empty_taxi(
            deduplicate_readings(readings_df), part_rows=part_rows
        ),
        expected,
    )


def generate_skewed_trips():
    """Generate random trips, a hotspot at one location and time, and a pair near the pole."""
    hotspot_trips = [
        (n % 40, NOON_MS + n % 3 * MINUTE, NOON_MS + n % 3 * MINUTE + n, [TOWN, TOWN])
        for n in range(1, 150)
    ]
    polar_trips = [
        (
            i,
            NOON_MS + i * MINUTE,
            NOON_MS + (i + 1) * MINUTE,
            [NEAR_POLE_POSITIONS[i]] * 2,
        )
        for i in (0, 1)
    ]
    return generate_trips(300, 1.5, HOUR) + hotspot_trips + polar_trips


@pytest.mark.parametrize(
    "part_rows, bundle_rows",
    [(8, 3), (8, 1000), (1000, 64)],
    ids=["bundled", "in parts", "at once"],
)
def test_shareable_trips(spark, part_rows, bundle_rows):
    trips = generate_skewed_trips() + generate_trips(400, 0.6, HOUR, seed=1)
    expected = []
    for ride_id, (taxi_id, start_ms, _, endpoints) in enumerate(trips, start=1):
        partners = [
            (abs(other[1] - start_ms), other_id)
            for other_id, other in enumerate(trips, start=1)
            if other[0] != taxi_id
            and abs(other[1] - start_ms) <= 10 * MINUTE
            and max(map(km, endpoints, other[3])) < 0.5
        ]
        if partners:
            expected.append((ride_id, len(partners), *min(partners)[::-1]))
    trips_df = create_trips_df(spark, trips)
    assert_rows_equal(
        sharing.shareable_trips(trips_df, part_rows=part_rows, bundle_rows=bundle_rows),
        expected,
    )


@pytest.mark.parametrize("analysis", [sharing.shareable_trips, chain_trips])
def test_comparisons_scale_subquadratically_with_density(spark, monkeypatch, analysis):
    """Trips start within a 15-minute window and run between clusters 0.6 km apart."""
    original_meet_some = Candidates.meet_some
    comparisons = []

    def meet_some_spy(*args):
        comparisons[-1] += original_meet_some(*args).count()
        return original_meet_some(*args)

    def build_offset_sql(salt, num_clusters):
        noise = f"(pmod(xxhash64(id, {salt}), 1000) + pmod(xxhash64({salt}, id), 1000)) / 1e4"
        return f"(pmod(xxhash64(id, -{salt}), {num_clusters}) * 0.6 + {noise})"

    monkeypatch.setattr(Candidates, "meet_some", meet_some_spy)
    for num_trips in (5_000, 20_000):
        trips = spark.range(num_trips).selectExpr(
            "id AS ride_id",
            "id % 999 AS taxi_id",
            f"pmod(xxhash64(id), {15 * MINUTE}) AS start_ms",
            f"start_ms + {2 * MINUTE} AS end_ms",
            f"{TOWN[0]} + {build_offset_sql(1, 2)} / 111 AS from_lat",
            f"{TOWN[1]} + {build_offset_sql(2, 1)} / 88 AS from_lon",
            f"{TOWN[0]} + {build_offset_sql(3, 1)} / 111 AS to_lat",
            f"{TOWN[1]} + {build_offset_sql(4, 2)} / 88 AS to_lon",
        )
        comparisons.append(0)
        analysis(trips)
    assert comparisons[1] < 10 * comparisons[0], comparisons


def test_large_group_of_identical_trips_avoids_pairwise_comparison(spark):
    single_trip = create_trips_df(
        spark, [(0, NOON_MS, NOON_MS + MINUTE, [TOWN, TOWN])]
    ).drop("stops")
    num_trips = 200_000
    identical_trips = single_trip.withColumn(
        "ride_id", F.expr(f"explode(sequence(1L, {num_trips}))")
    ).withColumn("taxi_id", F.col("ride_id"))
    assert_rows_equal(
        sharing.shareable_trips(identical_trips).groupBy("partners").count(),
        [(num_trips - 1, num_trips)],
    )
    assert_rows_equal(
        chain_trips(identical_trips).groupBy("chain_place").count(), [(1, num_trips)]
    )


def test_chains_are_valid_maximal_and_deterministic(spark):
    trips = dict(enumerate(generate_skewed_trips(), start=1))
    trips_df = create_trips_df(spark, trips.values())
    chained = {
        row.ride_id: row for row in chain_trips(trips_df, part_rows=16).collect()
    }

    def can_follow(a, b):
        (_, _, end_ms, stops_a), (_, start_ms, _, stops_b) = trips[a], trips[b]
        return (
            0 <= start_ms - end_ms <= 10 * MINUTE and km(stops_a[-1], stops_b[0]) < 0.5
        )

    links = {
        ride_id: row.next_ride_id
        for ride_id, row in chained.items()
        if row.next_ride_id
    }
    heads = trips.keys() - links.values()
    assert (
        chained.keys() == trips.keys() and len(set(links.values())) == len(links) > 100
    )
    assert all(can_follow(a, b) for a, b in links.items())
    assert not any(can_follow(a, b) for a in trips.keys() - links.keys() for b in heads)
    assert all(chained[ride_id][-2:] == (ride_id, 1) for ride_id in heads)
    assert all(
        chained[b][-2:] == (chained[a].chain_id, chained[a].chain_place + 1)
        for a, b in links.items()
    )
    assert_rows_equal(
        chain_trips(trips_df.repartition(5), part_rows=16), chained.values()
    )
