"""Test approximate queries against exact results."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabtrail import DEFAULT_RULES, datasets
from cabtrail.estimates import queries, sampling, sketches
from cabtrail.estimates.similar_routes import find_similar_routes
from cabtrail.functions.clock import local_hour
from cabtrail.plans.joins import BLOCK
from tests.brute_force import cell
from tests.compare import assert_rows_equal
from tests.rows import AIRPORT, DAY, NOON_MS, TOWN, offset_position, create_trips_df


def test_stored_sketches_estimate_distinct_taxis_per_cell_and_date(spark, data_dir):
    taxi_ids = defaultdict(set)
    for row in datasets.tracks(spark, data_dir).collect():
        for period in (str(row.start_date), "all"):
            taxi_ids[(*cell((row.start_lat, row.start_lon)), period)].add(row.taxi_id)
    estimates = {
        row[:3]: row.taxis
        for row in queries.approx_active_taxis(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in taxi_ids.items()}, abs=1
    )


def test_sketch_size_and_error_are_bounded_for_large_fleet(spark):
    tracks = spark.range(600_000).selectExpr(
        "id % 250000 AS taxi_id",
        "37D AS start_lat",
        "-122D AS start_lon",
        f"{NOON_MS} + id DIV 200000 * {DAY} AS start_ms",
    )
    daily_sketches = sketches.taxi_sketches(tracks)
    estimates = (
        sketches.estimate_active_taxis(daily_sketches).orderBy("period_label").collect()
    )
    assert [row.taxis for row in estimates] == pytest.approx(
        [200_000] * 3 + [250_000], rel=0.03
    )
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    hour = local_hour(F.col("start_ms"), DEFAULT_RULES.time_zone)
    fares = defaultdict(list)
    for fare, *group in sorted(
        datasets.trips(spark, data_dir).select("fare", "airport", hour).collect()
    ):
        fares[tuple(group)].append(fare)
    rows = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.trips for row in rows} == {
        group: len(values) for group, values in fares.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * row.trips)
            max_rank = math.ceil((quantile + 0.005) * row.trips)
            assert estimate in fares[row[:2]][max(min_rank - 1, 0) : max_rank + 1]


def test_corridors_skip_consecutive_duplicate_cells_and_count_every_traversal(spark):
    a, b = (37.005, -122.005), (37.015, -122.005)
    trips = create_trips_df(
        spark,
        [
            (1, NOON_MS, NOON_MS + 1, path)
            for path in ([a, a, b, b, a, b, a], [a, b], [a, a])
        ],
    )
    expected = [
        ("3700:-12201>3701:-12201>3700:-12201", 2, 3),
        ("3701:-12201>3700:-12201>3701:-12201", 1, 3),
    ]
    assert_rows_equal(sketches.find_frequent_corridors(trips), expected)


def test_samples_have_exact_sizes_and_ignore_row_order(spark, any_slicing):
    rng = random.Random(0)
    daily_counts = [1, 30, 31, 301, 2000]
    rows = [
        (
            taxi_id,
            NOON_MS + day * DAY,
            NOON_MS + day * DAY + 1,
            [rng.choice([AIRPORT, TOWN]), offset_position(TOWN, taxi_id % 9)],
        )
        for day, num_trips in enumerate(daily_counts)
        for taxi_id in range(num_trips)
    ]
    trips = create_trips_df(spark, rows).drop("stops")
    sample = sampling.sample_by_date(trips)
    assert_rows_equal(sample, sampling.sample_by_date(trips.repartition(7)))

    revenues = defaultdict(list)
    for trip in trips.collect():
        revenues[trip.ride_date].append(trip.fare * trip.airport)
    estimates = sorted(sampling.estimate_airport_revenue(sample).collect())
    assert [(day.trips, day.sampled) for day in estimates] == list(
        zip(daily_counts, [1, 30, 30, 31, 200])
    )
    for day in estimates:
        std_error = (
            day.trips
            * statistics.pstdev(revenues[day.ride_date])
            / math.sqrt(day.sampled)
        )
        tolerance = 1e-9 if day.sampled == day.trips else 4 * std_error
        assert day.revenue_estimate == pytest.approx(
            sum(revenues[day.ride_date]), abs=tolerance
        )


def test_similar_routes_have_exact_scores_and_high_recall(spark, data_dir):
    paths = [
        row.stops
        for row in datasets.load_trips_with_stops(spark, data_dir)
        .orderBy("ride_id")
        .collect()
    ]
    paths += [[TOWN, TOWN]] * 50 + [[(60.0, -150.0), (61.0, -150.0)]]
    cell_sets = {
        ride_id: frozenset(cell(stop, 200) for stop in path)
        for ride_id, path in enumerate(paths, 1)
    }
    trip_counts = Counter(cell_sets.values())

    def jaccard(a, b):
        return len(a & b) / len(a | b)

    matchable_routes = {
        a
        for a in trip_counts
        if trip_counts[a] > 1
        or any(a != b and jaccard(a, b) >= 0.7 for b in trip_counts)
    }
    trips = create_trips_df(
        spark,
        [(taxi_id, NOON_MS, NOON_MS + 1, path) for taxi_id, path in enumerate(paths)],
    )
    rows = find_similar_routes(trips, part_rows=4).collect()

    assert {row.ride_id: row.cells for row in rows} == {
        ride_id: len(cells) for ride_id, cells in cell_sets.items()
    }
    matches = [row for row in rows if row.similar_ride_id]
    for ride_id, _, match_id, score in matches:
        assert (
            match_id != ride_id
            and score == jaccard(cell_sets[ride_id], cell_sets[match_id]) >= 0.7
        )
    assert all(
        row.similarity == 1 for row in rows if trip_counts[cell_sets[row.ride_id]] > 1
    )
    assert len(matches) >= 0.98 * sum(trip_counts[cells] for cells in matchable_routes)


def test_unmatched_routes_are_not_replicated_across_skewed_bucket_splits(
    spark, monkeypatch
):
    def cell_center(index):
        return 38.0025 + index // 100 / 200, -122.9975 + index % 100 / 200

    # The synthetic routes share 12 cells and have 4 unique cells each (Jaccard similarity 0.6).
    # The last route is the first route minus one cell.
    routes = [[*range(12), *range(12 + 4 * i, 16 + 4 * i)] for i in range(400)]
    routes.append(routes[0][:-1])
    trips = [
        (taxi_id, NOON_MS, NOON_MS + 1, list(map(cell_center, cells)))
        for taxi_id, cells in enumerate(routes)
    ]
    trips = create_trips_df(spark, trips)
    original_join = type(trips).join
    shuffle_row_counts = []

    def join_spy(left, right, on=None, how=None):
        if isinstance(on, list) and BLOCK in on:
            shuffle_row_counts.append(left.count() + right.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(trips), "join", join_spy)
    matches = find_similar_routes(trips, part_rows=2).filter("similarity IS NOT NULL")
    assert_rows_equal(matches, [(1, 16, 401, 15 / 16), (401, 15, 1, 15 / 16)])
    assert 0 < sum(shuffle_row_counts) < 5 * 16 * len(routes)
