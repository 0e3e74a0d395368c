"""Tests that compare the network analyses with reference solutions."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtrail import datasets
from cabtrail.networks.districts import flow_districts
from cabtrail.networks.flow_rank import cell_flow_rank
from cabtrail.networks.roads import infer_roads, road_distances
from cabtrail.networks.zones import pickup_zones
from cabtrail.operators.curation import clean_tracks
from tests.brute_force import cell
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    MINUTE,
    NOON_MS,
    TOWN,
    create_feed_df,
    offset_position,
    segment,
    create_trips_df,
)


def create_trips_from_paths(spark, paths):
    return create_trips_df(
        spark,
        [
            (taxi_id, NOON_MS, NOON_MS + 1, list(path))
            for taxi_id, path in enumerate(paths)
        ],
    )


def test_pickup_zones_connect_long_chains_of_diagonal_cells(spark):
    diagonal = [(37.0005 + step / 1000, -122.0005 - step / 1000) for step in range(150)]
    pickups = (diagonal[:100] + diagonal[101:]) * 2 + [diagonal[100]]
    zones_df = pickup_zones(
        create_trips_from_paths(spark, [(point, TOWN) for point in pickups])
    )
    expected = [
        (*cell(diagonal[0], 1000), 100, 200),
        (*cell(diagonal[101], 1000), 49, 98),
    ]
    assert_rows_equal(zones_df.drop("cell_y", "cell_x", "pickups").distinct(), expected)


@pytest.mark.parametrize(
    "moves",
    [
        [(0, 1), (0, 1), (0, 2), (1, 0), (2, 3), (4, 4), (5, 6), (6, 5), (7, 5)],
        [(0, target) for target in range(1, 40)],
        [(0, 0)],
    ],
    ids=["dead end, trap and cycle", "star", "one cell"],
)
def test_flow_rank_matches_stationary_distribution(spark, moves):
    num_nodes = 1 + max(map(max, moves))
    points = [(37.005 + i / 100, -122.005) for i in range(num_nodes)]
    flows = np.zeros((num_nodes, num_nodes))
    np.add.at(flows, tuple(zip(*moves)), 1)
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in flows
        ]
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    ranked = sorted(
        cell_flow_rank(
            create_trips_from_paths(spark, [(points[a], points[b]) for a, b in moves])
        ).collect()
    )
    assert [row[2:4] for row in ranked] == list(
        zip(flows.sum(axis=1), flows.sum(axis=0))
    )
    assert [row.score for row in ranked] == pytest.approx(expected, rel=5e-5)


def test_districts_are_connected_and_no_merge_improves_modularity(spark, data_dir):
    outlier_paths = [
        [(60.0, -150.0), (60.5, -150.0)],
        [(70.0, -150.0)] * 2,
        [TOWN, (45.0, -110.0), AIRPORT],
    ]
    paths = [
        row.stops
        for row in datasets.load_trips_with_stops(spark, data_dir)
        .select("stops")
        .collect()
    ] + outlier_paths
    weights = Counter()
    for a, b in (
        leg for path in paths for leg in pairwise(map(cell, path)) if leg[0] != leg[1]
    ):
        weights.update([(a, b), (b, a)])

    def score_communities(get_label):
        """Return the modularity and the maximum gain from merging two communities."""
        pair_share, degree_share = Counter(), Counter()
        for (a, b), weight in weights.items():
            pair_share[get_label(a), get_label(b)] += weight / weights.total()
            degree_share[get_label(a)] += weight / weights.total()
        gains = [
            2 * (share - degree_share[a] * degree_share[b])
            for (a, b), share in pair_share.items()
            if a != b
        ]
        return sum(pair_share[d, d] - degree_share[d] ** 2 for d in degree_share), max(
            gains
        )

    trips_df = create_trips_from_paths(spark, paths)
    rows = flow_districts(trips_df).collect()
    district_by_cell = {(row.cell_y, row.cell_x): row.district for row in rows}
    assert {row[:2]: row.moves for row in rows} == Counter(
        a for a, _ in weights.elements()
    )
    modularity, best_gain = score_communities(district_by_cell.get)
    assert (
        best_gain < 1e-12
        and modularity > score_communities(lambda c: (c[0] // 5, c[1] // 5))[0]
    )

    district_neighbors = defaultdict(set)
    for a, b in (
        edge
        for edge in weights
        if district_by_cell[edge[0]] == district_by_cell[edge[1]]
    ):
        district_neighbors[a].add(b)
    visited = set({label: node for node, label in district_by_cell.items()}.values())
    while (
        frontier := set().union(*(district_neighbors[node] for node in visited))
        - visited
    ):
        visited |= frontier
    assert visited == district_by_cell.keys()
    assert_rows_equal(flow_districts(trips_df.repartition(3)), rows)


def test_road_distances_follow_rotated_street_grid(spark):
    def grid_position(along, across):
        rotated = complex(along, across) * np.exp(1j * np.radians(30)) * 0.3
        return offset_position(TOWN, rotated.real, rotated.imag)

    streets = [((a, b), (a + 1, b)) for a in range(6) for b in range(7)]
    streets += [(start[::-1], end[::-1]) for start, end in streets]
    rng = random.Random(0)
    off_grid_moves = [((a, a), (a + rng.random(), a + rng.random())) for a in range(6)]
    moves = streets * 3 + off_grid_moves
    rows = [
        segment("EE", 0, taxi_id, grid_position(*a), grid_position(*b))
        for taxi_id, (a, b) in enumerate(moves)
    ]
    roads = infer_roads(clean_tracks(create_feed_df(spark, rows)))

    paths = [
        [grid_position(1, 1), grid_position(4, 1)],
        [
            grid_position(1, 1),
            grid_position(4, 3),
            grid_position(4, 3),
            grid_position(3, 5),
        ],
        [AIRPORT, offset_position(AIRPORT, 0.3, 0.4)],
    ]
    distances = sorted(
        road_distances(create_trips_from_paths(spark, paths), roads).collect()
    )
    assert [row.road_km for row in distances] == pytest.approx(
        [0.9, 2.4, 0.5], rel=0.01
    )
    assert [row.matched_legs > 0 for row in distances] == [True, True, False]


def test_map_matching_follows_turns_and_curves_on_connected_roads_only(spark):
    def position(north, east):
        return offset_position(TOWN, north, east)

    hairpin = [position(0, 0), position(1, 0), position(1, 0.4), position(0, 0.4)]
    radius = 5 / np.pi
    angles = np.linspace(0, np.pi, 40)
    curve = [
        position(5 + radius * np.sin(angle), radius * np.cos(angle)) for angle in angles
    ]
    highway = [position(-3, 0), position(-3, 3), position(-6, 3)]
    isolated_road = [position(20, 0), position(20.5, 0)]
    moves = [
        move
        for road in (hairpin, curve, highway, isolated_road)
        for move in pairwise(road)
    ]
    rows = [
        segment("EE", 0, taxi_id, a, b, 3 * MINUTE)
        for taxi_id, (a, b) in enumerate(moves * 3)
    ]
    roads = infer_roads(clean_tracks(create_feed_df(spark, rows)))

    legs = [[road[0], road[-1]] for road in (hairpin, curve, highway)] + [
        [hairpin[0], isolated_road[0]]
    ]
    distances = sorted(
        road_distances(create_trips_from_paths(spark, legs), roads).collect()
    )
    assert [row.road_km for row in distances] == pytest.approx(
        [2.4, 5, 6, 20], abs=0.05
    )
    assert [row.matched_legs for row in distances] == [1, 1, 1, 0]


def test_map_matching_recovers_distance_lost_to_downsampling(spark, data_dir):
    trips_df = datasets.load_trips_with_stops(spark, data_dir).filter(
        "stop_count BETWEEN 5 AND 40 AND distance_km < 8"
    )
    sampled_stops = F.filter(
        "stops", lambda _, i: (i % 2 == 0) | (i == F.col("stop_count") - 1)
    )
    roads = infer_roads(datasets.tracks(spark, data_dir))
    full, downsampled = (
        road_distances(df, roads).agg(F.sum("straight_km"), F.sum("road_km")).first()
        for df in (trips_df, trips_df.withColumn("stops", sampled_stops))
    )
    # Straight-line distance depends on the GPS sampling rate; the true distance does not.
    assert downsampled[0] < full[0] < full[1]
    assert abs(full[1] - downsampled[1]) < 0.75 * (full[0] - downsampled[0])
