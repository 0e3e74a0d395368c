"""Tests for routing on synthetic street grids, using Dijkstra's algorithm as a reference."""

import heapq
import math
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from cabtrail.networks.routing import route_lengths
from cabtrail.plans.frames import literal_table


def compute_route_lengths(spark, coords, links, pairs, **options):
    def coord_schema(prefix):
        return f"north double, east double, {prefix}_north double, {prefix}_east double"

    def create_df(rows, schema):
        return literal_table(
            spark, [(*r, *coords[r[0]], *coords[r[1]]) for r in rows], schema
        )

    return route_lengths(
        create_df(pairs, f"origin bigint, goal bigint, {coord_schema('goal')}"),
        create_df(
            links,
            f"source bigint, target bigint, km double, cost double, {coord_schema('target')}",
        ),
        **options,
    )


def build_grid_network(grid_size, block_km):
    coords = [
        (y * block_km, x * block_km) for y, x in product(range(grid_size), repeat=2)
    ]
    edges = [(node, node + 1) for node in range(grid_size**2) if (node + 1) % grid_size]
    edges += [(node, node + grid_size) for node in range(grid_size**2 - grid_size)]
    return coords, edges + [edge[::-1] for edge in edges]


def reference_route_lengths(links, origin):
    adjacency = defaultdict(list)
    lengths = {}
    frontier = [(0.0, 0.0, origin)]
    for source, *link in links:
        adjacency[source].append(link)
    while frontier:
        cost, km, node = heapq.heappop(frontier)
        if node not in lengths:
            lengths[node] = km
            for target, link_km, link_cost in adjacency[node]:
                heapq.heappush(frontier, (cost + link_cost, km + link_km, target))
    return lengths


def test_finds_lowest_cost_routes_with_one_way_streets_dead_ends_and_disconnected_nodes(
    spark,
):
    rng = random.Random(0)
    coords, edges = build_grid_network(20, 0.4)
    coords += [(1.0, 1.0), (1.1, 1.0), (90.0, 90.0)]
    edges = [edge for edge in edges if rng.random() < 0.65] + [(400, 401)]
    lengths = [math.dist(coords[a], coords[b]) for a, b in edges]
    links = [(*edge, km, km * rng.uniform(1, 3)) for edge, km in zip(edges, lengths)]
    origins = [*rng.sample(range(400), 150), 400, 401, 402]
    pairs = list(product(origins, [*rng.sample(range(400), 5), 400, 401, 402]))
    expected = {origin: reference_route_lengths(links, origin) for origin in origins}

    rows = compute_route_lengths(
        spark, coords, links, pairs, keep_unrouted=True
    ).collect()
    assert len(rows) == len(pairs)
    assert {(a, b): km for a, b, km in rows} == pytest.approx(
        {(a, b): expected[a].get(b) for a, b in pairs}
    )


def test_searches_in_skewed_tile_are_distributed_across_tasks(spark):
    coords, edges = build_grid_network(80, 0.02)
    links = [(*edge, 0.02, 0.02) for edge in edges]
    pairs = [(node, node + 81) for node in range(len(coords) - 81) if (node + 1) % 80]
    routes_df = compute_route_lengths(spark, coords, links, pairs)

    assert [row.km for row in routes_df.collect()] == pytest.approx([0.04] * len(pairs))
    counts_by_task = routes_df.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in counts_by_task) < 0.6 * len(pairs)
