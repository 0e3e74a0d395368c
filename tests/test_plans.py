"""Tests for the correctness, skew handling and physical plans of the distributed operators."""

import heapq
import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cabtrail import datasets
from cabtrail.jobs import airport_revenue
from cabtrail.jobs.queries import segment_table_airport_revenue
from cabtrail.operators.trips import reconstruct_trips
from cabtrail.plans import ordered
from cabtrail.plans.cell_graphs import shortest_path_costs, node_cell, node_id
from cabtrail.plans.chains import find_chain_heads
from cabtrail.plans.frames import alias_columns, prefix_columns, literal_table
from cabtrail.plans.joins import (
    BLOCK,
    MAX_BROADCAST_ROWS_SETTING,
    USE_COUNT,
    Axis,
    Candidates,
    join_counted,
    join_lookup,
    stage_lookup_table,
    with_blocks,
)
from cabtrail.plans.medians import exact_medians
from cabtrail.plans.scratch import CHECKPOINT_SETTING, get_checkpoint_dir
from cabtrail.reports.queries import top_airport_taxis
from cabtrail.session import overriding
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import generate_segments, create_segments_df


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scan_matches_sequential_scan_per_group(spark, any_slicing):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {i % 40}"]),
            i,
            i if rng.random() < 0.02 else None,
        )
        for i in range(3000)
    ]
    groups = ordered.OrderedGroups.of(
        literal_table(spark, rows, "k string, at int, v int"), ["k"], ["at"]
    )
    folds = (
        ordered.sum_before,
        ordered.group_sum,
        ordered.last_before,
        ordered.first_after,
    )
    scanned_df = groups.scan(**{fold.__name__: fold("v") for fold in folds})

    values = [(k, v) for k, _, v in rows if v is not None]
    expected = []
    for key, i, value in rows:
        group_values = [v for k, v in values if k == key]
        preceding = [v for v in group_values if v < i]
        following = [v for v in group_values if v > i]
        aggregates = (
            sum(preceding),
            sum(group_values) if group_values else None,
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, i, value, *aggregates))
    assert_rows_equal(scanned_df.drop(ordered.SLICE), expected)


@pytest.mark.parametrize(
    "order", ["id", "if(id % 3 = 0, 0, id)"], ids=["one key", "one row copied"]
)
def test_slice_size_is_bounded_under_key_skew(spark, order):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k", f"{order} AS at"
    )
    groups = ordered.OrderedGroups.of(skewed_df, ["k"], ["at"], copies="copies")
    sizes_df = groups.rows.groupBy("k", ordered.SLICE).agg(
        *alias_columns(rows="count(*)", input="sum(copies)")
    )
    max_slice_rows, total_rows = sizes_df.agg(F.max("rows"), F.sum("input")).first()
    assert total_rows == 900_000 and max_slice_rows < 60_000


def test_medians_are_exact(spark, any_slicing):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(50)) for _ in range(size)]
        for size in (1, 2, 3, 4, 900, 901)
    }
    groups[0] = [0.0] * 500 + [1.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_medians(
        literal_table(spark, rows, "k int, v double"), ["k"], "v"
    )
    expected = [
        (k, len(v), statistics.median(v), statistics.median_low(v))
        for k, v in groups.items()
    ]
    assert_rows_equal(medians_df, expected)


def test_find_chain_heads_handles_any_chain_length(spark):
    ids = random.Random(0).sample(range(-5000, 5000), 700)
    chains = [ids[:1], ids[1:3], ids[3:8], ids[8:]]
    nodes = [pair for chain in chains for pair in zip(chain, [None, *chain])]
    expected = [
        (node, chain[0], depth) for chain in chains for depth, node in enumerate(chain)
    ]
    assert_rows_equal(
        find_chain_heads(literal_table(spark, nodes, "node bigint, previous bigint")),
        expected,
    )


def test_shortest_paths_match_dijkstra_across_tiles(spark):
    rng = random.Random(0)
    cells = [(y, x) for y in range(-60, 61, 20) for x in range(-60, 61, 20)]
    edges = [
        (*rng.choice(cells), *rng.choice(cells), rng.randrange(100)) for _ in range(110)
    ]
    adjacency = defaultdict(list)
    for y, x, to_y, to_x, cost in edges:
        adjacency[y, x].append((cost, (to_y, to_x)))
    min_costs, frontier = {}, [(0, edges[0][:2])]
    while frontier:
        total, node = heapq.heappop(frontier)
        if node not in min_costs:
            min_costs[node] = total
            for cost, neighbor in adjacency[node]:
                heapq.heappush(frontier, (total + cost, neighbor))

    edges_df = literal_table(
        spark, edges, "y int, x int, to_y int, to_x int, cost bigint"
    )
    edges_df = edges_df.select(
        "cost", *alias_columns(source=node_id("y", "x"), target=node_id("to_y", "to_x"))
    )
    seed_df = spark.range(1).select(
        *alias_columns(node=node_id(*map(F.lit, edges[0][:2])), total="id")
    )
    costs_df = shortest_path_costs(seed_df, edges_df).select(
        *node_cell("node"), "total"
    )
    assert len(min_costs) > 20
    assert_rows_equal(costs_df, [(*cell, total) for cell, total in min_costs.items()])


def test_range_join_matches_each_pair_once_in_skewed_block(spark):
    points = [(n, -3.0 if n % 3 else n / 7 - 20, float(n % 11)) for n in range(300)]
    points_df = literal_table(spark, points, "n int, a double, b double")
    axes = [Axis("a", 0, 2), Axis("b", 4, 4)]
    candidates = Candidates(
        prefix_columns(with_blocks(points_df, axes, axes[1:]), "other"), ["other_n"], 10
    )
    joined_df = candidates.meet_all(with_blocks(points_df, axes, axes[:1]))
    matches_df = joined_df.filter(
        "other_a - a BETWEEN 0 AND 2 AND abs(other_b - b) <= 4"
    ).select("n", "other_n")

    expected = [
        (n, m)
        for n, a, b in points
        for m, c, d in points
        if 0 <= c - a <= 2 and abs(d - b) <= 4
    ]
    assert_rows_equal(matches_df, expected)
    assert (
        candidates.rows.groupBy(BLOCK, "_part").count().agg(F.max("count")).first()[0]
        < 30
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    settings = {
        MAX_BROADCAST_ROWS_SETTING: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overriding(spark, settings):
        assert "Broadcast" in get_executed_plan(
            spark.range(99).join(stage_lookup_table(spark.range(10)), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            spark.range(99).join(stage_lookup_table(spark.range(11)), "id")
        )


def test_salted_joins_distribute_hot_key_and_preserve_rows(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS k"
    )
    lookup_df = (
        skewed_df.filter("k < 4000")
        .groupBy("k")
        .agg(F.count("*").alias(USE_COUNT), F.max("id").alias("v"))
    )
    settings = {
        MAX_BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        expected = skewed_df.join(lookup_df, "k", "left").select("id", "v").collect()
        for join in (join_lookup, join_counted):
            joined_df = join(skewed_df, lookup_df, ["k"], ["id"], "left")
            actual = joined_df.select("id", "v", F.spark_partition_id()).collect()
            assert_rows_equal([row[:2] for row in actual], expected)
            assert max(Counter(row[2] for row in actual).values()) < 30_000 / 4


def test_cluster_requires_shared_checkpoint_dir():
    def make_stub_session(settings):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert (
        get_checkpoint_dir(make_stub_session({CHECKPOINT_SETTING: "hdfs:///scratch/"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session({}))
    # The stub session has no reader, so the jobs must fail before reading any input.
    for job in (airport_revenue.run, airport_revenue.build_trip_files):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            job(make_stub_session({}), "segments", "output")


def test_only_skewed_taxi_ids_incur_slicing_overhead(spark, monkeypatch):
    rows = generate_segments(1200)
    checkpointed_dfs = []
    segments_df = create_segments_df(spark, rows)
    original_checkpoint = type(segments_df).checkpoint
    monkeypatch.setattr(
        type(segments_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    with overriding(spark, {ordered.MIN_SLICE_ROWS_SETTING: 200}):
        trips_df = reconstruct_trips(segments_df, "stops").drop("num_stops")

    union_lines = get_executed_plan(trips_df).split("Union\n")[1].splitlines()
    unskewed_plan = "\n".join(
        takewhile(lambda line: line.lstrip().startswith(":"), union_lines)
    )
    assert unskewed_plan.count("Exchange") == 1 and "ExistingRDD" not in unskewed_plan
    assert "collect_list" in unskewed_plan and checkpointed_dfs
    assert all(
        "stops" not in df.columns and df.filter("taxi_id != 0").isEmpty()
        for df in checkpointed_dfs
    )
    assert sorted(trips_df.collect()) == sorted(brute_force.trips(rows))


def test_segment_revenue_plan_has_two_shuffles_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(segment_table_airport_revenue(spark, data_dir))
    assert plan.count("Exchange") == 2
    assert not any(
        token in plan for token in ("Python", "Arrow", "collect_list", "received_at")
    )


def test_top_airport_taxis_applies_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(top_airport_taxis(spark, data_dir)),
    )


def test_reports_prune_stops_before_shuffle(spark, data_dir):
    plan = get_executed_plan(
        datasets.trips(spark, data_dir).groupBy("ride_date").sum("fare")
    )
    assert "stops" not in plan[: plan.rindex("Exchange")]


def test_segment_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: []" not in get_executed_plan(
        datasets.load_valid_segments(spark, data_dir)
    )
