"""Compute least-cost routes between many pairs of nodes in a road network.

A route's cost is at least its length, so a route whose cost is within a given radius stays within
that radius of its origin. Pairs are therefore partitioned by the map tile of their origin, and each
group receives only the edges of that tile and its eight neighbours. The few pairs that need a longer
route are retried with a larger radius until a route is found or all reachable edges are exhausted.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import stage_lookup_table
from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.plans.workers import shipped
from cabtrail.session import get_shuffle_partitions

_FIRST_REACH_KM, _WIDENING = 2.0, 4
# Each origin needs one search, so the origin count bounds a group's runtime. The pair count bounds
# its memory usage.
_ORIGINS_PER_GROUP = 1000
_PAIRS_PER_GROUP = 200_000
# Smaller groups do not justify the cost of replicating a tile's edges.
_MIN_ORIGINS_PER_GROUP = 50
# Searches run in vectorised batches, sized so that each search can store a label for every node.
_LABELS_AT_ONCE, _SEARCHES_AT_ONCE = 6_000_000, 64
# Increase in the detour threshold per iteration, as a fraction of the median edge cost.
_PACE = 0.45
_TILE = ["tile_north", "tile_east"]


def _connected_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its weakly connected component."""
    parent = np.arange(num_nodes, dtype=source.dtype)
    while len(source):
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        source, target = parent[source], parent[target]
        unmerged = source != target
        source = source[unmerged]
        target = target[unmerged]
    return parent


class _TileGraph:
    """Subgraph around one tile, indexed in node ID order.

    The last index is a sentinel representing all nodes outside the subgraph.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._ids = nodes["node"].to_numpy()
        self._size = len(nodes) + 1
        self._places = [
            np.append(nodes[axis].to_numpy(), np.inf) for axis in ("north", "east")
        ]
        self._degree = np.append(pc.list_value_length(nodes["links"]).to_numpy(), 0)
        self._end = self._degree.cumsum()
        edges = pc.list_flatten(nodes["links"])
        target, self._cost, self._km = (
            pc.struct_field(edges, name).to_numpy() for name in ("target", "cost", "km")
        )
        self._target = self.number(target)
        source = np.arange(self._size, dtype=np.int32).repeat(self._degree)
        self.component = _connected_components(
            self._size, source, self._target.astype(np.int32)
        )
        self._pace = _PACE * np.median(self._cost) if len(edges) else 0.0
        self._at_once = int(
            np.clip(_LABELS_AT_ONCE // self._size, 1, _SEARCHES_AT_ONCE)
        )

    def number(self, ids: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._ids, ids)
        indices[np.append(self._ids, 0)[indices] != ids] = len(self._ids)
        return indices

    def lengths(
        self, origin: np.ndarray, goal: np.ndarray, cost_limit: np.ndarray
    ) -> np.ndarray:
        """Return the km of each pair's least-cost route, or NaN if none is under ``cost_limit``.

        Pairs must be sorted by origin, and pairs with the same origin must have the same limit.
        """
        _, offsets, search_ids = np.unique(
            origin, return_index=True, return_inverse=True
        )
        num_labels = min(len(offsets), self._at_once) * self._size
        best_cost = np.full(num_labels, np.inf)
        km = np.zeros(num_labels)
        route_km = np.empty(len(origin))
        batch_bounds = [*offsets[:: self._at_once], len(origin)]
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            batch_search_ids = search_ids[batch] - search_ids[batch.start]
            visited = self._search(
                batch_search_ids,
                origin[batch],
                goal[batch],
                cost_limit[batch],
                best_cost,
                km,
            )
            goal_labels = batch_search_ids * self._size + goal[batch]
            route_km[batch] = np.where(
                best_cost[goal_labels] < cost_limit[batch], km[goal_labels], np.nan
            )
            for labels in visited:
                best_cost[labels] = np.inf
        return route_km

    def _search(
        self, batch_search_ids, origin, goal, cost_limit, best_cost, km
    ) -> list[np.ndarray]:
        """Run a batch of A* searches, one per origin, towards the bounding box of its goals.

        ``best_cost`` and ``km`` hold one label per (search, node). Returns the updated label indices.
        A node is re-expanded whenever its cost decreases, so ``_pace`` affects only the runtime.
        """
        offsets = np.flatnonzero(np.diff(batch_search_ids, prepend=-1))
        goal_bounds = [
            (
                axis,
                np.minimum.reduceat(axis[goal], offsets),
                np.maximum.reduceat(axis[goal], offsets),
            )
            for axis in self._places
        ]

        def heuristic(search_ids, node):
            squared_distance = 0.0
            for axis, low, high in goal_bounds:
                coord = axis[node]
                squared_distance += (
                    coord
                    - np.minimum(np.maximum(coord, low[search_ids]), high[search_ids])
                ) ** 2
            return np.sqrt(squared_distance)

        goal_labels, cost_limit, search_ids = (
            batch_search_ids * self._size + goal,
            cost_limit[offsets],
            batch_search_ids[offsets],
        )
        direct_km = heuristic(search_ids, origin[offsets])
        frontier = search_ids * self._size + origin[offsets]
        cost, detour, threshold, visited = (
            np.zeros(len(frontier)),
            np.zeros(len(frontier)),
            0.0,
            [frontier],
        )
        best_cost[frontier] = km[frontier] = 0.0
        while len(frontier):
            threshold = max(threshold + self._pace, detour.min())
            ready, deferred = np.flatnonzero(detour <= threshold), np.flatnonzero(
                detour > threshold
            )
            max_detour = (
                np.minimum(
                    np.maximum.reduceat(best_cost[goal_labels], offsets), cost_limit
                )
                - direct_km
            )
            active = frontier[ready]
            active = active[
                (cost[ready] == best_cost[active])
                & (detour[ready] <= max_detour[active // self._size])
            ]
            updated, new_cost = self._leave(active, best_cost, km)
            search_ids = updated // self._size
            new_detour = (
                new_cost
                + heuristic(search_ids, updated - search_ids * self._size)
                - direct_km[search_ids]
            )
            frontier, cost, detour = (
                np.concatenate([old[deferred], new])
                for old, new in (
                    (frontier, updated),
                    (cost, new_cost),
                    (detour, new_detour),
                )
            )
            visited.append(updated)
        return visited

    def _leave(self, labels, best_cost, km) -> tuple[np.ndarray, np.ndarray]:
        """Relax the outgoing edges of ``labels`` and return the improved labels and their costs."""
        node = labels % self._size
        degree = self._degree[node]
        parent = np.arange(len(labels)).repeat(degree)
        edge = np.arange(len(parent)) + (self._end[node] - degree.cumsum())[parent]
        target_labels = (labels - node)[parent] + self._target[edge]
        new_cost = best_cost[labels][parent] + self._cost[edge]
        improved = np.flatnonzero(new_cost < best_cost[target_labels])
        np.minimum.at(best_cost, target_labels[improved], new_cost[improved])
        best = improved[new_cost[improved] == best_cost[target_labels[improved]]]
        target_labels = target_labels[best]
        new_km = km[labels[parent[best]]] + self._km[edge[best]]
        # Break cost ties by writing each candidate's index to km and keeping the write that wins.
        km[target_labels] = best
        selected = km[target_labels] == best
        km[target_labels[selected]] = new_km[selected]
        return target_labels[selected], new_cost[best[selected]]


def _route_group(radius_km: float, pairs: pa.Table, nodes: pa.Table) -> pa.Table:
    graph, pairs = _TileGraph(nodes), pairs.sort_by("origin")
    origin_id, goal_id, north, east, goal_north, goal_east, tile_north, tile_east = (
        pairs[name].to_numpy()
        for name in (
            "origin",
            "goal",
            "north",
            "east",
            "goal_north",
            "goal_east",
            *_TILE,
        )
    )
    origin = graph.number(origin_id)
    goal = graph.number(goal_id)
    # A route is guaranteed optimal if its cost is below the distance to the boundary of the 3x3
    # tile block, or if the origin's connected component does not cross that boundary.
    crosses_boundary = (origin < len(nodes)) & (
        graph.component[origin] == graph.component[-1]
    )
    centre_offset = np.maximum(
        abs(north / radius_km - tile_north - 0.5),
        abs(east / radius_km - tile_east - 0.5),
    )
    cost_limit = np.where(crosses_boundary, (1.5 - centre_offset) * radius_km, np.inf)
    is_candidate = (
        (np.maximum(origin, goal) < len(nodes))
        & (graph.component[origin] == graph.component[goal])
        & (np.hypot(goal_north - north, goal_east - east) < cost_limit)
    )
    km = np.where(origin_id == goal_id, 0.0, np.nan)
    km[is_candidate] = graph.lengths(
        origin[is_candidate], goal[is_candidate], cost_limit[is_candidate]
    )
    result = pairs.drop_columns([*_TILE, "part"])
    result = result.append_column("km", pa.array(km, mask=np.isnan(km)))
    return result.append_column("is_open", pa.array(np.isnan(km) & crosses_boundary))


def _adjacency_lists(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its coordinates and outgoing ``links`` (empty for sink nodes)."""
    endpoint_exprs = "source, north, east, struct(target, cost, km), target, target_north, target_east, NULL"
    return (
        links.selectExpr(f"stack(2, {endpoint_exprs}) AS (node, north, east, link)")
        .groupBy("node")
        .agg(
            *alias_columns(
                north="min(north)",
                east="min(east)",
                links="sort_array(collect_list(link))",
            )
        )
    )


def _route_within_radius(
    pairs: DataFrame, nodes: DataFrame, radius_km: float, origins_per_group: int
) -> DataFrame:
    tile_cols = alias_columns(
        tile_north=f"floor(north / {radius_km}D)",
        tile_east=f"floor(east / {radius_km}D)",
    )
    tiled_pairs = pairs.select("*", *tile_cols)
    num_groups = F.greatest(
        F.approx_count_distinct("origin") / origins_per_group,
        F.count("*") / _PAIRS_PER_GROUP,
    )
    tiles = stage_lookup_table(
        tiled_pairs.groupBy(*_TILE).agg(F.ceil(num_groups).alias("parts"))
    )
    salted_pairs = tiled_pairs.join(tiles, _TILE).withColumn(
        "part", F.expr("pmod(xxhash64(origin), parts)")
    )
    tiled_nodes = nodes.select("*", *tile_cols)
    for axis in _TILE:
        tiled_nodes = tiled_nodes.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    tiled_nodes = tiled_nodes.join(tiles, _TILE).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )

    def route(group_pairs: pa.Table, group_nodes: pa.Table) -> pa.Table:
        return _route_group(radius_km, group_pairs, group_nodes)

    # Groups are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    group_keys = [*_TILE, "part"]
    left, right = (
        df.drop("parts").repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted_pairs, tiled_nodes)
    )
    output_schema = pairs.select(
        "*", *alias_columns(km="double(NULL)", is_open="boolean(NULL)")
    ).schema
    return left.cogroup(right).applyInArrow(shipped(route), output_schema)


def route_lengths(
    pairs: DataFrame, links: DataFrame, keep_unrouted: bool = False
) -> DataFrame:
    """Return the ``km`` of the least-cost route from each ``origin`` to its ``goal``, if any.

    ``pairs`` must be materialised. Each edge in ``links`` has ``source``, ``target``, ``km`` and a
    ``cost`` of at least ``km``. In both tables, ``north`` and ``east`` are the first node's
    coordinates in km; the second node's use the prefix ``goal_`` or ``target_``. Extra columns in
    ``pairs`` are preserved. With ``keep_unrouted``, pairs without a route are kept with null ``km``.
    """
    nodes = stage(_adjacency_lists(links))
    results = []
    origins_per_group = _ORIGINS_PER_GROUP
    for iteration in count():
        routed = _route_within_radius(
            pairs, nodes, _FIRST_REACH_KM * _WIDENING**iteration, origins_per_group
        )
        routed, metrics = stage_with_metrics(routed, open="count_if(is_open)")
        resolved = routed.filter("NOT is_open" if keep_unrouted else "km IS NOT NULL")
        results.append(
            resolved.drop("north", "east", "goal_north", "goal_east", "is_open")
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, results)
        pairs = routed.filter("is_open").drop("km", "is_open")
        # Long routes are rare but slow to compute, so use smaller groups to keep every core busy.
        pairs_per_core = (
            metrics["open"] // pairs.sparkSession.sparkContext.defaultParallelism
        )
        origins_per_group = min(
            max(pairs_per_core, _MIN_ORIGINS_PER_GROUP), _ORIGINS_PER_GROUP
        )
