"""Shortest paths and connected components on graphs whose nodes are map cells.

Propagating values one edge per Spark job would take as many jobs as a path has edges. Instead, the
map is partitioned into square tiles of bounded size, and each task relaxes its tiles to
convergence. Only updates that cross a tile boundary require another iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import stage_with_metrics
from cabtrail.plans.workers import shipped

_TILE_BITS = 6
_UNREACHED = np.iinfo(np.int64).max


def node_id(y: Column | str, x: Column | str) -> Column:
    """Encode cell coordinates as a ``bigint`` node ID that sorts by ``y``, then ``x``."""
    y, x = (F.expr(coord) if isinstance(coord, str) else coord for coord in (y, x))
    return F.shiftleft(y.cast("bigint"), 32) + x + (1 << 31)


def node_cell(node: str, prefix: str = "cell") -> list[Column]:
    """Decode a node ID into the cell coordinate columns ``<prefix>_y`` and ``<prefix>_x``."""
    return [
        F.expr(f"CAST(shiftright({node}, 32) AS int) AS {prefix}_y"),
        F.expr(f"CAST(({node} & {(1 << 32) - 1}) - {1 << 31} AS int) AS {prefix}_x"),
    ]


def _tile(node: str) -> Column:
    offset_mask = (1 << _TILE_BITS) - 1
    return F.col(node).bitwiseAND(~(offset_mask << 32 | offset_mask)).alias("tile")


@shipped
def _relax_tile(tile: tuple, known: pa.Table, links: pa.Table) -> pa.Table:
    """Relax the edges originating in a tile and return the minimum costs from ``known`` nodes."""
    id_arrays = [
        known["node"].to_numpy(),
        links["source"].to_numpy(),
        links["target"].to_numpy(),
    ]
    nodes = np.unique(np.concatenate(id_arrays))
    seeds, source, target = (np.searchsorted(nodes, ids) for ids in id_arrays)
    cost = links["cost"].to_numpy()
    total = np.full(len(nodes), _UNREACHED)
    total[seeds] = known["total"].to_numpy()

    changed = total < _UNREACHED
    while changed.any():
        prev_total = total.copy()
        is_active = changed[source]
        np.minimum.at(
            total, target[is_active], prev_total[source[is_active]] + cost[is_active]
        )
        changed = total < prev_total
    reached = total < _UNREACHED
    tile_ids = np.full(reached.sum(), tile[0].as_py(), dtype=np.int64)
    return pa.table(
        {"node": nodes[reached], "total": total[reached], "found_in": tile_ids}
    )


def shortest_path_costs(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``total`` (seed cost plus edge costs) for each reachable ``node``.

    ``seeds`` has ``node`` and ``total``. ``links`` has ``source``, ``target`` and a non-negative
    ``cost``, and is read once per iteration. All five columns are ``bigint``.
    """
    links_by_tile = links.select("source", "target", "cost", _tile("source")).groupBy(
        "tile"
    )
    costs = seeds
    while True:
        costs_by_tile = costs.select("node", "total", _tile("node")).groupBy("tile")
        candidates = costs_by_tile.cogroup(links_by_tile).applyInArrow(
            _relax_tile, "node bigint, total bigint, found_in bigint"
        )
        own_tile_cost = F.min(
            F.when(F.col("found_in") == _tile("node"), F.col("total"))
        )
        min_costs = candidates.groupBy("node").agg(
            *alias_columns(total="min(total)", at_home=own_tile_cost)
        )
        costs, metrics = stage_with_metrics(
            min_costs, crossed="count_if(NOT at_home <=> total)"
        )
        if not metrics["crossed"]:
            return costs.drop("at_home")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the lowest node ID in its connected component.

    ``links`` must contain each edge in both directions.
    """
    seeds = nodes.selectExpr("node", "node AS total")
    zero_cost_links = links.selectExpr("source", "target", "0L AS cost")
    return shortest_path_costs(seeds, zero_cost_links).withColumnRenamed(
        "total", "component"
    )
