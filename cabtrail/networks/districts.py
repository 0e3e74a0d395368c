"""Detect dispatch districts that contain most taxi movement by greedily optimizing modularity.

The map is partitioned into square tiles with a bounded number of cells, and each tile is clustered
with the Louvain method. The connected components of those communities are then merged globally in
batches until no merge improves modularity. Every step is deterministic and never lowers modularity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import cell
from cabtrail.functions.paths import explode_stops
from cabtrail.plans.cell_graphs import connected_components, node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.plans.workers import shipped

# The tile side is a multiple of the block side. Blocks are the baseline: a tile's clustering never
# has lower modularity than grouping its cells by block.
_BLOCK_SIDE = 5
_TILE_SIDE = 50


def build_cell_edges(trips: DataFrame) -> DataFrame:
    """Build a symmetric edge list where ``weight`` counts the moves between two distinct cells."""
    endpoints = alias_columns(
        a=node_id(*cell(F.col("stop"))), b=node_id(*cell(F.col("next")))
    )
    moves = trips.select(explode_stops(F.col("stops"))).select(*endpoints)
    return (
        moves.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (source, target)")
        .groupBy("source", "target")
        .agg(*alias_columns(weight="count(*)"))
    )


def _louvain_local_moves(
    modularity_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Move each node to the community with the highest modularity gain until convergence."""
    modularity_matrix = modularity_matrix - np.diag(modularity_matrix.diagonal())
    labels = labels.copy()
    moved = True
    while moved:
        moved = False
        for node, row in enumerate(modularity_matrix):
            gains = np.bincount(labels, row)
            if gains.max() > gains[labels[node]] + 1e-12:
                labels[node], moved = gains.argmax(), True
    return np.unique(labels, return_inverse=True)[1]


def _louvain(modularity_matrix: np.ndarray) -> np.ndarray:
    """Return community labels from recursive Louvain, refining each level with local moves."""
    labels = _louvain_local_moves(modularity_matrix, np.arange(len(modularity_matrix)))
    if labels.max() + 1 == len(modularity_matrix):
        return labels
    membership = np.eye(labels.max() + 1)[labels]
    return _louvain_local_moves(
        modularity_matrix,
        _louvain(membership.T @ modularity_matrix @ membership)[labels],
    )


@shipped
def _cluster_tile(links: pa.Table) -> pa.Table:
    """Cluster one tile, given all edges of its cells, and return the intra-community edges."""
    source, target, share = (
        links[name].to_numpy() for name in ("source", "target", "share")
    )
    nodes, first_idx, row = np.unique(source, return_index=True, return_inverse=True)
    weighted_degree = np.bincount(row, share)
    in_tile_idx = np.flatnonzero(np.isin(target, nodes))
    row = row[in_tile_idx]
    column = np.searchsorted(nodes, target[in_tile_idx])
    modularity_matrix = -np.outer(weighted_degree, weighted_degree)
    modularity_matrix[row, column] += share[in_tile_idx]

    blocks = links["block"].to_numpy()[first_idx]
    best_labels = max(
        _louvain(modularity_matrix),
        blocks,
        key=lambda labels: modularity_matrix[labels[:, None] == labels].sum(),
    )
    return links.select(["source", "target"]).take(
        in_tile_idx[best_labels[row] == best_labels[column]]
    )


def _local_districts(links: DataFrame, total_weight: int) -> DataFrame:
    """Return each ``node`` with its ``moves`` and initial ``district`` from per-tile clustering."""

    def grid_id(side: int) -> Column:
        return node_id(f"floor(cell_y / {side})", f"floor(cell_x / {side})")

    grid_columns = alias_columns(block=grid_id(_BLOCK_SIDE), tile=grid_id(_TILE_SIDE))
    tiled_links = links.select("*", *node_cell("source")).select(
        "source",
        "target",
        (F.col("weight") / total_weight).alias("share"),
        *grid_columns,
    )
    community_links = tiled_links.groupBy("tile").applyInArrow(
        _cluster_tile, "source bigint, target bigint"
    )
    cells = links.groupBy(F.col("source").alias("node")).agg(
        *alias_columns(moves="sum(weight)")
    )
    components = connected_components(cells, stage(community_links))
    return cells.join(components.withColumnRenamed("component", "district"), "node")


def _best_merge_partners(
    links: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return the best merge ``partner`` for each ``district`` with a positive modularity gain."""
    with_sizes = assignments.join(
        assignments.groupBy("district").agg(*alias_columns(size="sum(moves)")),
        "district",
    )
    district_lookup = with_sizes.select(
        "node", "district", (F.col("size") / total_weight).alias("size")
    )
    merge_gains = (
        links.join(district_lookup.toDF("source", "district", "size"), "source")
        .join(district_lookup.toDF("target", "partner", "partner_size"), "target")
        .filter("district != partner")
        .groupBy("district", "size", "partner", "partner_size")
        .agg(*alias_columns(gain=f"sum(weight) / {total_weight} - size * partner_size"))
    )
    best_expr = "min(struct(-gain AS loss, partner, gain, partner_size))"
    best_partners = (
        merge_gains.filter("gain > 0")
        .groupBy("district", "size")
        .agg(*alias_columns(best=best_expr))
    )
    return best_partners.select(
        "district", "size", "best.partner", "best.gain", "best.partner_size"
    )


def _resolve_merges(best_partners: DataFrame) -> DataFrame:
    """Return the ``merged`` label for each district that merges in this iteration.

    Mutual best partners merge as a pair. Other districts whose best partner is in that pair are
    ranked by gain per unit size, descending. Each is accepted only if its gain would remain
    positive after all higher-ranked candidates had merged.
    """
    reversed_pairs = best_partners.selectExpr(
        "partner AS district", "district AS partner"
    )
    mutual_pairs = best_partners.join(
        reversed_pairs, ["district", "partner"]
    ).selectExpr(
        "district", "least(district, partner) AS merged", "partner_size AS other_size"
    )
    candidates = best_partners.join(mutual_pairs, "district", "left_anti").join(
        mutual_pairs.withColumnRenamed("district", "partner"), "partner"
    )
    window = Window.partitionBy("merged").orderBy(
        F.expr("gain / size").desc(), "district"
    )
    added_size = F.col("other_size") + F.sum("size").over(window) - F.col("size")
    accepted = candidates.withColumn("growth", added_size).filter(
        "gain > size * growth"
    )
    return mutual_pairs.select("district", "merged").union(
        accepted.select("district", "merged")
    )


def flow_districts(trips: DataFrame) -> DataFrame:
    """Return each cell that cleaned trips enter or leave, with its ``moves`` and ``district``."""
    links, link_metrics = stage_with_metrics(
        build_cell_edges(trips), moves="coalesce(sum(weight), 1)"
    )
    assignments = stage(_local_districts(links, link_metrics["moves"]))
    while True:
        best_partners, merge_metrics = stage_with_metrics(
            _best_merge_partners(links, assignments, link_metrics["moves"]),
            any="count(*)",
        )
        if not merge_metrics["any"]:
            return assignments.select(*node_cell("node"), "moves", "district")
        relabelled = assignments.join(
            _resolve_merges(best_partners), "district", "left"
        )
        assignments = stage(
            relabelled.selectExpr("node", "moves", "nvl(merged, district) AS district")
        )
