"""PageRank over map cells: the fleet's stationary distribution under passenger trip flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import cell, point
from cabtrail.plans.cell_graphs import node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import stage, stage_with_metrics

# Teleportation is a step to this virtual node followed by a step to any cell. This keeps the graph
# sparse without changing the cells' relative ranks.
_TELEPORT_NODE = -1
_STEPS_PER_PASS = 8


def _transitions(
    flows: DataFrame, cells: DataFrame, num_cells: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) of each edge from ``source`` to ``target``."""
    trip_edges = flows.join(
        cells.selectExpr("node AS source", "departures"), "source"
    ).select(
        "source",
        "target",
        *alias_columns(chance=F.expr("trips / departures") * damping),
    )
    # The teleport node has a self-loop with probability 0.5 to prevent oscillation.
    teleport_edges = cells.selectExpr(
        f"""stack(3, node, {_TELEPORT_NODE}L, if(departures = 0, 1D, 1D - {damping}D),
                     {_TELEPORT_NODE}L, node, 0.5D / {num_cells},
                     {_TELEPORT_NODE}L, {_TELEPORT_NODE}L, 0.5D / {num_cells})"""
    )
    return trip_edges.union(teleport_edges)


def _step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Apply one power iteration to the rank (``share``) and its next-step delta (``change``)."""
    contributions = transitions.join(ranks, F.expr("source = node"))
    return contributions.groupBy(F.col("target").alias("node")).agg(
        *alias_columns(share="sum(share * chance)", change="sum(change * chance)")
    )


def cell_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return the PageRank ``score`` of each cell where a clean trip begins or ends.

    The random walk follows a departing trip with probability ``damping`` and otherwise teleports to
    a random cell. Iteration stops once the residual bounds every score's relative error by
    ``tolerance``.
    """
    endpoints = alias_columns(
        source=node_id(*cell(point("from"))), target=node_id(*cell(point("to")))
    )
    flows = stage(trips.groupBy(*endpoints).agg(*alias_columns(trips="count(*)")))
    cells, cell_metrics = stage_with_metrics(
        flows.selectExpr(
            "stack(2, source, trips, 0L, target, 0L, trips) AS (node, out, in)"
        )
        .groupBy("node")
        .agg(*alias_columns(departures="sum(out)", arrivals="sum(in)")),
        size="count(*)",
    )
    num_cells = max(cell_metrics["size"], 1)
    transitions = stage(_transitions(flows, cells, num_cells, damping))

    uniform = cells.select(
        "node", *alias_columns(share=F.lit(1 / num_cells), change=F.lit(1 / num_cells))
    )
    first_step = _step(uniform, transitions).selectExpr("node", "0D AS share", "change")
    initial_terms = first_step.union(uniform.selectExpr("node", "share", "-change"))
    ranks = initial_terms.groupBy("node").agg(
        *alias_columns(share="sum(share)", change="sum(change)")
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            ranks = _step(ranks, transitions)
        ranks, rank_metrics = stage_with_metrics(
            ranks,
            residual=f"nvl(max(if(node = {_TELEPORT_NODE}, 0, abs(change))), 0)",
            anywhere=f"nvl(sum(if(node = {_TELEPORT_NODE}, share, 0)), 0)",
        )
        # A score's relative error is at most twice the residual divided by the per-cell teleport mass.
        if (
            2 * rank_metrics["residual"]
            <= tolerance * 0.5 * rank_metrics["anywhere"] / num_cells
        ):
            score = (F.col("share") / (1 - rank_metrics["anywhere"])).alias("score")
            return cells.join(ranks, "node").select(
                *node_cell("node"), "departures", "arrivals", score
            )
