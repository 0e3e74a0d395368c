"""Cluster pickups into hotspots of arbitrary shape, as candidates for new geofences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import cell, point
from cabtrail.plans.cell_graphs import connected_components, node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import stage_with_metrics

_NEIGHBOURS = [(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1) if y or x]


def pickup_zones(
    trips: DataFrame, min_pickups: int = 2, share_denominator: int = 5000
) -> DataFrame:
    """Return the dense cells (0.001 degrees wide), each with its zone of connected dense cells.

    A cell is dense if it has at least ``min_pickups`` and at least ``1 / share_denominator`` of all
    clean trips' pickups, so there are at most ``share_denominator`` dense cells. Each zone is
    identified by its lowest cell.
    """
    counts = trips.groupBy(*cell(point("from"), per_degree=1000)).agg(
        *alias_columns(pickups="count(*)")
    )
    cells, totals = stage_with_metrics(counts, pickups="coalesce(sum(pickups), 0)")
    dense_cells = cells.filter(
        f"pickups >= {min_pickups} AND pickups * {share_denominator} >= {totals['pickups']}"
    )
    dense_cells = dense_cells.withColumn("node", node_id("cell_y", "cell_x"))

    neighbour_ids = F.array(
        *(node_id(f"cell_y + {y}", f"cell_x + {x}") for y, x in _NEIGHBOURS)
    )
    edges = dense_cells.select(
        *alias_columns(source="node", target=F.explode(neighbour_ids))
    ).join(dense_cells.selectExpr("node AS target"), "target")
    zone_window = Window.partitionBy("component")
    return dense_cells.join(connected_components(dense_cells, edges), "node").select(
        "cell_y",
        "cell_x",
        "pickups",
        *node_cell("component", "zone"),
        *alias_columns(
            zone_cells=F.count("*").over(zone_window),
            zone_pickups=F.sum("pickups").over(zone_window),
        ),
    )
