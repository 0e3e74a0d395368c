"""Compute shortest driving times from the airport using observed taxi segments."""

from pyspark.sql import DataFrame

from cabtrail.functions.geo import at_airport, cell, point
from cabtrail.plans.cell_graphs import shortest_path_costs, node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.medians import exact_medians
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules


def airport_travel_times(
    tracks: DataFrame, min_segments: int = 2, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the minimum ``travel_ms`` to every cell reachable from the airport's cells.

    A directed edge connects two cells if at least ``min_segments`` clean segments lead from one to
    the other. Its cost is the lower median of their durations.
    """
    segment_cols = alias_columns(
        source=node_id(*cell(point("start"))),
        target=node_id(*cell(point("end"))),
        ms="end_ms - start_ms",
        from_airport=at_airport(point("start"), rules),
    )
    segments = checkpoint(
        tracks.filter("NOT speeding")
        .select(*segment_cols)
        .filter("source != target OR from_airport")
    )
    median_durations = exact_medians(
        segments.filter("source != target"), ["source", "target"], "ms"
    )
    edges = median_durations.filter(f"members >= {min_segments}").withColumnRenamed(
        "lower_median", "cost"
    )
    seeds = (
        segments.filter("from_airport")
        .selectExpr("source AS node", "0L AS total")
        .distinct()
    )
    return shortest_path_costs(seeds, checkpoint(edges)).select(
        *node_cell("node"), *alias_columns(travel_ms="total")
    )
