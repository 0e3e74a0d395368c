"""Infer a road network from the fleet's GPS tracks and compute trip distances along it.

Each valid segment is interpolated over a fine grid, creating an edge between consecutive cells.
However, a straight line between two GPS fixes cuts any corner the taxi turned in between. Segments
that follow a road share its bearing, while those that cut a corner have scattered bearings. An edge
is therefore classified as a *road* if its bearing is common nearby; routing penalises other edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import (
    FLAT_KM_PER_LAT,
    FLAT_KM_PER_LON,
    Point,
    between,
    cell,
    distance_km,
    flat_km,
    point,
    to_cartesian_km,
)
from cabtrail.functions.paths import explode_stops
from cabtrail.networks.routing import route_lengths
from cabtrail.operators.fares import calculate_fare
from cabtrail.plans.cell_graphs import node_cell, node_id
from cabtrail.plans.frames import alias_columns, prefix_columns
from cabtrail.plans.joins import USE_COUNT, join_counted, stage_lookup_table
from cabtrail.plans.scratch import stage
from cabtrail.rules import DEFAULT_RULES, Rules

# Cells are about 50 m wide. The interpolation step is short enough not to skip a cell.
CELLS_PER_DEGREE = 2000
_STEP_KM = 0.03
# Bearings are compared within areas about 1 km wide. The minimum step count prevents a single
# short segment from being classified as a road.
_AREAS_PER_DEGREE, _MIN_ROAD_STEPS = 100, 20
# Bearings are in degrees clockwise from north, modulo 180 because roads run in both directions.
_BEARING_STEP = 5
# Cost multipliers for off-road edges and for travelling against the only observed direction.
_OFF_ROAD_COST, _WRONG_WAY_COST = 2.0, 1.1
# Weight of off-road traces, and strength of the regularisation towards the centroid of the traces.
_OFF_ROAD_WEIGHT, _PULL = 0.01, 0.01


def _node(position: Point) -> Column:
    return node_id(*cell(position, per_degree=CELLS_PER_DEGREE))


def _aggregate_traces(tracks: DataFrame, min_share: float) -> DataFrame:
    """Interpolate segments into steps and count them by source cell, target cell and bearing."""
    start, end = point("start"), point("end")
    north, east = flat_km(end, start)
    bearing = F.pmod(
        F.rint(F.degrees(F.atan2(east, north)) / _BEARING_STEP) * _BEARING_STEP, 180
    )
    step_start = between(start, end, F.expr("step / steps"))
    step_end = between(start, end, F.expr("least(step + 1, steps) / steps"))
    traces = (
        tracks.filter("NOT speeding AND distance_km > 0")
        .select(
            "*",
            *alias_columns(
                bearing=bearing.cast("int"), steps=f"ceil(distance_km / {_STEP_KM}D)"
            ),
        )
        .withColumn("step", F.expr("explode(sequence(0, steps))"))
        .groupBy(
            *alias_columns(source=_node(step_start), target=_node(step_end)), "bearing"
        )
        .agg(
            *alias_columns(
                moves="count(*)", lat=F.avg(step_start.lat), lon=F.avg(step_start.lon)
            )
        )
        .select("*", *cell(point(), "area", _AREAS_PER_DEGREE))
    )
    area_window, bearing_window = (
        Window.partitionBy("area_y", "area_x", *keys) for keys in ([], ["bearing"])
    )
    threshold = F.greatest(
        min_share * F.sum("moves").over(area_window), F.lit(_MIN_ROAD_STEPS)
    )
    with_threshold = traces.withColumn("enough", threshold)
    return with_threshold.withColumn(
        "is_road", F.sum("moves").over(bearing_window) >= F.col("enough")
    )


def _estimate_node_positions(traces: DataFrame) -> DataFrame:
    """Fit each cell's node to its trace lines by weighted least squares.

    If the lines intersect, this places the node at the intersection.
    """
    weight = F.col("moves") * F.when(F.col("is_road"), 1.0).otherwise(_OFF_ROAD_WEIGHT)
    y = F.col("lat") * FLAT_KM_PER_LAT
    x = F.col("lon") * FLAT_KM_PER_LON
    normal_y = F.sin(F.radians("bearing"))
    normal_x = -F.cos(F.radians("bearing"))
    offset = normal_y * y + normal_x * x
    terms = {
        "yy": normal_y * normal_y + _PULL,
        "xy": normal_y * normal_x,
        "xx": normal_x * normal_x + _PULL,
        "to_y": normal_y * offset + _PULL * y,
        "to_x": normal_x * offset + _PULL * x,
    }
    sums = (F.sum(weight * term).alias(name) for name, term in terms.items())
    return (
        traces.groupBy(*alias_columns(node="source"))
        .agg(*sums)
        .select(
            "node",
            *alias_columns(
                lat=f"round((xx * to_y - xy * to_x) / (yy * xx - xy * xy) / {FLAT_KM_PER_LAT}D, 6)",
                lon=f"round((yy * to_x - xy * to_y) / (yy * xx - xy * xy) / {FLAT_KM_PER_LON}D, 6)",
            ),
        )
    )


def infer_roads(tracks: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return the directed edges between ``source`` and ``target`` cells observed in clean tracks.

    Each edge has both node positions, ``km``, ``moves`` and an ``is_road`` flag. A road's bearing
    must account for at least ``min_share`` of nearby traffic, so noise is not classified as roads
    as the data grows.
    """
    traces = stage(_aggregate_traces(tracks, min_share))
    nodes = stage(_estimate_node_positions(traces))
    edges = traces.filter("source != target").groupBy("source", "target")
    edges = edges.agg(*alias_columns(moves="sum(moves)", is_road="bool_or(is_road)"))
    for endpoint in ("source", "target"):
        edges = edges.join(
            nodes.toDF(endpoint, f"{endpoint}_lat", f"{endpoint}_lon"), endpoint
        )
    return edges.withColumn("km", distance_km(point("source"), point("target")))


def _project_to_plane(position: Point, prefix: str, rules: Rules) -> list[Column]:
    north, east, _ = to_cartesian_km(position, rules)
    return [north.alias(f"{prefix}north"), east.alias(f"{prefix}east")]


def _node_neighbourhoods(roads: DataFrame) -> DataFrame:
    """Replicate each ``node`` and its position to its own ``cell`` and the eight adjacent cells."""
    endpoint_cols = "source, source_lat, source_lon, target, target_lat, target_lon"
    nodes = roads.selectExpr(
        f"stack(2, {endpoint_cols}) AS (node, lat, lon)"
    ).distinct()
    expanded = nodes.select("*", *node_cell("node"))
    for offset_col in ("dy", "dx"):
        expanded = expanded.withColumn(offset_col, F.expr("explode(array(-1, 0, 1))"))
    neighbour_cols = alias_columns(
        cell=node_id("cell_y + dy", "cell_x + dx"), apart="dy * dy + dx * dx"
    )
    return expanded.select(*nodes.columns, *neighbour_cols)


def _routable_edges(
    roads: DataFrame, neighbourhoods: DataFrame, rules: Rules
) -> DataFrame:
    """Return the edges available for routing, deduplicated by keeping the lowest ``cost``.

    In addition to the observed edges and their reverses, nodes in adjacent cells are connected by
    off-road edges, because GPS noise spreads one street over neighbouring cells.
    """
    endpoint_cols = [
        f"{end}{suffix}"
        for end in ("source", "target")
        for suffix in ("", "_lat", "_lon")
    ]
    observed_edges = roads.select(
        *endpoint_cols, *alias_columns(rate=f"if(is_road, 1, {_OFF_ROAD_COST}D)")
    )
    reverse_edges = observed_edges.select(
        *endpoint_cols[3:], *endpoint_cols[:3], F.col("rate") * _WRONG_WAY_COST
    )
    nodes = (
        neighbourhoods.filter("apart = 0")
        .select("node", "lat", "lon")
        .toDF(*endpoint_cols[:3])
    )
    neighbour_edges = nodes.join(
        neighbourhoods.filter("apart > 0"), F.expr("source = cell")
    ).select(*endpoint_cols[:3], "node", "lat", "lon", F.lit(_OFF_ROAD_COST))
    km = distance_km(point("source"), point("target"))
    return (
        observed_edges.union(reverse_edges)
        .union(neighbour_edges)
        .groupBy(*endpoint_cols)
        .agg(*alias_columns(rate="min(rate)"))
        .select(
            "source",
            "target",
            *alias_columns(km=km, cost=km * F.col("rate")),
            *_project_to_plane(point("source"), "", rules),
            *_project_to_plane(point("target"), "target_", rules),
        )
    )


def road_distances(
    trips: DataFrame, roads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each clean trip's distance and fare, both along ``roads`` and along straight legs.

    Each distinct pair of leg start and end cells is routed once, with no limit on turns. A leg is
    *matched* if a route exists. Its length then increases by the route's excess over the straight
    line between the route's endpoints. Unmatched legs keep their straight-line length.
    """
    stop = F.col("stop")
    next_stop = F.col("next")
    cell_keys = ["from_cell", "to_cell"]
    legs = stage(
        trips.select("ride_id", explode_stops(F.col("stops")))
        .filter(next_stop.isNotNull())
        .select(
            "ride_id",
            *alias_columns(
                from_cell=_node(stop),
                to_cell=_node(next_stop),
                km=distance_km(stop, next_stop),
            ),
        )
    )
    neighbourhoods = stage(_node_neighbourhoods(roads))
    nearest = neighbourhoods.groupBy("cell").agg(
        *alias_columns(nearest="min(struct(apart, node, lat, lon))")
    )
    node_lookup = stage_lookup_table(
        nearest.select("cell", "nearest.node", "nearest.lat", "nearest.lon")
    )
    coords = _project_to_plane(point("from"), "", rules) + _project_to_plane(
        point("to"), "goal_", rules
    )
    direct_km = distance_km(point("from"), point("to"))
    pairs = stage(
        legs.groupBy(*cell_keys)
        .agg(F.count("*").alias(USE_COUNT))
        .join(prefix_columns(node_lookup, "from"), "from_cell", "left")
        .join(prefix_columns(node_lookup, "to"), "to_cell", "left")
        .select(
            *cell_keys,
            USE_COUNT,
            *alias_columns(origin="from_node", goal="to_node", direct=direct_km),
            *coords,
        )
    )
    on_network = F.expr("origin IS NOT NULL AND goal IS NOT NULL")
    edges = _routable_edges(roads, neighbourhoods, rules)
    routes = route_lengths(pairs.filter(on_network), edges, keep_unrouted=True)
    # Keep unrouted pairs in the lookup table, since they can also be hot keys in the join.
    detours = routes.unionByName(
        pairs.filter(~on_network), allowMissingColumns=True
    ).select(
        *cell_keys,
        USE_COUNT,
        *alias_columns(extra_km="if(km < direct, 0D, km - direct)"),
    )
    totals = (
        join_counted(legs, detours, cell_keys, ["ride_id"], "left")
        .groupBy("ride_id")
        .agg(
            *alias_columns(
                legs="int(count(*))",
                matched_legs="int(count(extra_km))",
                straight_km="sum(km)",
                road_km="sum(km + nvl(extra_km, 0))",
            )
        )
    )
    return totals.withColumns(
        {
            f"{kind}_fare": calculate_fare(F.col(f"{kind}_km"), rules)
            for kind in ("straight", "road")
        }
    )
