"""Taxi stand placement by k-means clustering of pickup locations.

Centroids are seeded from the busiest cells rather than at random, and coordinates are summed as
decimals so that totals do not depend on row order. Results are therefore deterministic, which
MLlib's k-means does not guarantee.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabtrail.functions.geo import FLAT_KM_PER_LAT, FLAT_KM_PER_LON, cell, point
from cabtrail.plans.frames import alias_columns, literal_table
from cabtrail.plans.scratch import stage_with_metrics

STANDS_SCHEMA = (
    "stand_no int, lat double, lon double, pickups bigint, squared_km double"
)

Position = tuple[float, float]

_CLUSTER_AGGREGATES = {
    "pickups": "sum(pickups)",
    "lat_sum": "sum(CAST(lat AS decimal(18, 15)) * CAST(pickups AS decimal(15)))",
    "lon_sum": "sum(CAST(lon AS decimal(18, 15)) * CAST(pickups AS decimal(15)))",
}


def _centroid(cluster: Row) -> Position:
    return tuple(
        float(Fraction(total) / cluster.pickups)
        for total in (cluster.lat_sum, cluster.lon_sum)
    )


def _squared_km(a: Position, b: Position) -> float:
    return ((a[0] - b[0]) * FLAT_KM_PER_LAT) ** 2 + (
        (a[1] - b[1]) * FLAT_KM_PER_LON
    ) ** 2


def _assign_to_stands(
    locations: DataFrame, stands: list[Position]
) -> dict[Position, Row]:
    """Assign each location to its nearest stand and return the aggregates of non-empty clusters."""
    distances = ", ".join(
        f"pow((lat - {lat!r}D) * {FLAT_KM_PER_LAT}D, 2) + "
        f"pow((lon - {lon!r}D) * {FLAT_KM_PER_LON}D, 2)"
        for lat, lon in stands
    )
    assignments = locations.selectExpr(
        "*", f"array({distances}) AS to_each"
    ).selectExpr(
        *locations.columns,
        "array_min(to_each) AS km2",
        "array_position(to_each, array_min(to_each)) AS stand",
    )
    totals = assignments.groupBy("stand").agg(
        *alias_columns(
            **_CLUSTER_AGGREGATES,
            squared_km="sum(km2 * pickups)",
            farthest="max(struct(km2, lat, lon))",
        )
    )
    return {stands[cluster.stand - 1]: cluster for cluster in sorted(totals.collect())}


def place_stands(
    trips: DataFrame, max_stands: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Return up to ``max_stands`` stands with pickup counts, numbered by latitude and longitude.

    Iteration stops when moving every stand to its cluster's centroid would reduce the sum of
    squared distances by no more than the relative ``tolerance``.
    """
    locations, metrics = stage_with_metrics(
        trips.groupBy(*alias_columns(lat="from_lat", lon="from_lon")).agg(
            *alias_columns(pickups="count(*)")
        ),
        spots="count(*)",
    )
    num_clusters = min(max_stands, metrics["spots"])
    cells = locations.groupBy(*cell(point())).agg(*alias_columns(**_CLUSTER_AGGREGATES))
    positions = {
        _centroid(c)
        for c in cells.orderBy(F.desc("pickups"), "cell_y", "cell_x").take(num_clusters)
    }

    clusters = {}
    while positions:
        clusters = _assign_to_stands(locations, sorted(positions))
        if len(clusters) < num_clusters:
            farthest_points = sorted(
                (cluster.farthest for cluster in clusters.values()), reverse=True
            )
            new_seeds = {
                (loc.lat, loc.lon)
                for loc in farthest_points[: num_clusters - len(clusters)]
            }
            positions = set(clusters) | new_seeds
            continue
        gain = sum(
            cluster.pickups * _squared_km(pos, _centroid(cluster))
            for pos, cluster in clusters.items()
        )
        if gain <= tolerance * sum(cluster.squared_km for cluster in clusters.values()):
            break
        positions = {_centroid(cluster) for cluster in clusters.values()}

    rows = [
        (stand_no, *pos, cluster.pickups, cluster.squared_km)
        for stand_no, (pos, cluster) in enumerate(clusters.items(), start=1)
    ]
    return literal_table(trips.sparkSession, rows, STANDS_SCHEMA).coalesce(1)
