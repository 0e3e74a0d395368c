"""Match positions to any number of circular geofences using an equi-join on a grid index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    is_within,
    point,
    to_cartesian_km,
)
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import GEOFENCES_SCHEMA, require_columns

_GRID = ["grid_km", "grid_north", "grid_east"]


def _build_grid_index(fences: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per geofence and grid cell that it may overlap.

    Cells are 0.5, 4, 32, ... km wide. Each geofence uses the finest grid on which it spans at most
    nine cells per side, so its row count is bounded regardless of its radius.
    """
    require_columns(fences, GEOFENCES_SCHEMA)
    valid_fences = fences.filter(
        "radius_km > 0 AND radius_km < double('inf') AND abs(lat) <= 90 AND abs(lon) <= 180"
    )
    radius = F.least("radius_km", F.lit(2 * EARTH_RADIUS_KM)) + 1e-6
    level = F.greatest(F.ceil(F.log(8.0, radius / 2)), F.lit(0))
    north, east, _ = to_cartesian_km(point(), rules)

    def explode_cells(centre: Column) -> Column:
        cell_size = F.col("grid_km")
        return F.explode(
            F.sequence(
                F.floor((centre - radius) / cell_size),
                F.floor((centre + radius) / cell_size),
            )
        )

    return (
        valid_fences.withColumn("grid_km", F.pow(8.0, level) / 2)
        .withColumn("grid_north", explode_cells(north))
        .withColumn("grid_east", explode_cells(east))
        .selectExpr(
            *_GRID, "fence_id", "lat AS fence_lat", "lon AS fence_lon", "radius_km"
        )
    )


def inside_fence(position: Point) -> Column:
    """Check whether a position is strictly inside the geofence in a :func:`match_fences` row."""
    return is_within(position, point("fence"), F.col("radius_km"))


def match_fences(
    df: DataFrame, position: Point, fences: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each batch or streaming row to every geofence that contains its position.

    Adds ``fence_id``, ``fence_lat``, ``fence_lon`` and ``radius_km``. Geofences with an invalid
    centre, or a radius that is not positive and finite, never match.
    """
    index = _build_grid_index(fences, rules)
    # Collects at most six grid sizes, since the coarsest cell is wider than the Earth.
    grid_sizes = sorted(
        row.grid_km for row in index.select("grid_km").distinct().collect()
    )
    north, east, _ = to_cartesian_km(position, rules)
    position_hash = F.xxhash64(position.lat, position.lon)
    with_grid_keys = (
        df.select(
            "*", *alias_columns(grid_north=north, grid_east=east, _spot=position_hash)
        )
        .withColumn("grid_km", F.explode(F.lit(grid_sizes or [0.5])))
        .withColumns(
            {axis: F.floor(F.col(axis) / F.col("grid_km")) for axis in _GRID[1:]}
        )
    )
    candidates = join_lookup(with_grid_keys, index, _GRID, ["_spot"], "inner")
    return candidates.filter(inside_fence(position)).drop(*_GRID, "_spot")
