"""Finding, for each trip, another that covered nearly the same map cells.

Trips with identical footprints match each other outright and count as one route from then on. The
rest are compared with the routes that share one of their MinHash bands. Every reported similarity
is exact; only a match that shares no band can be missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geo import cell
from cabtrail.plans.cell_graphs import node_id
from cabtrail.plans.frames import alias_columns, prefix_columns
from cabtrail.plans.joins import BLOCK, PART_OFFSET, USE_COUNT, Candidates, join_counted
from cabtrail.plans.scratch import stage

# A pair at similarity 0.7 shares a band with probability 0.988, and one at 0.8 with 0.9998.
_BANDS = 16
_HASHES_PER_BAND = 4
# One of 64 bits per cell. Two footprints differ in at least as many cells as their masks in bits.
_FOOTPRINT_MASK_EXPR = (
    "aggregate(footprint, 0L, (mask, c) -> mask | shiftleft(1L, int(xxhash64(c) & 63)))"
)


def _band_keys() -> str:
    def band(number: int) -> str:
        seeds = range(number * _HASHES_PER_BAND, (number + 1) * _HASHES_PER_BAND)
        lowest = (
            f"array_min(transform(footprint, c -> xxhash64(c, {seed})))"
            for seed in seeds
        )
        return f"xxhash64({', '.join(lowest)})"

    return f"array({', '.join(map(band, range(_BANDS)))})"


def _select_best_matches(met: DataFrame, threshold: float, rank: Column) -> DataFrame:
    """Store each seeker's ``match``: the most similar of those with the lowest ``rank``."""
    size = F.size("footprint")
    other_size = F.size("other_footprint")
    apart = F.greatest(F.expr("bit_count(mask ^ other_mask)"), F.abs(size - other_size))
    could_match = (size + other_size - apart) / (size + other_size + apart) >= threshold
    # As a generator's output the intersection is computed once, not again in every filter.
    shared = F.explode(
        F.array(F.size(F.array_intersect("footprint", "other_footprint")))
    )
    return stage(
        met.filter(could_match & F.expr("ride_id != other_ride_id"))
        .withColumn("shared", shared)
        .withColumn(
            "similarity", F.col("shared") / (size + other_size - F.col("shared"))
        )
        .filter(F.col("similarity") >= threshold)
        .withColumn("priority", -rank)
        .groupBy("ride_id")
        .agg(*alias_columns(match="max(struct(priority, similarity, other_ride_id))"))
    )


def _find_approx_matches(
    routes: DataFrame, threshold: float, part_rows: int
) -> DataFrame:
    """A ``match`` for the routes that only one trip took.

    A route first looks at one part of each of its bands, which nearly always holds a match if
    there is any. Those without then see every other route that shares a band with them.
    """

    def by_band(df: DataFrame) -> DataFrame:
        return df.select(
            "ride_id", "footprint", "mask", F.explode("bands").alias(BLOCK)
        )

    others = Candidates(
        prefix_columns(by_band(routes), "other"), ["other_ride_id", BLOCK], part_rows
    )
    seekers = routes.filter("ride_id = last_ride_id")
    first = F.xxhash64("ride_id")
    found = _select_best_matches(
        others.meet_some(by_band(seekers), 1, first), threshold, F.lit(0)
    )
    if others.most_parts == 1:
        return found
    rest = others.meet_rest(by_band(seekers.join(found, "ride_id", "left_anti")), first)
    # A match in a route's first 16 parts is preferred to one in its first 256, and so on.
    return found.union(
        _select_best_matches(rest, threshold, F.length(F.hex(PART_OFFSET)))
    )


def find_similar_routes(
    trips: DataFrame, threshold: float = 0.7, part_rows: int = 64
) -> DataFrame:
    """Each clean trip with another whose footprint reaches the Jaccard ``threshold``."""
    visited = F.transform("stops", lambda stop: node_id(*cell(stop, per_degree=200)))
    rides = stage(
        trips.select(
            "ride_id", F.sort_array(F.array_distinct(visited)).alias("footprint")
        )
    )
    routes = stage(
        rides.groupBy("footprint")
        .agg(
            *alias_columns(ride_id="min(ride_id)", last_ride_id="max(ride_id)"),
            F.count("*").alias(USE_COUNT),
        )
        .select("*", *alias_columns(bands=_band_keys(), mask=_FOOTPRINT_MASK_EXPR))
    )
    near = _find_approx_matches(routes, threshold, part_rows)
    matched = routes.join(near, "ride_id", "left").selectExpr(
        "footprint", "ride_id AS first_ride_id", "last_ride_id", "match", USE_COUNT
    )
    has_twin = "first_ride_id != last_ride_id"
    twin = "if(ride_id = first_ride_id, last_ride_id, first_ride_id)"
    return join_counted(rides, matched, ["footprint"], ["ride_id"]).select(
        "ride_id",
        *alias_columns(
            cells="size(footprint)",
            similar_ride_id=f"if({has_twin}, {twin}, match.other_ride_id)",
            similarity=f"if({has_twin}, 1D, match.similarity)",
        ),
    )
