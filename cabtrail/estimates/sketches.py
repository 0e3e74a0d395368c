"""Sketches and aggregates whose size is bounded regardless of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import local_hour
from cabtrail.functions.geo import cell, point
from cabtrail.operators.segments import with_start_date
from cabtrail.plans.cell_graphs import node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import stage_with_metrics
from cabtrail.rules import DEFAULT_RULES, Rules


def taxi_sketches(
    segments: DataFrame, precision_bits: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of taxi ids per cell and ``start_date``.

    At the default precision a sketch takes at most 16 KB and its error is typically within 1%.
    Duplicate segments do not affect it, so only the sketches need to be shuffled.
    """
    sketch = F.hll_sketch_agg("taxi_id", precision_bits).alias("sketch")
    return (
        with_start_date(segments, rules)
        .groupBy(*cell(point("start")), "start_date")
        .agg(sketch)
    )


def estimate_active_taxis(sketches: DataFrame) -> DataFrame:
    """Estimate distinct taxis per cell from the sketches, for each date and overall (``all``)."""
    daily = sketches.selectExpr(
        "cell_y", "cell_x", "string(start_date) AS period_label", "sketch"
    )
    overall = sketches.groupBy("cell_y", "cell_x").agg(
        *alias_columns(period_label="'all'", sketch="hll_union_agg(sketch)")
    )
    return (
        daily.union(overall)
        .withColumn("taxis", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def estimate_fare_quantiles(
    trips: DataFrame, accuracy: int = 2000, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate p50, p90 and p99 fares by airport flag and hour, to rank error ``1 / accuracy``."""
    hour = local_hour(F.col("start_ms"), rules.time_zone).alias("local_hour")
    quantiles = F.percentile_approx("fare", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy("airport", hour)
        .agg(*alias_columns(trips="count(*)", p=quantiles))
        .selectExpr(
            "airport",
            "local_hour",
            "trips",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def find_frequent_corridors(trips: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return the three-cell sequences that account for at least ``1 / one_in_n`` of traversals.

    The number of corridors is bounded by grid size rather than trip volume, and each task shuffles
    one count per corridor. Exact counts therefore cost no more than a sketch would.
    """

    def differs_from_previous(node: Column, index: Column) -> Column:
        return ~node.eqNullSafe(F.get("visited", index - 1))

    routes = trips.select(
        F.transform("stops", lambda stop: node_id(*cell(stop))).alias("visited")
    )
    shifted_slices = (
        f"slice(route, {start}, greatest(size(route) - 2, 0)) AS {name}"
        for start, name in enumerate("abc", 1)
    )
    counts = (
        routes.select(F.filter("visited", differs_from_previous).alias("route"))
        .selectExpr(*shifted_slices)
        .selectExpr("inline(arrays_zip(a, b, c))")
        .groupBy("a", "b", "c")
        .agg(*alias_columns(passes="count(*)"))
    )
    corridors, totals = stage_with_metrics(counts, passes="coalesce(sum(passes), 0)")
    label = F.concat_ws(">", *(F.concat_ws(":", *node_cell(node)) for node in "abc"))
    return corridors.filter(f"passes * {one_in_n} >= {totals['passes']}").select(
        *alias_columns(
            corridor=label, passes="passes", total_passes=f"{totals['passes']}L"
        )
    )
