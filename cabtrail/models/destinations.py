"""Top-k prediction of a trip's destination cell at pickup time.

Destinations are counted for the whole fleet, per pickup area and per block within an area. Groups
with few trips have their probabilities smoothed towards those of the parent level.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import cell, point
from cabtrail.models.holdout import report, split_by_date
from cabtrail.plans.cell_graphs import node_cell, node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.sources.tables import write_table

_LEVELS = ["fleet", "area", "block"]
# Weight of the parent distribution, expressed as a number of trips.
_PRIOR_STRENGTH = 30


def _with_location_keys(trips: DataFrame) -> DataFrame:
    area, block = (node_id(*cell(point("from"), per_degree=n)) for n in (100, 200))
    return trips.withColumns({"fleet": F.lit(0), "area": area, "block": block})


def _top_destinations(shares: DataFrame, keys: list[str], top_k: int) -> DataFrame:
    """Return each group's ``top_k`` destinations in rank order, breaking ties by lowest cell id."""
    window = Window.partitionBy(*keys).orderBy(F.desc("share"), "destination")
    top_ranked = shares.withColumn("place", F.row_number().over(window)).filter(
        f"place <= {top_k}"
    )
    return top_ranked.groupBy(*keys).agg(
        *alias_columns(
            guesses="sort_array(collect_list(struct(place, destination))).destination"
        )
    )


def _smooth_shares(
    counts: DataFrame,
    keys: list[str],
    parent_shares: DataFrame,
    parent_top_k: DataFrame,
) -> DataFrame:
    """Compute smoothed destination shares for the next finer level.

    Destinations unseen in a group keep their parent's relative order, so the candidates are limited
    to the group's observed destinations and its parent's top k, rather than every map cell.
    """
    group_sizes = counts.groupBy(*keys).agg(*alias_columns(size="sum(trips)"))
    parent_candidates = group_sizes.join(parent_top_k, keys[:-1]).selectExpr(
        *keys, "explode(guesses)", "0L"
    )
    candidates = (
        counts.select(*keys, "destination", "trips")
        .union(parent_candidates)
        .groupBy(*keys, "destination")
        .agg(*alias_columns(trips="sum(trips)"))
    )
    with_priors = candidates.join(group_sizes, keys).join(
        parent_shares, [*keys[:-1], "destination"]
    )
    smoothed_share = (
        f"(trips + {_PRIOR_STRENGTH} * share) / (size + {_PRIOR_STRENGTH}) AS share"
    )
    return stage(with_priors.selectExpr(*keys, "destination", smoothed_share))


def fit_destinations(trips: DataFrame, path: str, top_k: int = 5) -> None:
    """Save the ``top_k`` destinations of clean trips for the fleet, each area and each block."""
    destination = node_id(*cell(point("to"))).alias("destination")
    counts, metrics = stage_with_metrics(
        _with_location_keys(trips)
        .groupBy(*_LEVELS, destination)
        .agg(*alias_columns(trips="count(*)")),
        trips="coalesce(sum(trips), 1)",
    )
    shares = counts.groupBy("fleet", "destination").agg(
        *alias_columns(share=f"sum(trips) / {metrics['trips']}")
    )
    rankings = [_top_destinations(shares, _LEVELS[:1], top_k)]
    for depth in range(2, len(_LEVELS) + 1):
        shares = _smooth_shares(counts, _LEVELS[:depth], shares, rankings[-1])
        rankings.append(_top_destinations(shares, _LEVELS[:depth], top_k))
    write_table(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rankings), path
    )


def predict_destinations(trips: DataFrame, path: str) -> DataFrame:
    """Add the predicted cell ids as ``guesses`` and the fleet-wide baseline as ``commonest``."""
    model = trips.sparkSession.read.parquet(path)
    fleet_row = model.filter("area IS NULL").first()
    baseline = F.lit(fleet_row.guesses if fleet_row else []).cast("array<bigint>")
    areas = model.filter("area IS NOT NULL AND block IS NULL").selectExpr(
        "area", "guesses AS by_area"
    )
    blocks = model.filter("block IS NOT NULL").selectExpr(
        "area", "block", "guesses AS by_block"
    )
    joined = join_lookup(_with_location_keys(trips), areas, ["area"], trips.columns)
    joined = join_lookup(joined, blocks, ["area", "block"], trips.columns)
    predictions = F.coalesce("by_block", "by_area", baseline)
    return joined.select(
        *trips.columns, *alias_columns(guesses=predictions, commonest=baseline)
    )


def evaluate_destinations(trips: DataFrame, path: str) -> DataFrame:
    """Fit on earlier dates and evaluate on the latest against a most-frequent-cells baseline."""
    endpoints = trips.select(
        "ride_id", "ride_date", "from_lat", "from_lon", "to_lat", "to_lon"
    )
    training, holdout = split_by_date(endpoints)
    fit_destinations(training, f"{path}/model")
    predictions = predict_destinations(holdout, f"{path}/model").withColumn(
        "actual", node_id(*cell(point("to")))
    )
    hit_rates = alias_columns(
        hit_rate="avg(int(array_contains(guesses, actual)))",
        baseline_hit_rate="avg(int(array_contains(commonest, actual)))",
    )
    report(predictions.agg(*hit_rates), path)
    exploded = predictions.select(
        "ride_id", "actual", F.posexplode("guesses").alias("index", "guess")
    )
    return exploded.select(
        "ride_id",
        *alias_columns(guess_no="index + 1"),
        *node_cell("guess", "guess"),
        *node_cell("actual", "actual"),
    )
