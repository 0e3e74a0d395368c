"""Anomaly scoring that ranks trips by their deviation from trips of similar distance.

The model stores the median and spread of a few features per straight-line distance band. Both are
estimated from quantiles, so they are robust to outliers in the training data. The model is fitted
on clean trips. Invalid trips have no features to compare and are ranked first.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geo import distance_km, point
from cabtrail.operators.curation import clean_trips, distinct_invalid_trips
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.sources.tables import write_table


class AnomalyFeature(NamedTuple):
    """A log-scale feature for which only high values are anomalous, with their likely cause."""

    cause: str
    formula: str


ANOMALY_FEATURES = {
    "detour": AnomalyFeature(
        "meter_fraud", "ln((distance_km + 0.5) / (straight_km + 0.5))"
    ),
    "overtime": AnomalyFeature("meter_fraud", "ln(seconds + 60)"),
    "jump": AnomalyFeature("gps_fault", "ln(longest_km + 0.1)"),
    "too_fast": AnomalyFeature("gps_fault", "ln(distance_km / seconds * 3600 + 5)"),
    "lost_fixes": AnomalyFeature("gps_fault", "ln(seconds / (stop_count - 1) + 30)"),
}

# Higher than any score a valid trip can reach.
INVALID_TRIP_SCORE = 1000.0
# Rejection reasons that indicate a meter fault. All other reasons indicate a GPS fault.
_METER_FAULT_REASONS = ("missing_taxi", "bad_duration")

_BIN_WIDTH = 0.01
# The distance between the first and ninth decile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_SPREAD = 0.1


def extract_trip_features(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each trip's ``fare`` with its distance ``band`` and features, or rejection ``reason``."""
    trips = clean_trips(archive, rules, longest_km="max(leg_km)")
    base_cols = alias_columns(
        straight_km=distance_km(point("from"), point("to")),
        seconds="(end_ms - start_ms) / 1000",
    )
    feature_exprs = {
        name: feature.formula for name, feature in ANOMALY_FEATURES.items()
    }
    features = trips.select("*", *base_cols).select(
        "ride_id",
        "taxi_id",
        "fare",
        *alias_columns(band="int(2 * log2(straight_km + 1))", **feature_exprs),
    )
    return features.unionByName(
        distinct_invalid_trips(archive, rules), allowMissingColumns=True
    )


def fit_baselines(features: DataFrame, path: str, min_trips: int = 20) -> None:
    """Save each feature's median (``middle``) and ``spread``, globally and per distance band.

    Bands with fewer than ``min_trips`` trips are skipped. Quantiles are estimated from histograms,
    which have at most a few thousand bins.
    """
    values = features.filter("reason IS NULL").unpivot(
        "band", list(ANOMALY_FEATURES), "trait", "value"
    )
    bins = values.withColumn(
        "bin", F.expr(f"rint(value / {_BIN_WIDTH}D) * {_BIN_WIDTH}D")
    )
    histograms = bins.groupingSets(
        [["band", "trait", "bin"], ["trait", "bin"]], "band", "trait", "bin"
    )
    window = Window.partitionBy("band", "trait")
    cumulative_counts = histograms.count().withColumns(
        {
            "trips": F.sum("count").over(window),
            "below": F.sum("count").over(window.orderBy("bin")),
        }
    )

    def quantile(probability: float) -> str:
        return f"min(if(below >= {probability} * trips, bin, NULL))"

    spread = f"greatest(({quantile(0.9)} - {quantile(0.1)}) / {_NORMAL_INTERDECILE_RANGE}, {_MIN_SPREAD})"
    baselines = (
        cumulative_counts.filter(f"band IS NULL OR trips >= {min_trips}")
        .groupBy("band", "trait")
        .agg(*alias_columns(middle=quantile(0.5), spread=spread))
    )
    write_table(baselines, path)


def rank_anomalies(
    features: DataFrame, path: str, review_threshold: float = 5.0
) -> DataFrame:
    """Return each trip's ``score``, 1-based ``review_rank``, ``trait`` and ``suspicion``.

    The score is the L2 norm of the trip's positive robust z-scores, and ``trait`` is its most
    anomalous feature. ``suspicion`` is null for scores below ``review_threshold``. A GPS outlier
    also looks like a detour, so a GPS feature that reaches the threshold on its own takes
    precedence over meter features. Invalid trips get ``INVALID_TRIP_SCORE``, with their rejection
    reason as ``trait``.
    """
    # Distances on Earth span fewer than 30 bands, so the baselines are safe to collect and broadcast.
    baselines = features.sparkSession.read.parquet(path)
    global_baselines = {
        row.trait: row for row in baselines.filter("band IS NULL").collect()
    }
    band_baselines = baselines.groupBy("band").agg(
        *alias_columns(norm="map_from_entries(collect_list((trait, (middle, spread))))")
    )

    def z_score_expr(name: str) -> str:
        median, spread = (
            f"nvl(norm['{name}'].{stat}, {global_baselines[name][stat] if global_baselines else 1}D)"
            for stat in ("middle", "spread")
        )
        return f"greatest(({name} - {median}) / {spread}, 0)"

    valid_trips = features.filter("reason IS NULL")
    z_scores = valid_trips.join(F.broadcast(band_baselines), "band", "left").select(
        "ride_id",
        "taxi_id",
        "fare",
        *alias_columns(**{name: z_score_expr(name) for name in ANOMALY_FEATURES}),
    )
    gps_score, meter_score = (
        F.greatest(
            *(
                name
                for name in ANOMALY_FEATURES
                if ANOMALY_FEATURES[name].cause == cause
            )
        )
        for cause in ("gps_fault", "meter_fraud")
    )
    valid_scores = z_scores.select(
        "ride_id",
        "taxi_id",
        "fare",
        *alias_columns(
            score=f"sqrt({' + '.join(f'{name} * {name}' for name in ANOMALY_FEATURES)})",
            trait=F.greatest(
                *(
                    F.expr(f"({name} AS excess, '{name}' AS trait)")
                    for name in ANOMALY_FEATURES
                )
            ).trait,
            is_gps=gps_score >= F.least(meter_score, F.lit(review_threshold)),
        ),
    )
    invalid_scores = features.filter("reason IS NOT NULL").select(
        "ride_id",
        "taxi_id",
        "fare",
        *alias_columns(
            score=F.lit(INVALID_TRIP_SCORE),
            trait="reason",
            is_gps=~F.col("reason").isin(*_METER_FAULT_REASONS),
        ),
    )
    all_scores = valid_scores.union(invalid_scores).withColumn("calm", -F.col("score"))
    ordered = OrderedGroups.of(checkpoint(all_scores), [], ["calm", "ride_id"])
    return ordered.scan(ahead=sum_before("1")).selectExpr(
        "ride_id",
        "taxi_id",
        "fare",
        "score",
        "ahead + 1 AS review_rank",
        "trait",
        f"if(score < {review_threshold}, NULL, if(is_gps, 'gps_fault', 'meter_fraud')) AS suspicion",
    )
