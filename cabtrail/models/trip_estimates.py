"""Trip duration and fare prediction from the start time and the pickup and drop-off locations.

Both grow roughly in proportion to distance, so both use linear regression on a log-transformed
target. Each fit accumulates the normal equations in a single pass. Iterative reweighting then
downweights trips with large residuals, such as meters left running, which would otherwise bias
every estimate upwards.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import DAY_MS, iso_weekday, local_date, wall_clock_ms
from cabtrail.functions.geo import distance_km, flat_km, point
from cabtrail.models.holdout import median_absolute_error, report, split_by_date
from cabtrail.operators.fares import calculate_fare
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import cached
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.sources.folders import Folder

# Added to every distance to avoid log(0) for trips that end where they began.
_OFFSET_KM = 0.3
# Distances at which the slope may change: longer trips use faster and straighter roads.
_KNOTS_KM = (1, 2, 4, 8, 16)
_DAILY_HARMONICS = 4
_REWEIGHT_ITERATIONS = 2
# Absolute log-scale residual above which a trip is downweighted.
_RESIDUAL_SCALE = 0.05


def _with_features(trips: DataFrame, rules: Rules) -> DataFrame:
    north, east = flat_km(point("to"), point("from"))
    start = F.col("start_ms")
    base_cols = alias_columns(
        by_street=F.log(F.abs(north) + F.abs(east) + _OFFSET_KM),
        by_air=F.log(F.hypot(north, east) + _OFFSET_KM),
        weekend=(iso_weekday(local_date(start, rules.time_zone)) > 5).cast("double"),
        phase=F.pmod(wall_clock_ms(start, rules.time_zone), F.lit(DAY_MS))
        * (math.tau / DAY_MS),
    )
    hinge_terms = [f"greatest(by_street - ln({km}), 0)" for km in _KNOTS_KM]
    harmonics = [
        f"{func}({n} * phase)"
        for n in range(1, _DAILY_HARMONICS + 1)
        for func in ("sin", "cos")
    ]
    terms = [
        "by_street",
        "by_air",
        "weekend",
        *hinge_terms,
        *harmonics,
        *(f"weekend * {h}" for h in harmonics),
    ]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")
    return trips.select("*", *base_cols).select(*trips.columns, features)


def _fit(trips: DataFrame, target: Column, path: str, rules: Rules) -> None:
    """Fit and save a model of ``log(target)``. Nothing is saved if ``trips`` is empty."""
    if trips.isEmpty():
        return
    regression = LinearRegression(solver="normal", regParam=1e-5, weightCol="weight")
    weight = _RESIDUAL_SCALE / F.greatest(
        F.expr("abs(label - prediction)"), F.lit(_RESIDUAL_SCALE)
    )
    with cached(
        _with_features(trips, rules).select("features", F.log(target).alias("label"))
    ) as training:
        model = regression.fit(training.withColumn("weight", F.lit(1.0)))
        for _ in range(_REWEIGHT_ITERATIONS):
            model = regression.fit(
                model.transform(training).select(
                    *training.columns, weight.alias("weight")
                )
            )
    model.save(path)


def _with_estimate(trips: DataFrame, path: str, rules: Rules) -> DataFrame:
    """Add the saved model's ``estimate``, capped to stay finite, or null if there is no model."""
    if not Folder(trips.sparkSession, path).exists():
        return trips.withColumn("estimate", F.lit(None).cast("double"))
    scored = LinearRegressionModel.load(path).transform(_with_features(trips, rules))
    return scored.selectExpr(*trips.columns, "exp(least(prediction, 30)) AS estimate")


def _duration_seconds() -> Column:
    return F.expr("(end_ms - start_ms) / 1000")


def fit_duration(trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Fit and save a duration model on clean trips."""
    _fit(trips, _duration_seconds(), path, rules)


def predict_duration(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``predicted_seconds``, in whole seconds, from ``start_ms`` and the trip's endpoints."""
    estimated = _with_estimate(trips, path, rules)
    return estimated.selectExpr(
        *trips.columns, "double(floor(estimate) + 1) AS predicted_seconds"
    )


def evaluate_duration(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit on earlier dates and evaluate on the latest against a median-duration baseline."""
    training, holdout = split_by_date(
        trips.withColumn("actual_seconds", _duration_seconds())
    )
    fit_duration(training, f"{path}/model", rules)
    scored = predict_duration(holdout, f"{path}/model", rules)
    median_seconds = training.agg(F.percentile_approx("actual_seconds", 0.5)).first()[0]
    errors = alias_columns(
        median_error=median_absolute_error("predicted_seconds", "actual_seconds"),
        baseline_median_error=median_absolute_error(
            F.lit(median_seconds), "actual_seconds"
        ),
    )
    report(scored.agg(*errors), path)
    return scored.select("ride_id", "actual_seconds", "predicted_seconds")


def fit_fare(trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Fit and save a driven-distance model on clean trips. It stays valid if prices change."""
    _fit(trips, F.col("distance_km") + _OFFSET_KM, path, rules)


def quote_fare(trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``straight_fare`` and ``quoted_fare``, which is never lower and is rounded up to a cent."""
    straight_km = distance_km(point("from"), point("to"))
    estimate = F.col("estimate")
    predicted_km = F.when(
        estimate.isNotNull(), F.greatest(estimate - _OFFSET_KM, straight_km)
    )
    fares = alias_columns(
        straight_fare=calculate_fare(straight_km, rules),
        quoted_fare=F.ceil(calculate_fare(predicted_km, rules) * 100) / 100,
    )
    return _with_estimate(trips, path, rules).select(*trips.columns, *fares)


def evaluate_fare(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit on earlier dates and evaluate on the latest against a straight-line fare baseline."""
    training, holdout = split_by_date(trips)
    fit_fare(training, f"{path}/model", rules)
    quoted = quote_fare(holdout, f"{path}/model", rules)
    errors = alias_columns(
        median_error=median_absolute_error("quoted_fare", "fare"),
        baseline_median_error=median_absolute_error("straight_fare", "fare"),
    )
    report(quoted.agg(*errors), path)
    return quoted.select("ride_id", "fare", "straight_fare", "quoted_fare")
