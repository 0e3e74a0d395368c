"""Airport demand models: a per-pickup trip classifier and an hourly revenue forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.clock import iso_weekday, local_hour
from cabtrail.functions.geo import at_airport, cell, point
from cabtrail.models.backoff import BackoffMeans, load_global_mean
from cabtrail.models.holdout import report, split_by_date
from cabtrail.plans.cell_graphs import node_id
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, sum_before
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules


def _rate_models(rules: Rules) -> tuple[BackoffMeans, BackoffMeans]:
    """Build models of the airport trip rate by pickup location and by time of day."""
    hour = local_hour(F.col("start_ms"), rules.time_zone)
    area, block = (node_id(*cell(point("from"), per_degree=n)) for n in (100, 200))
    return (
        BackoffMeans({"area": area, "block": block}, strength=20),
        BackoffMeans({"watch": F.floor(hour / 3), "hour": hour}, strength=20),
    )


def fit_classifier(trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Fit and save airport trip rates by location and by hour, using non-airport pickups."""
    non_airport_pickups = trips.filter(~at_airport(point("from"), rules))
    location_model, time_model = _rate_models(rules)
    location_model.fit(
        non_airport_pickups, F.col("airport").cast("int"), f"{path}/by_place"
    )
    time_model.fit(non_airport_pickups, F.col("airport").cast("int"), f"{path}/by_time")


def predict_airport_probability(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``probability`` of an airport trip, based on ``start_ms`` and the pickup location.

    Airport pickups have probability 1. For other pickups, location and hour are treated as
    independent evidence (naive Bayes), so each multiplies the prior odds.
    """
    location_model, time_model = _rate_models(rules)
    scored = location_model.predict(trips, f"{path}/by_place", "by_place")
    scored = time_model.predict(scored, f"{path}/by_time", "by_time")
    base_rate = load_global_mean(trips.sparkSession, f"{path}/by_time")
    location_rate = F.col("by_place")
    time_rate = F.col("by_time")
    positive = location_rate * time_rate * (1 - base_rate)
    negative = (1 - location_rate) * (1 - time_rate) * base_rate
    posterior = F.coalesce(
        F.try_divide(positive, positive + negative), base_rate, F.lit(0.5)
    )
    probability = F.when(at_airport(point("from"), rules), 1.0).otherwise(posterior)
    return scored.select(*trips.columns, probability.alias("probability"))


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that an airport trip scores above a non-airport trip.

    Ties count as one half.
    """
    counts = scored.groupBy("probability").agg(
        *alias_columns(yes="count_if(airport)", no="count_if(!airport)")
    )
    ordered = OrderedGroups.of(checkpoint(counts.dropna()), [], ["probability"])
    return ordered.scan(lower=sum_before("no")).agg(
        *alias_columns(
            area_under_roc="try_divide(sum(yes * (lower + no / 2)), double(sum(yes)) * sum(no))"
        )
    )


def evaluate_classifier(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit on earlier dates, score the latest, and report the area under the ROC curve."""
    pickups = trips.select(
        "ride_id", "ride_date", "start_ms", "from_lat", "from_lon", "airport"
    )
    training, holdout = split_by_date(pickups)
    fit_classifier(training, f"{path}/model", rules)
    scored = predict_airport_probability(holdout, f"{path}/model", rules)
    if training.isEmpty():
        scored = scored.withColumn("probability", F.lit(None).cast("double"))
    scored = checkpoint(scored.select("ride_id", "airport", "probability"))
    report(area_under_roc(scored), path)
    return scored


def hourly_revenue(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return airport ``revenue`` for all 24 hours of every date that has a clean trip."""
    hour = local_hour(F.col("start_ms"), rules.time_zone).alias("hour")
    revenue_by_hour = trips.groupBy("ride_date", hour).agg(
        *alias_columns(revenue="sum(if(airport, fare, 0))")
    )
    revenue_by_date = revenue_by_hour.groupBy("ride_date").agg(
        *alias_columns(hours="map_from_entries(collect_list((hour, revenue)))")
    )
    return revenue_by_date.selectExpr(
        "*", "explode(sequence(0, 23)) AS local_hour"
    ).selectExpr("ride_date", "local_hour", "nvl(hours[local_hour], 0) AS revenue")


def _weekly_seasonality_model() -> BackoffMeans:
    weekday = iso_weekday(F.col("ride_date"))
    levels = {"hour": F.col("local_hour"), "weekend": weekday > 5, "weekday": weekday}
    return BackoffMeans(levels, strength=4)


def fit_forecast(hourly_slots: DataFrame, path: str) -> None:
    """Fit and save the weekly seasonality of :func:`hourly_revenue`."""
    _weekly_seasonality_model().fit(hourly_slots, F.col("revenue"), path)


def forecast_revenue(hourly_slots: DataFrame, path: str) -> DataFrame:
    """Add a ``forecast``, rounded to cents, to rows with a ``ride_date`` and a ``local_hour``."""
    predicted = _weekly_seasonality_model().predict(hourly_slots, path, "forecast")
    return predicted.withColumn("forecast", F.round("forecast", 2))


def evaluate_forecast(
    trips: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit on earlier dates, forecast the latest, and report RMSE alongside a mean baseline."""
    training, holdout = split_by_date(hourly_revenue(trips, rules))
    fit_forecast(training, f"{path}/model")
    scored = forecast_revenue(holdout, f"{path}/model")
    mean = load_global_mean(trips.sparkSession, f"{path}/model")
    errors = {
        name: F.sqrt(F.avg(F.pow(estimate - F.col("revenue"), 2)))
        for name, estimate in {
            "rms_error": F.col("forecast"),
            "baseline_rms_error": mean,
        }.items()
    }
    report(scored.agg(*alias_columns(**errors)), path)
    return scored
