"""Entry points that run the models on a data directory. Models and reports go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.models import airport_demand, anomalies, destinations, trip_estimates
from cabtrail.models.stands import place_stands
from cabtrail.plans.scratch import checkpoint, scratch_path
from cabtrail.sources.tables import load_table, write_table


def taxi_stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into up to 20 stand locations and save them as a table."""
    return write_table(
        place_stands(datasets.trips(spark, data_dir)), scratch_path(spark, "stands")
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the holdout trips."""
    trips = datasets.trips(spark, data_dir)
    return trip_estimates.evaluate_duration(trips, scratch_path(spark, "duration"))


def upfront_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quoted and actual fares for the holdout trips."""
    trips = datasets.trips(spark, data_dir)
    return trip_estimates.evaluate_fare(trips, scratch_path(spark, "upfront-fare"))


def airport_trip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each holdout pickup is an airport trip."""
    trips = datasets.trips(spark, data_dir)
    return airport_demand.evaluate_classifier(
        trips, scratch_path(spark, "airport-classifier")
    )


def airport_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly airport revenue for the holdout dates."""
    trips = datasets.trips(spark, data_dir)
    return airport_demand.evaluate_forecast(
        trips, scratch_path(spark, "revenue-forecast")
    )


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predicted destinations and the actual one for each holdout trip."""
    trips = datasets.trips(spark, data_dir)
    return destinations.evaluate_destinations(
        trips, scratch_path(spark, "destinations")
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by anomaly score for review as meter fraud or GPS faults."""
    features = checkpoint(
        anomalies.extract_trip_features(load_table(spark, data_dir, "trip_archive"))
    )
    model_path = scratch_path(spark, "trip-norms")
    anomalies.fit_baselines(features, model_path)
    return anomalies.rank_anomalies(features, model_path)
