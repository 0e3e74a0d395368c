"""Predefined approximate queries on a directory of tables. Output goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.estimates import sampling, sketches
from cabtrail.estimates.similar_routes import find_similar_routes
from cabtrail.operators.curation import plausible_segments
from cabtrail.plans.scratch import scratch_path
from cabtrail.sources.tables import load_table, write_table


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per cell and date, and estimate distinct taxi counts from them."""
    daily = sketches.taxi_sketches(
        plausible_segments(load_table(spark, data_dir, "gps_segments"))
    )
    return sketches.estimate_active_taxis(
        write_table(daily, scratch_path(spark, "taxi-sketches"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares by hour of day."""
    return sketches.estimate_fare_quantiles(datasets.trips(spark, data_dir))


def approx_frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-cell sequences that trips traverse most often."""
    return sketches.find_frequent_corridors(
        datasets.load_trips_with_stops(spark, data_dir)
    )


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted sample of each day's trips, and estimate airport revenue from it."""
    sample = sampling.sample_by_date(datasets.trips(spark, data_dir))
    return sampling.estimate_airport_revenue(
        write_table(sample, scratch_path(spark, "trip-sample"))
    )


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another trip with a similar route."""
    return find_similar_routes(datasets.load_trips_with_stops(spark, data_dir))
