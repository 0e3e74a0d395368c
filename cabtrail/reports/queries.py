"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.reports import revenue, what_if
from cabtrail.sources.tables import load_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and airport revenue by day, by month and overall."""
    return revenue.revenue_rollup(datasets.trips(spark, data_dir))


def airport_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily airport revenue as a gap-filled time series with rolling metrics."""
    return revenue.airport_revenue_trend(datasets.trips(spark, data_dir))


def top_airport_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten taxis by airport revenue for each day."""
    return revenue.top_airport_taxis(datasets.airport_trips(spark, data_dir))


def airport_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport trips by weekday, hour and direction."""
    return revenue.airport_hourly_profile(datasets.airport_trips(spark, data_dir))


def trip_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trips and revenue by trip length."""
    return revenue.trip_length_distribution(datasets.trips(spark, data_dir))


def geofence_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue of trips with a stop inside each geofence."""
    fences = load_table(spark, data_dir, "geofences")
    return revenue.geofence_daily_revenue(
        datasets.load_trips_with_stops(spark, data_dir), fences
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and median travel time between grid cells."""
    return revenue.origin_destination_matrix(datasets.trips(spark, data_dir))


def airport_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily airport revenue for a range of geofence radii."""
    return what_if.airport_radius_sweep(load_table(spark, data_dir, "trip_archive"))


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and airport revenue for a range of speed limits."""
    return what_if.speed_limit_sweep(datasets.load_valid_segments(spark, data_dir))


def spike_repaired_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily airport revenue before and after repairing GPS spikes."""
    return what_if.spike_repaired_revenue(datasets.load_readings(spark, data_dir))


def tariff_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily airport revenue under each price plan."""
    tariffs = load_table(spark, data_dir, "tariffs")
    return what_if.tariff_repricing(datasets.airport_trips(spark, data_dir), tariffs)
