"""Entry points that run the fleet analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.fleet import activity, nearest, places, sharing
from cabtrail.fleet.chaining import chain_trips
from cabtrail.fleet.shared_ids import split_tracks
from cabtrail.sources.tables import load_table


def taxi_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each taxi's daily driving time spent with a passenger."""
    return activity.compute_daily_utilization(datasets.tracks(spark, data_dir))


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's segments into working shifts."""
    return activity.sessionize_shifts(datasets.tracks(spark, data_dir))


def idle_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time, repositioning distance and next fare after each drop-off."""
    return activity.compute_idle_between_trips(datasets.trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips in each hour."""
    return activity.compute_peak_concurrent_trips(datasets.trips(spark, data_dir))


def airport_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long empty taxis queue at the airport, by hour of day."""
    return places.summarize_airport_queue_waits(datasets.tracks(spark, data_dir))


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per taxi visit to a geofence."""
    fences = load_table(spark, data_dir, "geofences")
    return places.find_geofence_visits(datasets.load_readings(spark, data_dir), fences)


def cell_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed by grid cell and hour of day."""
    return places.compute_cell_speeds(datasets.tracks(spark, data_dir))


def nearest_empty_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other empty taxi at each pickup."""
    return nearest.find_nearest_empty_taxi(datasets.load_readings(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips that could have shared a taxi."""
    return sharing.shareable_trips(datasets.trips(spark, data_dir))


def trip_chaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain consecutive trips into sequences that one taxi could serve."""
    return chain_trips(datasets.trips(spark, data_dir))


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each taxi id's segments into separate vehicle tracks."""
    return split_tracks(datasets.tracks(spark, data_dir))
