"""Predefined audit queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.audits import billing, feed
from cabtrail.sources.tables import load_table


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each cleaning rule removes from each input file."""
    return feed.compute_cleaning_funnel(load_table(spark, data_dir, "segment_lines"))


def conflicting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that share a taxi id and start time."""
    return feed.find_conflicting_segments(datasets.load_valid_segments(spark, data_dir))


def timeline_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps, overlaps, position jumps and status mismatches in each taxi's track."""
    return feed.find_timeline_breaks(datasets.tracks(spark, data_dir))


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated GPS outliers with their repaired positions."""
    return feed.detect_gps_spikes(datasets.load_readings(spark, data_dir))


def trip_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each taxi's pickups by outcome: finished, rejected, restarted or unfinished."""
    return billing.count_trip_outcomes(datasets.load_valid_segments(spark, data_dir))


def bridged_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billed distance that no recorded segment covers."""
    return billing.find_trips_with_billed_gaps(
        datasets.load_valid_segments(spark, data_dir)
    )


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with the same taxi id that overlap in time."""
    return billing.find_overlapping_trips(datasets.trips(spark, data_dir))


def missed_airport_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily revenue that the stop-only airport rule misses."""
    return billing.audit_missed_airport_crossings(
        load_table(spark, data_dir, "trip_archive")
    )


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips much longer than the median for their origin and destination."""
    return billing.detect_trip_detours(datasets.trips(spark, data_dir))
