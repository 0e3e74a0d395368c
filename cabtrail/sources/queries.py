"""Queries that run the readers and writers on a data directory. Output goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail import datasets
from cabtrail.functions.fields import read_long
from cabtrail.operators.fares import airport_revenue_of_trips
from cabtrail.operators.trips import explode_stops
from cabtrail.plans.scratch import scratch_path
from cabtrail.schemas import SEGMENT_TABLE_SCHEMA, column_names
from cabtrail.sources import rejects, segment_text
from cabtrail.sources.lines import read_lines
from cabtrail.sources.revenue_text import read_revenue, write_revenue
from cabtrail.sources.tables import load_table, write_table
from cabtrail.sources.trip_text import parse_trips, read_trips, write_trips


def segments_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine raw string fields of each segment line, skipping incomplete lines."""
    lines = read_lines(
        spark, datasets.restore_text_files(spark, data_dir, "segment_lines")
    )
    fields = (
        F.get("fields", i).alias(name)
        for i, name in enumerate(column_names(SEGMENT_TABLE_SCHEMA))
    )
    return segment_text.raw_segments(lines).select(*fields)


def segments_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load segment text files into a typed table."""
    segments = segment_text.read_segments(
        spark, datasets.restore_text_files(spark, data_dir, "segment_lines")
    )
    return write_table(segments, scratch_path(spark, "segments"))


def segments_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment timestamps, flagging those that are unparseable or in a DST transition."""
    lines = load_table(spark, data_dir, "segment_lines").select("line_id", "line")
    return segment_text.local_times(segment_text.raw_segments(lines))


def trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip text files into a typed table and explode its stops."""
    trips = read_trips(
        spark, datasets.restore_text_files(spark, data_dir, "trip_lines")
    )
    return explode_stops(write_table(trips, scratch_path(spark, "trips")))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed segment and trip lines with their rejection reasons."""
    segment_lines, trip_lines = (
        load_table(spark, data_dir, name).select("line_id", "line")
        for name in ("segment_lines", "trip_lines")
    )
    checked_lines = rejects.check_segment_lines(segment_lines).union(
        rejects.check_trip_lines(trip_lines)
    )
    return rejects.quarantine_lines(checked_lines, scratch_path(spark, "quarantine"))


def trips_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trip archive as text, then read it back and explode the stops."""
    path = scratch_path(spark, "trip-text")
    write_trips(datasets.load_archived_trips(spark, data_dir), path)
    return explode_stops(parse_trips(read_lines(spark, path), read_id=read_long))


def revenue_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's daily airport revenue as text, then read it back."""
    path = scratch_path(spark, "revenue-text")
    write_revenue(
        airport_revenue_of_trips(datasets.load_archived_trips(spark, data_dir)), path
    )
    return read_revenue(spark, path)
