"""Input datasets for the predefined queries, loaded from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators.curation import (
    clean_tracks,
    clean_trips,
    clean_trips_with_stops,
)
from cabtrail.operators.fares import from_archive, keep_airport_trips
from cabtrail.operators.readings import deduplicate_readings
from cabtrail.operators.segments import (
    from_feed,
    keep_in_region,
    keep_occupied,
    keep_short,
)
from cabtrail.plans.scratch import scratch_path
from cabtrail.schemas import SEGMENT_COLUMNS
from cabtrail.sources.lines import restore_files
from cabtrail.sources.tables import load_table


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed segments, filling nulls with defaults."""
    return from_feed(load_table(spark, data_dir, "gps_segments")).select(
        *SEGMENT_COLUMNS
    )


def load_valid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segments that are valid for trip reconstruction."""
    # Filter before filling nulls to allow predicate pushdown; nulls fail both filters either way.
    feed = keep_in_region(keep_occupied(load_table(spark, data_dir, "gps_segments")))
    return keep_short(from_feed(feed)).select(*SEGMENT_COLUMNS)


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, deduplicated segments from the feed."""
    return clean_tracks(load_table(spark, data_dir, "gps_segments"))


def load_archived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived trips, filling nulls with defaults."""
    return from_archive(load_table(spark, data_dir, "trip_archive"))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, deduplicated trips from the archive."""
    return clean_trips(load_table(spark, data_dir, "trip_archive"))


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean airport trips, filtering before the deduplication shuffle."""
    return clean_trips(keep_airport_trips(load_table(spark, data_dir, "trip_archive")))


def load_trips_with_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, deduplicated trips with their stops."""
    return clean_trips_with_stops(load_table(spark, data_dir, "trip_archive"))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid GPS readings, deduplicated by taxi and timestamp."""
    return deduplicate_readings(load_table(spark, data_dir, "gps_readings"))


def restore_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore ``segment_lines`` or ``trip_lines`` as text files in a new scratch directory."""
    return restore_files(
        load_table(spark, data_dir, table_name), scratch_path(spark, table_name)
    )
