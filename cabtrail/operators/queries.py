"""Core pipeline queries over a directory of tables. Output is written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.operators import curation, fares, readings, segments, trips
from cabtrail.operators.simplification import simplify_routes
from cabtrail.plans.scratch import scratch_path
from cabtrail.schemas import SEGMENT_COLUMNS
from cabtrail.sources.tables import load_table, write_table


def occupied_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments that are occupied at either endpoint."""
    return segments.keep_occupied(datasets.segments(spark, data_dir))


def region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with both endpoints inside the region."""
    return segments.keep_in_region(datasets.segments(spark, data_dir))


def duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments shorter than one hour."""
    return segments.keep_short(datasets.segments(spark, data_dir))


def valid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments that pass the occupancy, region and duration filters."""
    return datasets.load_valid_segments(spark, data_dir)


def segment_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid segment with its great-circle distance."""
    return segments.with_distance(datasets.load_valid_segments(spark, data_dir))


def segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, speed and speeding flag of each valid segment."""
    speed_df = segments.with_speed(datasets.load_valid_segments(spark, data_dir))
    return speed_df.select(
        "taxi_id", "start_ms", "end_ms", "distance_km", "speed_kmh", "speeding"
    )


def taxi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each taxi's valid segments in chronological order."""
    return segments.number_segments(datasets.load_valid_segments(spark, data_dir))


def trip_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each taxi's finished passenger trips."""
    return trips.reconstruct_trips(
        datasets.load_valid_segments(spark, data_dir), "distance_km"
    )


def speeding_trip_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips rejected for an implausible speed."""
    return trips.rejected_trips(datasets.load_valid_segments(spark, data_dir))


def trip_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every assigned trip ID and whether its trip was rejected."""
    attempts = trips.numbered_attempts(
        datasets.load_valid_segments(spark, data_dir), "start_ms"
    )
    return attempts.filter("finished OR rejected").select(
        "taxi_id", "trip_id", "start_ms", "rejected"
    )


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop of each finished trip, numbered in path order."""
    finished_trips = trips.reconstruct_trips(
        datasets.load_valid_segments(spark, data_dir), "stops"
    )
    return trips.explode_stops(finished_trips)


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path length of each archived trip."""
    distance_df = fares.with_path_distance(
        datasets.load_archived_trips(spark, data_dir)
    )
    return distance_df.select("ride_id", "distance_km")


def trip_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local start date of each archived trip."""
    ride_date_df = fares.with_ride_date(datasets.load_archived_trips(spark, data_dir))
    return ride_date_df.select("ride_id", "start_ms", "ride_date")


def trip_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, path length and fare of each archived trip."""
    distance_df = fares.with_path_distance(
        datasets.load_archived_trips(spark, data_dir)
    )
    return fares.price_trips(distance_df).select(
        "ride_id", "ride_date", "distance_km", "fare"
    )


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived trips with at least one stop at the airport."""
    stop_stats = fares.airport_trips_with_stop_stats(
        load_table(spark, data_dir, "trip_archive")
    )
    return stop_stats.select("ride_id", "first_stop_no", "stops_inside", "nearest_km")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and total fare of airport trips in the uncurated archive."""
    return fares.airport_revenue_of_trips(datasets.load_archived_trips(spark, data_dir))


def segments_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive GPS readings into segments and write them to a table."""
    segments_df = readings.pair_readings(datasets.load_readings(spark, data_dir))
    return write_table(segments_df, scratch_path(spark, "segments"))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each taxi's position at aligned one-minute intervals."""
    return readings.resample(
        readings.pair_readings(datasets.load_readings(spark, data_dir))
    )


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the segment feed into a date-partitioned table, quarantining invalid rows."""
    feed = load_table(spark, data_dir, "gps_segments")
    curated_df = curation.curate_tracks(feed, scratch_path(spark, "curated"))
    return curated_df.select(*SEGMENT_COLUMNS, "deliveries", "distance_km", "speeding")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the trip archive into a date-partitioned table, quarantining invalid rows."""
    archive = load_table(spark, data_dir, "trip_archive")
    return curation.curate_trips(archive, scratch_path(spark, "curated")).select(
        "ride_id",
        "taxi_id",
        "start_ms",
        "end_ms",
        "stop_count",
        "ride_date",
        "distance_km",
        "fare",
        "airport",
    )


def route_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each clean trip's path to a 50-metre tolerance and return the retained stops."""
    return simplify_routes(datasets.load_trips_with_stops(spark, data_dir))
