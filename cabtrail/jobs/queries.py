"""Entry points that run the batch jobs on a folder of tables. Output goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.jobs import airport_revenue, restatement
from cabtrail.operators.trips import explode_stops
from cabtrail.plans.scratch import scratch_path
from cabtrail.sources.revenue_text import read_revenue
from cabtrail.sources.tables import load_table
from cabtrail.sources.trip_text import read_trips


def trip_construction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trip files from the raw segment text and read them back as one row per stop."""
    input_path = datasets.restore_text_files(spark, data_dir, "segment_lines")
    output_path = scratch_path(spark, "trip-text")
    airport_revenue.build_trip_files(spark, input_path, output_path)
    return explode_stops(read_trips(spark, output_path))


def airport_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue files from the raw trip text and read them back."""
    input_path = datasets.restore_text_files(spark, data_dir, "trip_lines")
    output_path = scratch_path(spark, "revenue-text")
    airport_revenue.build_revenue_files(spark, input_path, output_path)
    return read_revenue(spark, output_path)


def daily_airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on the raw segment text and return the revenue output."""
    input_path = datasets.restore_text_files(spark, data_dir, "segment_lines")
    return airport_revenue.run(
        spark, input_path, scratch_path(spark, "airport-revenue")
    )


def segment_table_airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily airport revenue directly from the typed segment table."""
    return airport_revenue.compute_revenue_from_table(
        load_table(spark, data_dir, "gps_segments")
    )


def late_segment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-time revenue, restate it to include late segments, and return the comparison."""
    feed = load_table(spark, data_dir, "gps_segments")
    table_path = scratch_path(spark, "published-revenue")
    restatement.publish_on_time(feed, table_path)
    return restatement.restate(feed, table_path)
