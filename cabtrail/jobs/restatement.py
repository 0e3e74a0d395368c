"""Publish preliminary daily airport revenue and restate it once late segments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.jobs.airport_revenue import compute_revenue_from_table
from cabtrail.operators.fares import airport_revenue_of_segments
from cabtrail.operators.segments import from_feed, is_on_time, keep_valid
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import checkpoint
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import DAILY_REVENUE_SCHEMA
from cabtrail.sources.folders import Folder
from cabtrail.sources.tables import write_table


def publish_on_time(
    feed: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the revenue from feed rows that arrived on time, partitioned by date."""
    on_time = keep_valid(from_feed(feed), rules).filter(is_on_time("start_ms", rules))
    return write_table(
        airport_revenue_of_segments(on_time, rules), path, by="ride_date"
    )


def compare_versions(
    before: DataFrame, after: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare two revenue versions by date and flag changed dates as ``restated``.

    A date missing from one version gets 0 trips and 0 revenue on that side.
    """
    joined = before.alias("old").join(after.alias("new"), "ride_date", "full")
    comparison = joined.select(
        "ride_date",
        *alias_columns(
            trips_before="coalesce(old.airport_trips, 0)",
            revenue_before="coalesce(old.revenue, 0)",
            trips_after="coalesce(new.airport_trips, 0)",
            revenue_after="coalesce(new.revenue, 0)",
        ),
    )
    exceeds_tolerance = (
        F.expr("nanvl(abs(revenue_after - revenue_before), 0)") > tolerance
    )
    differs = F.expr(
        "trips_before != trips_after OR isnan(revenue_before) != isnan(revenue_after)"
    )
    return comparison.withColumn("restated", differs | exceeds_tolerance)


def restate(feed: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile a published table with the full feed and return the comparison.

    Only the partitions of restated dates are rewritten, and their previous data is moved aside
    rather than deleted. After a partial failure, a rerun detects the missing dates and writes them.
    """
    spark = feed.sparkSession
    published = spark.read.schema(DAILY_REVENUE_SCHEMA).parquet(path)
    comparison = checkpoint(
        compare_versions(published, compute_revenue_from_table(feed, rules))
    )
    restated = comparison.filter("restated")

    for (date,) in restated.select(F.col("ride_date").cast("string")).collect():
        Folder(spark, f"{path}/ride_date={date}").set_aside()
    corrected = restated.filter("trips_after > 0").selectExpr(
        "ride_date", "trips_after AS airport_trips", "revenue_after AS revenue"
    )
    write_table(corrected, path, by="ride_date", mode="append")
    return comparison
