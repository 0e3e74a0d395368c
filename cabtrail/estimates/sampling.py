"""Stratified random sampling of trips for quick what-if analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, group_sum, sum_before
from cabtrail.plans.scratch import checkpoint


def sample_by_date(
    trips: DataFrame, one_in_n: int = 10, min_sample_size: int = 30, seed: int = 0
) -> DataFrame:
    """Draw an exact-size sample per date, adding the date's ``trips`` count and a ``weight``.

    Trips are drawn in the order of a hash of their ``ride_id``, so the sample depends on the seed
    but not on row order or partitioning.
    """
    hashed_trips = checkpoint(
        trips.withColumn("lot", F.xxhash64("ride_id", F.lit(seed)))
    )
    ranked = OrderedGroups.of(hashed_trips, ["ride_date"], ["lot", "ride_id"]).scan(
        earlier=sum_before("1"), trips=group_sum("1")
    )
    sample_size = f"least(greatest((trips + {one_in_n - 1}) DIV {one_in_n}, {min_sample_size}), trips)"
    return ranked.filter(f"earlier < {sample_size}").selectExpr(
        *trips.columns, "trips", f"trips / {sample_size} AS weight"
    )


def estimate_airport_revenue(sample: DataFrame) -> DataFrame:
    """Estimate daily airport revenue from a weighted sample produced by :func:`sample_by_date`."""
    return sample.groupBy("ride_date").agg(
        *alias_columns(
            trips="max(trips)",
            sampled="count(*)",
            revenue_estimate="sum(if(airport, fare, 0) * weight)",
        )
    )
