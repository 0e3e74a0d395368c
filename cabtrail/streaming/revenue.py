"""Streaming jobs that incrementally update daily airport revenue."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabtrail.jobs.revenue_store import add_to_dates
from cabtrail.operators.fares import (
    airport_revenue_of_trips,
    daily_revenue,
    price_trips,
)
from cabtrail.schemas import DAILY_REVENUE_SCHEMA
from cabtrail.sources.commits import KeyedTable
from cabtrail.sources.trip_text import parse_trips
from cabtrail.streaming.job import StreamingJob
from cabtrail.streaming.trips import LiveTrips


def _revenue_table(job: StreamingJob) -> KeyedTable:
    return KeyedTable(
        job.spark, f"{job.path}/revenue", DAILY_REVENUE_SCHEMA, ["ride_date"]
    )


class RevenueFromTripFiles(StreamingJob):
    """Updates revenue as trip files land. State is one row per date, so no watermark is needed."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        revenue = airport_revenue_of_trips(parse_trips(stream), self.rules)
        return [self._commit_updates(revenue, "revenue", _revenue_table(self).commit)]

    def result(self) -> DataFrame:
        return _revenue_table(self).read()


class RevenueFromSegments(LiveTrips):
    """Builds and stores finished trips from the live feed, then adds them to daily revenue."""

    def on_trips(self, finished_trips: DataFrame, batch_id: int) -> None:
        increments = daily_revenue(
            price_trips(finished_trips.filter("airport"), self.rules)
        )
        add_to_dates(_revenue_table(self), batch_id, increments)

    def result(self) -> DataFrame:
        return _revenue_table(self).read()

    def trips(self) -> DataFrame:
        """Return the finished trips that the revenue is derived from."""
        return super().result()
