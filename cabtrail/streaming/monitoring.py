"""Live views of the fleet for dispatch and for detecting faulty devices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.functions.geo import point
from cabtrail.operators.geofences import match_fences
from cabtrail.operators.readings import usable_readings
from cabtrail.operators.segments import is_valid, with_speed
from cabtrail.plans.frames import alias_columns
from cabtrail.session import overriding
from cabtrail.sources.commits import KeyedTable
from cabtrail.streaming.job import StreamingJob, WatermarkedJob


class LastPositions(StreamingJob):
    """Tracks each taxi's latest valid GPS fix. A late-arriving fix never overwrites a newer one."""

    _SCHEMA = "taxi_id bigint, ts_ms bigint, lat double, lon double, occupied boolean, deliveries bigint"

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        latest_fix_expr = (
            "min(struct(-ts_ms AS age, received_ms, lat, lon, occupied, ts_ms))"
        )
        positions = (
            usable_readings(stream, self.rules)
            .groupBy("taxi_id")
            .agg(*alias_columns(newest=latest_fix_expr, deliveries="count(*)"))
            .select("taxi_id", "newest.*", "deliveries")
        )
        return [self._commit_updates(positions, "positions", self._table().commit)]

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/positions", self._SCHEMA, ["taxi_id"]
        )

    def result(self) -> DataFrame:
        return self._table().read()


class GeofencePickups(WatermarkedJob):
    """Counts on-time pickups per geofence over sliding windows, emitting each once it is final."""

    table = "pickups"
    schema = "fence_id bigint, window_ms bigint, pickups bigint"
    time_ms = "end_ms"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fences: DataFrame,
        length: str = "30 minutes",
        slide: str = "10 minutes",
        **options,
    ):
        super().__init__(spark, path, **options)
        self._fences = fences
        self._window = F.window("event_time", length, slide)

    def choose(self, segments: DataFrame) -> tuple[DataFrame, Column]:
        return segments, is_valid(self.rules) & ~F.col("start_occupied")

    def aggregate(self, events: DataFrame) -> DataFrame:
        return (
            match_fences(events, point("end"), self._fences, self.rules)
            .groupBy("fence_id", self._window)
            .count()
            .selectExpr(
                "fence_id", "unix_millis(window.start) AS window_ms", "count AS pickups"
            )
        )


class SpeedingEpisodes(WatermarkedJob):
    """Emits one alert per session window of implausible speeds, once the watermark closes it."""

    table = "alerts"
    schema = "taxi_id bigint, first_ms bigint, last_ms bigint, segments bigint, longest_km double"
    # Merge sessions locally first, so a hot key (a shared taxi ID) shuffles only a few rows.
    _SETTINGS = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, spark: SparkSession, path: str, max_gap: str = "10 minutes", **options
    ):
        super().__init__(spark, path, **options)
        self._session = F.session_window("event_time", max_gap)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        with overriding(stream.sparkSession, self._SETTINGS):
            return super().start(stream)

    def choose(self, segments: DataFrame) -> tuple[DataFrame, Column]:
        return with_speed(segments, self.rules), is_valid(self.rules) & F.col(
            "speeding"
        )

    def aggregate(self, events: DataFrame) -> DataFrame:
        return events.groupBy("taxi_id", self._session).agg(
            *alias_columns(
                first_ms="min(start_ms)",
                last_ms="max(start_ms)",
                segments="count(*)",
                longest_km="max(distance_km)",
            )
        )
