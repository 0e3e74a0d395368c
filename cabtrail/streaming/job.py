"""Base classes for streaming jobs: output directory, checkpointing and trigger configuration."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabtrail.operators.segments import from_feed
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.scratch import cached, collect_metrics
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import LATE_SEGMENTS_SCHEMA, column_names
from cabtrail.sources.commits import AppendTable
from cabtrail.sources.folders import Folder
from cabtrail.streaming.feeds import on_time_events, with_arrival_watermark


class StreamingJob(ABC):
    """A job that stores its tables under ``path``. ``trigger`` holds Spark's trigger kwargs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        trigger: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.rules = rules
        self._trigger = trigger

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start the streaming queries, resuming from their checkpoints if present."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.path}/progress/{name}"
        )
        return writer.trigger(**self._trigger) if self._trigger else writer

    def _append(
        self, stream: DataFrame, table: str, *partition_cols: str
    ) -> StreamingQuery:
        """Append to a Parquet table through Spark's exactly-once file sink."""
        writer = self._writer(stream, table).format("parquet")
        return writer.start(
            f"{self.path}/{table}", partitionBy=list(partition_cols) or None
        )

    def _appended(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def _commit_updates(
        self, aggregated: DataFrame, name: str, commit: Callable[[int, DataFrame], bool]
    ) -> StreamingQuery:
        """Pass each micro-batch's updated rows to ``commit``, which skips replayed batches."""

        def commit_batch(updates: DataFrame, batch_id: int) -> None:
            if not commit(batch_id, updates):
                # Spark only commits the aggregation state once the batch is fully consumed.
                updates.write.format("noop").mode("append").save()

        return (
            self._writer(aggregated, name)
            .outputMode("update")
            .foreachBatch(commit_batch)
            .start()
        )


class SegmentFeedJob(StreamingJob):
    """A job that consumes the segment feed and writes late-arriving rows to a side table."""

    def late(self) -> DataFrame:
        """Return rows that were received late or whose file landed after the watermark passed."""
        return self._late().read()

    def _late(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/late", LATE_SEGMENTS_SCHEMA)


class WatermarkedJob(SegmentFeedJob):
    """Runs a watermarked aggregation on selected segments and appends the results to one table.

    Spark silently drops rows older than the watermark, including on-time rows whose file lands out
    of order. To capture them, the selected rows also bypass the aggregation in a second branch of
    the same query, and thus in the same micro-batches. Any row that may have been dropped goes to
    the late-data table. That second read of the feed also tracks the server's receive time.
    """

    table: str
    schema: str
    # The segment column used as event time.
    time_ms = "start_ms"
    output_mode = "append"

    @abstractmethod
    def choose(self, segments: DataFrame) -> tuple[DataFrame, Column]:
        """Return the segments with any derived columns, and a predicate for rows to aggregate."""

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate the selected on-time rows, which include ``event_time``, into output rows."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        segments, is_selected = self.choose(from_feed(stream))
        results = self.aggregate(
            on_time_events(segments, is_selected, self.time_ms, self.rules)
        )
        arrival_cols = alias_columns(
            received_ms=F.unix_millis("received_at"),
            segment=F.when(is_selected, F.struct(*column_names(LATE_SEGMENTS_SCHEMA))),
        )
        combined = results.select(
            F.struct(*column_names(self.schema)).alias("result")
        ).unionByName(
            with_arrival_watermark(segments, self.rules).select(*arrival_cols),
            allowMissingColumns=True,
        )
        writer = self._writer(combined, self.table).outputMode(self.output_mode)
        return [writer.foreachBatch(self._store).start()]

    def result(self) -> DataFrame:
        return self._results().read()

    def _results(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{self.table}", self.schema)

    def _clock(self, batch_id: int) -> Folder:
        """Alternate between two folders so a replay finds the previous batch's clock unchanged."""
        return Folder(self.spark, f"{self.path}/progress/clock/{batch_id % 2}")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_ms = F.lit(
            (self._clock(batch_id - 1).read_note() or {}).get("ms")
        ).cast("bigint")
        now_ms = F.greatest("received_ms", previous_ms)
        is_late = now_ms - F.col("segment")[self.time_ms] > self.rules.allowed_delay_ms
        clock = Observation()
        observed = batch_df.observe(
            clock, F.greatest(F.max("received_ms"), previous_ms).alias("ms")
        )
        output = observed.filter(F.isnotnull("result") | is_late).select(
            "result", "segment"
        )
        with cached(output):
            metrics = collect_metrics(
                output, results="count(result)", late="count(segment)"
            )
            if metrics["late"]:
                self._late().append(
                    batch_id, output.filter("segment IS NOT NULL").select("segment.*")
                )
            if metrics["results"]:
                self._results().append(
                    batch_id, output.filter("result IS NOT NULL").select("result.*")
                )
        self._clock(batch_id).write_note(clock.get)
