"""Streaming segment ingestion from landed text files and from a feed that contains duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.operators.segments import is_valid, keep_valid, with_start_date
from cabtrail.plans.frames import alias_columns
from cabtrail.schemas import SEGMENT_COLUMNS, SEGMENTS_SCHEMA
from cabtrail.sources.segment_text import has_all_fields, parse_segments, split_fields
from cabtrail.streaming.job import StreamingJob, WatermarkedJob


class SegmentIngest(StreamingJob):
    """Appends valid segments from text to a date-partitioned table and quarantines short lines."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        valid_segments = keep_valid(parse_segments(stream, self.rules), self.rules)
        short_lines = stream.withColumn("fields", split_fields(F.col("line"))).filter(
            ~has_all_fields()
        )
        return [
            self._append(
                with_start_date(valid_segments, self.rules), "segments", "start_date"
            ),
            self._append(short_lines.select("line"), "quarantine"),
        ]

    def result(self) -> DataFrame:
        return self._appended("segments", f"{SEGMENTS_SCHEMA}, start_date date")

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined for having too few fields."""
        return self._appended("quarantine", "line string")


class SegmentDeduplication(WatermarkedJob):
    """Deduplicates valid, on-time segments, appending each in the micro-batch it first appears in.

    A segment's state is evicted once any further duplicate would be late. Uses an aggregation to
    avoid skew: ``dropDuplicates`` would shuffle every copy of a heavily duplicated row to one task.
    """

    table = "segments"
    schema = SEGMENTS_SCHEMA
    output_mode = "update"

    def choose(self, segments: DataFrame) -> tuple[DataFrame, Column]:
        return segments, is_valid(self.rules)

    def aggregate(self, events: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on retry.
        timestamped_events = events.withColumn("batch_time", F.current_timestamp())
        grouped = timestamped_events.groupBy("event_time", *SEGMENT_COLUMNS)
        return grouped.agg(
            *alias_columns(is_new="min(batch_time) = max(batch_time)")
        ).filter("is_new")
