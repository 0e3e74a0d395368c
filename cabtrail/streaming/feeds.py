"""Streaming sources and the watermarks that jobs use to track event-time progress."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cabtrail.operators.segments import is_on_time
from cabtrail.rules import Rules
from cabtrail.schemas import (
    READING_FEED_SCHEMA,
    SEGMENT_FEED_SCHEMA,
    SEGMENT_TABLE_SCHEMA,
)


def _stream_reader(spark: SparkSession, options: dict) -> DataStreamReader:
    return spark.readStream.options(recursiveFileLookup=True, **options)


def watch_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream lines from text files as they land. ``options`` are passed to the file source."""
    return (
        _stream_reader(spark, options).text(folder).withColumnRenamed("value", "line")
    )


def watch_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream typed segments from Parquet files, which must land in ``received_at`` order."""
    return _stream_reader(spark, options).schema(SEGMENT_FEED_SCHEMA).parquet(folder)


def watch_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream individual GPS readings from Parquet files as they land."""
    return _stream_reader(spark, options).schema(READING_FEED_SCHEMA).parquet(folder)


def heartbeat(spark: SparkSession, received_ms: int) -> DataFrame:
    """Create a segment feed row in which every column except ``received_at`` is null.

    Jobs buffer rows until the watermark passes them. Writing a heartbeat advances the watermark
    and flushes those rows when the feed is idle or has ended.
    """
    null_cols = (
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(SEGMENT_TABLE_SCHEMA)
    )
    received_at = F.timestamp_millis(F.lit(received_ms)).alias("received_at")
    return spark.range(0, 1, 1, 1).select(*null_cols, received_at)


def _with_watermark(df: DataFrame, time_expr: str, rules: Rules) -> DataFrame:
    # Add 1 ms because Spark treats a row exactly on the watermark as late.
    delay = f"{rules.allowed_delay_ms + 1} milliseconds"
    return df.withColumn("event_time", F.expr(time_expr)).withWatermark(
        "event_time", delay
    )


def on_time_events(
    segments: DataFrame, predicate: Column, time_ms_col: str, rules: Rules
) -> DataFrame:
    """Return on-time rows matching ``predicate``, with a watermarked ``event_time`` column.

    ``event_time`` comes from ``time_ms_col``. Watermarking only the matching events has two
    problems. First, the watermark would stall while no rows match, so the other rows also advance
    it, using their arrival time. Second, one device with its clock set ahead would make all other
    events look late, so the same query must also read the feed through
    :func:`with_arrival_watermark`.
    """
    df = segments.withColumn(
        "event_ms",
        F.when(predicate & is_on_time(time_ms_col, rules), F.col(time_ms_col)),
    )
    events = _with_watermark(
        df, "coalesce(timestamp_millis(event_ms), received_at)", rules
    )
    # The filter must reference event_time, or Spark would push it below the watermark.
    return events.filter("unix_millis(event_time) <=> event_ms").drop("event_ms")


def with_arrival_watermark(segments: DataFrame, rules: Rules) -> DataFrame:
    """Add a watermark on arrival time (``received_at``) without changing the rows.

    Spark uses the minimum watermark in a query, so this one caps the global watermark.
    """
    return _with_watermark(segments, "received_at", rules).drop("event_time")
