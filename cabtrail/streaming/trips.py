"""Streaming trip reconstruction from the out-of-order segment feed.

Spark's per-key state would buffer all pending segments of a shared taxi ID in one task. This job
keeps its state in tables instead, and runs the sliced batch reconstruction on finalized segments:

- Pending segments are written once, bucketed by start time. A bucket is read when it can no longer
  receive on-time rows. Segments finalized in the batch they arrive in are not written.
- Each taxi has a state row with its trip count and open trip. A batch upserts only changed rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.operators.continuation import (
    MIN_SENTINEL_MS,
    TAXI_STATE_SCHEMA,
    resume_attempts,
    latest_taxi_states,
)
from cabtrail.operators.segments import from_feed, is_on_time, is_valid
from cabtrail.plans.frames import alias_columns, literal_table
from cabtrail.plans.scratch import cached, checkpoint, collect_metrics
from cabtrail.schemas import (
    LATE_SEGMENTS_SCHEMA,
    SEGMENT_COLUMNS,
    SEGMENTS_SCHEMA,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    column_names,
)
from cabtrail.sources.commits import AppendTable, KeyedTable
from cabtrail.sources.folders import Folder
from cabtrail.streaming.job import SegmentFeedJob

BUCKET_MS = 10 * MINUTE_MS


class _Backlog(NamedTuple):
    """Folders pending after a batch, as ``[batch, bucket]`` pairs from bucket ``first`` onward."""

    batch: int = -1
    first: int = MIN_SENTINEL_MS // BUCKET_MS
    folders: list[list[int]] = []


class LiveTrips(SegmentFeedJob):
    """Appends each finished trip exactly once, soon after on-time data can no longer change it."""

    # Pending-segment folders created by this run, keyed by batch ID.
    _written: dict[int, Folder]

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        self._written = {}
        return [
            self._writer(from_feed(stream), "trips").foreachBatch(self._advance).start()
        ]

    def result(self) -> DataFrame:
        return self._trips().read().select(*TRIP_COLUMNS)

    def waiting(self) -> DataFrame:
        """Return the buffered segments that have not been processed yet."""
        return self._read(self._backlog().folders)

    def on_trips(self, finished_trips: DataFrame, batch_id: int) -> None:
        """Hook called with each batch's new trips. A batch may be replayed after a restart."""

    def _trips(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/trips", f"{TRIPS_SCHEMA}, airport boolean"
        )

    def _taxis(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/taxis", TAXI_STATE_SCHEMA, ["taxi_id"]
        )

    def _folder(self, batch_id: int | str) -> Folder:
        return Folder(self.spark, f"{self.path}/waiting/{batch_id}")

    def _backlog(self) -> _Backlog:
        batch_id = self._taxis().last_label()
        return (
            _Backlog()
            if batch_id is None
            else _Backlog(**self._folder(batch_id).read_note())
        )

    def _read(self, folders: list[list[int]]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], SEGMENTS_SCHEMA)
        paths = (
            f"{self.path}/waiting/{batch_id}/bucket={bucket}"
            for batch_id, bucket in folders
        )
        return self.spark.read.schema(SEGMENTS_SCHEMA).parquet(*paths)

    def _advance(self, segments: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Every write is idempotent, and taxi state is committed last."""
        backlog = self._backlog()
        if batch_id <= backlog.batch:
            return
        watermark_ms = F.unix_millis("received_at") - self.rules.allowed_delay_ms
        with cached(self._placed(segments, backlog)) as bucketed:
            metrics = collect_metrics(
                bucketed,
                first=F.greatest(
                    F.max(F.floor(watermark_ms / BUCKET_MS)), F.lit(backlog.first)
                ),
                oldest="min(bucket)",
                late="count_if(late)",
            )
            first_open_bucket = metrics["first"]
            if metrics["late"]:
                self._late().append(batch_id, bucketed.filter("late"))
            new_backlog = self._hold(bucketed, batch_id, backlog, first_open_bucket)
            ready_folders = [
                folder for folder in backlog.folders if folder[1] < first_open_bucket
            ]
            if ready_folders or (
                metrics["oldest"] is not None and metrics["oldest"] < first_open_bucket
            ):
                ready_segments = bucketed.filter(
                    F.col("bucket") < first_open_bucket
                ).select(*SEGMENT_COLUMNS)
                self._build_trips(
                    self._read(ready_folders).unionByName(ready_segments), batch_id
                )
            else:
                self._taxis().commit(
                    batch_id, literal_table(self.spark, [], TAXI_STATE_SCHEMA)
                )
        for consumed_id in self._written.keys() - {
            batch_id,
            *(folder[0] for folder in new_backlog.folders),
        }:
            self._written.pop(consumed_id).discard_own()

    def _placed(self, segments: DataFrame, backlog: _Backlog) -> DataFrame:
        """Assign valid, on-time rows to an open ``bucket``; flag other valid rows as ``late``."""
        valid = is_valid(self.rules)
        bucket = F.floor(F.col("start_ms") / BUCKET_MS)
        on_time = is_on_time("start_ms", self.rules) & (bucket >= backlog.first)
        return segments.select(
            *column_names(LATE_SEGMENTS_SCHEMA),
            *alias_columns(
                bucket=F.when(valid & on_time, bucket), late=valid & ~on_time
            ),
        )

    def _hold(
        self,
        bucketed: DataFrame,
        batch_id: int,
        backlog: _Backlog,
        first_open_bucket: int,
    ) -> _Backlog:
        """Write the rows in open buckets, then save and return the updated backlog."""
        pending = bucketed.filter(F.col("bucket") >= first_open_bucket).select(
            *SEGMENT_COLUMNS, "bucket"
        )
        folder = self._written.setdefault(batch_id, self._folder(batch_id))
        folder.write_once(pending.write.partitionBy("bucket").parquet)
        buckets = (int(name.partition("=")[2]) for name in folder.children("bucket=*"))
        folders = backlog.folders + [[batch_id, bucket] for bucket in buckets]
        new_backlog = _Backlog(
            batch_id,
            first_open_bucket,
            [f for f in folders if f[1] >= first_open_bucket],
        )
        folder.write_note(new_backlog._asdict())
        return new_backlog

    def _build_trips(self, segments: DataFrame, batch_id: int) -> None:
        # One aggregation identifies both the taxi states to load and the skewed IDs to slice.
        counts = segments.groupBy("taxi_id").count()
        active_taxis = checkpoint(counts.join(self._taxis().read(), "taxi_id", "left"))
        prior_states = active_taxis.filter("used_ids IS NOT NULL")
        attempts = checkpoint(
            resume_attempts(
                segments, prior_states, rules=self.rules, counts=active_taxis
            )
        )
        self._trips().append(batch_id, attempts.filter("finished"))
        self.on_trips(self._trips().read([batch_id]), batch_id)
        self._taxis().commit(batch_id, latest_taxi_states(attempts))
