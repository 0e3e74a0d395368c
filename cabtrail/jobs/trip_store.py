"""A persistent trip table updated incrementally from segment batches, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.clock import DAY_MS
from cabtrail.operators.continuation import (
    MIN_SENTINEL_MS,
    TAXI_STATE_SCHEMA,
    resume_attempts,
    latest_taxi_states,
)
from cabtrail.operators.segments import TIMELINE_SORT_KEYS, from_feed, keep_valid
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.plans.scratch import checkpoint, stage
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.schemas import SEGMENT_COLUMNS, SEGMENTS_SCHEMA, TRIPS_SCHEMA
from cabtrail.sources.commits import AppendTable, KeyedTable

_KEY_COLUMNS = ["taxi_id", "trip_id"]
_TAXI_BUCKETS = 4
_BUCKET_EXPR = f"pmod(xxhash64(taxi_id), {_TAXI_BUCKETS})"
# A mark is a resume point: a finished trip's drop-off segment and trip ID. No trip is open at that
# point, so reconstruction can safely restart from it.
_TAXIS_SCHEMA = (
    f"{TAXI_STATE_SCHEMA}, last_ms bigint, marks array<struct<closed_by:struct<start_ms:bigint,"
    "end_ms:bigint,start_occupied:boolean,end_occupied:boolean,start_lat:double,start_lon:double,"
    "end_lat:double,end_lon:double>,trip_id:int>>"
)
_RECENT_MARKS, _MAX_MARKS = 8, 48


class TripStore:
    """Keeps ``<path>/trips`` equal to a full reconstruction from ``<path>/segments``.

    ``<path>/taxis`` stores each taxi's open trip and trip count, so in-order segments are processed
    without reading history. A taxi with a late segment is rebuilt from its last resume point (mark)
    before that segment. Segments are partitioned by day and taxi bucket, and partitions before the
    resume point are pruned. Merging never reads the stored trips.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._rules = rules
        self._segments = AppendTable(
            spark,
            f"{path}/segments",
            f"{SEGMENTS_SCHEMA}, day bigint, bucket int",
            ["day", "bucket"],
        )
        self._trips = KeyedTable(
            spark, f"{path}/trips", TRIPS_SCHEMA, _KEY_COLUMNS, grows=True
        )
        self._taxis = KeyedTable(spark, f"{path}/taxis", _TAXIS_SCHEMA, ["taxi_id"])

    def trips(self) -> DataFrame:
        """Return the finished trips from all applied batches."""
        return self._trips.read()

    def applied(self) -> list[str]:
        """Return the IDs of the batches applied to the trip table, oldest first."""
        return self._trips.labels()

    def apply(self, batch_id: str, feed: DataFrame) -> bool:
        """Merge a batch of typed segments, or return False if ``batch_id`` was already applied."""
        latest_batch_id = self._trips.last_label()
        if latest_batch_id != self._taxis.last_label():
            # Recover from a failure between that batch's trip commit and taxi state commit.
            self._merge(latest_batch_id)
        if self._trips.has(batch_id):
            return False
        valid_segments = keep_valid(from_feed(feed), self._rules)
        partition_cols = alias_columns(
            day=f"floor(start_ms / {DAY_MS})", bucket=_BUCKET_EXPR
        )
        self._segments.append(
            batch_id, valid_segments.select(*SEGMENT_COLUMNS, *partition_cols)
        )
        self._merge(batch_id)
        return True

    def _merge(self, batch_id: str) -> None:
        batch = self._segments.read([batch_id]).select(*SEGMENT_COLUMNS)
        resume_states = stage(_find_resume_states(batch, self._taxis.read()))
        segments = self._with_history(batch, resume_states.filter("is_late"))
        attempts = stage(
            resume_attempts(segments, resume_states, "closed_by", rules=self._rules)
        )
        stale_keys = resume_states.filter("used_ids < stored_ids").selectExpr(
            "taxi_id", "explode(sequence(used_ids + 1, stored_ids)) AS trip_id"
        )
        changes = attempts.filter("finished").join(stale_keys, _KEY_COLUMNS, "full")
        self._trips.commit(batch_id, changes, deleted=F.isnull("num_stops"))
        self._taxis.commit(
            batch_id, _compute_updated_taxi_states(attempts, resume_states)
        )

    def _with_history(self, batch: DataFrame, late_taxis: DataFrame) -> DataFrame:
        """Union the batch with the stored segments after each late taxi's resume point."""
        first_day = f"floor(min(nvl(since.start_ms, {MIN_SENTINEL_MS})) / {DAY_MS})"
        min_days = (
            late_taxis.groupBy(F.expr(_BUCKET_EXPR)).agg(F.expr(first_day)).collect()
        )
        if not min_days:
            return batch
        predicate = " OR ".join(
            f"(bucket = {bucket} AND day >= {day})" for bucket, day in min_days
        )
        stored = self._segments.read(self._taxis.labels()).filter(predicate)
        history = join_lookup(
            stored,
            late_taxis.select("taxi_id", "since"),
            ["taxi_id"],
            ["start_ms"],
            "inner",
        )
        replay = history.filter(
            f"since IS NULL OR struct({', '.join(TIMELINE_SORT_KEYS)}) > since"
        )
        return checkpoint(batch.union(replay.select(*SEGMENT_COLUMNS)))


def _find_resume_states(batch: DataFrame, taxi_states: DataFrame) -> DataFrame:
    """For each taxi in the batch, return the latest known state that the batch cannot affect."""
    time_ranges = batch.groupBy("taxi_id").agg(
        *alias_columns(from_ms="min(start_ms)", to_ms="max(start_ms)")
    )
    joined = time_ranges.join(taxi_states, "taxi_id", "left").withColumns(
        {
            "is_late": F.expr("nvl(from_ms <= last_ms, false)"),
            "marks": F.expr("filter(marks, mark -> mark.closed_by.start_ms < from_ms)"),
        }
    )
    return joined.withColumn("mark", F.expr("try_element_at(marks, -1)")).select(
        "taxi_id",
        "is_late",
        "marks",
        *alias_columns(
            since="mark.closed_by",
            used_ids="nvl(if(is_late, mark.trip_id, used_ids), 0)",
            open="if(is_late, NULL, open)",
            stored_ids="nvl(used_ids, 0)",
            last_ms="greatest(last_ms, to_ms)",
        ),
    )


def _compute_updated_taxi_states(
    attempts: DataFrame, resume_states: DataFrame
) -> DataFrame:
    """Return the new state of each taxi in the batch, with marks for its latest trips and days."""
    new_marks = attempts.filter("finished").selectExpr(
        "taxi_id", "struct(closed_by, trip_id) AS mark"
    )
    day_expr = f"floor(mark.closed_by.start_ms / {DAY_MS})"
    marks = (
        new_marks.union(resume_states.selectExpr("taxi_id", "explode(marks)"))
        .selectExpr(
            "*",
            f"stack(2, {day_expr}, NULL, NULL, mark.trip_id % {_RECENT_MARKS}) AS (day, turn)",
        )
        .groupBy("taxi_id", "day", "turn")
        .agg(*alias_columns(mark="max(mark)"))
        .groupBy("taxi_id")
        .agg(
            *alias_columns(
                marks=f"reverse(slice(sort_array(collect_set(mark), false), 1, {_MAX_MARKS}))"
            )
        )
    )
    new_states = latest_taxi_states(attempts).toDF("taxi_id", "now_used", "now_open")
    joined = (
        resume_states.drop("marks")
        .join(new_states, "taxi_id", "left")
        .join(marks, "taxi_id", "left")
    )
    return joined.withColumns(
        {
            "used_ids": F.expr("nvl(now_used, used_ids)"),
            "open": F.expr("if(now_used IS NULL, open, now_open)"),
        }
    )
