"""Tests for streaming jobs, restarting from the checkpoint between micro-batches."""

from datetime import date
from itertools import count

import pytest

from cabtrail.plans.frames import literal_table
from cabtrail.plans.ordered import in_large_group
from cabtrail.schemas import GEOFENCES_SCHEMA
from cabtrail.session import overriding
from cabtrail.sources.commits import KeyedTable
from cabtrail.streaming.feeds import (
    heartbeat,
    watch_lines,
    watch_readings,
    watch_segments,
)
from cabtrail.streaming.ingest import SegmentDeduplication, SegmentIngest
from cabtrail.streaming.monitoring import (
    GeofencePickups,
    LastPositions,
    SpeedingEpisodes,
)
from cabtrail.streaming.revenue import RevenueFromSegments, RevenueFromTripFiles
from cabtrail.streaming.trips import LiveTrips
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    HOUR,
    MINUTE,
    NAN,
    NOON_MS,
    TOWN,
    create_feed_df,
    offset_position,
    generate_segments,
    create_readings_df,
    segment,
)


class MicroBatchRunner:
    """Write one input batch at a time and restart the job to process all available data."""

    def __init__(self, spark, base_dir, job_class, watch, *arguments):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.watch = watch
        self.new_job = lambda: job_class(
            spark, str(base_dir / "job"), *arguments, trigger={"availableNow": True}
        )
        self.job = self.new_job()
        self.numbers = count()
        self.rows_in_state = None
        self.rows_read = 0

    def catch_up(self):
        queries = self.new_job().start(self.watch(self.spark, str(self.folder)))
        for query in queries:
            query.awaitTermination()
        self.rows_in_state = sum(
            op.numRowsTotal for op in queries[0].lastProgress.stateOperators
        )
        self.rows_read += sum(
            progress.numInputRows for progress in queries[0].recentProgress
        )
        return self.job.result()

    def table(self, df):
        df.coalesce(1).write.parquet(str(self.folder / str(next(self.numbers))))
        return self.catch_up()

    def segments(self, rows, received_ms=None):
        return self.table(create_feed_df(self.spark, rows, received_ms))

    def tick(self, timestamp_ms):
        return self.table(heartbeat(self.spark, timestamp_ms))

    def lines(self, *lines):
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{next(self.numbers)}.txt").write_text("\n".join(lines))
        return self.catch_up()


@pytest.fixture
def landing(spark, tmp_path):
    with overriding(spark, {"spark.sql.shuffle.partitions": 2}):
        yield lambda *arguments: MicroBatchRunner(spark, tmp_path, *arguments)


@pytest.fixture
def stop_after_next_commit(monkeypatch):
    """Inject a failure after the next table commit, before Spark marks the batch as complete."""
    original_commit = KeyedTable.commit

    def commit_then_fail(*arguments):
        monkeypatch.undo()
        original_commit(*arguments)
        raise OSError("stopped by the test")

    return lambda: monkeypatch.setattr(KeyedTable, "commit", commit_then_fail)


def test_ingest_keeps_duplicates_and_quarantines_short_lines(landing, tmp_path):
    # Synthetic segment line, deliberately truncated and corrupted below.
    line = (
        "7,'2010-03-01 23:59:00',37.5,-122.5,'E','2010-03-02 00:00:00',37.6,-122.6,'M'"
    )
    runner = landing(SegmentIngest, watch_lines)
    runner.lines(line, line[:30], line.replace("'M'", "'E'"))
    ingested_df = runner.lines(line, line.replace("2010", "x"))
    assert_rows_equal(
        ingested_df.select("start_date"),
        [(date(2010, 3, 1),)] * 2 + [(date(1969, 12, 31),)],
    )
    assert_rows_equal(runner.job.quarantine(), [(line[:30],)])
    assert (tmp_path / "job" / "segments" / "start_date=2010-03-01").is_dir()


def test_deduplication_retains_state_only_for_allowed_lateness(landing):
    first_row = segment("MM")
    distinct_row = segment("ME")
    late_row = segment("EM")
    future_row = segment("MM", minute=3 * DAY // MINUTE)
    deadline_ms = NOON_MS + 2 * HOUR
    runner = landing(SegmentDeduplication, watch_segments)

    assert_rows_equal(
        runner.segments(
            [first_row, first_row, future_row], [NOON_MS, NOON_MS, deadline_ms]
        ),
        [first_row, future_row],
    )
    runner.segments(
        [first_row, distinct_row, late_row], [deadline_ms, deadline_ms, NOON_MS + DAY]
    )
    assert runner.rows_in_state == 1
    assert_rows_equal(
        runner.segments([future_row], [NOON_MS + 2 * DAY]),
        [first_row, distinct_row, future_row],
    )
    assert_rows_equal(runner.job.late().drop("received_at"), [late_row])


def test_deduplication_scans_batch_once_per_output_table(landing):
    valid_row = segment("MM", taxi=0)
    late_row = segment("EM")
    row_with_nulls = valid_row._replace(start_lat=None, end_occupied=None)
    rows = [
        valid_row,
        valid_row,
        valid_row._replace(taxi_id=None),
        row_with_nulls,
        segment("EE"),
        late_row,
        late_row,
    ]
    runner = landing(SegmentDeduplication, watch_segments)

    assert_rows_equal(
        runner.segments(rows, [NOON_MS] * 5 + [NOON_MS + 3 * HOUR] * 2), [valid_row]
    )
    assert_rows_equal(runner.job.late().drop("received_at"), [late_row, late_row])
    assert runner.rows_read == 2 * len(rows)


def test_empty_batch_skips_commit_and_preserves_watermark(spark, landing, tmp_path):
    latest_row = segment("MM", 600)
    stale_row = segment("MM", 0)
    runner = landing(SegmentDeduplication, watch_segments)
    runner.segments([latest_row])
    runner.table(create_feed_df(spark, []))
    assert_rows_equal(runner.segments([stale_row]), [latest_row])
    assert_rows_equal(runner.job.late().drop("received_at"), [stale_row])
    assert len(list((tmp_path / "job").glob("*/commit=*"))) == 2


@pytest.mark.parametrize(
    "job", [SegmentDeduplication, GeofencePickups, SpeedingEpisodes]
)
def test_out_of_order_file_routes_rows_behind_watermark_to_late_table(
    spark, landing, job
):
    fence_args = [literal_table(spark, [(1, "a", *AIRPORT, 1.0)], GEOFENCES_SCHEMA)]
    runner = landing(job, watch_segments, *fence_args[: job is GeofencePickups])
    latest_row, recent_row, stale_row = (
        segment("EM", minute, start=TOWN, end=AIRPORT) for minute in (600, 500, 0)
    )
    runner.segments([latest_row])
    runner.segments([stale_row, recent_row])
    results_per_row = 3 if job is GeofencePickups else 1
    assert runner.tick(NOON_MS + DAY).count() == 2 * results_per_row
    assert_rows_equal(runner.job.late().drop("received_at"), [stale_row])


def test_incremental_batch_writes_only_new_rows_and_updated_taxis(
    spark, landing, tmp_path
):
    def read_newly_written_taxi_ids(existing_files, table_name):
        new_files = (
            set((tmp_path / "job" / table_name).rglob("*.parquet")) - existing_files
        )
        return spark.read.parquet(*map(str, new_files)).select("taxi_id")

    runner = landing(LiveTrips, watch_segments)
    backlog = [
        segment(kind, minute, taxi_id)
        for taxi_id in range(200)
        for kind, minute in (("EM", 0), ("MM", 200))
    ]
    runner.segments([*backlog, segment("ME", 85, taxi=7)])
    existing_files = set(tmp_path.rglob("*.parquet"))
    assert runner.segments([segment("MM", 215, taxi=9)]).count() == 1
    assert_rows_equal(read_newly_written_taxi_ids(existing_files, "waiting"), [(9,)])
    assert_rows_equal(read_newly_written_taxi_ids(existing_files, "taxis"), [(7,)])
    assert runner.job.waiting().count() == 201


def test_segments_finalized_in_same_batch_are_not_buffered(spark, landing, tmp_path):
    mid_trip_row = segment("MM", 1, taxi=0)
    pending_row = segment("EM", 500)
    trip_segments = [
        segment("EM", 0, taxi=0),
        mid_trip_row,
        mid_trip_row,
        segment("ME", 2, taxi=0),
    ]
    null_id_row = trip_segments[0]._replace(taxi_id=None)
    row_with_nulls = mid_trip_row._replace(
        start_ms=None, start_lat=None, end_occupied=None
    )
    runner = landing(LiveTrips, watch_segments)

    trips_df = runner.segments(
        [null_id_row, *trip_segments[1:], row_with_nulls, pending_row]
    )
    assert_rows_equal(trips_df, brute_force.summarize_trips(trip_segments))
    pending_files = (tmp_path / "job" / "waiting").rglob("*.parquet")
    assert_rows_equal(spark.read.parquet(*map(str, pending_files)), [pending_row])
    assert runner.job.late().isEmpty()


def test_replayed_batch_merges_buffered_and_new_segments_exactly_once(
    landing, stop_after_next_commit
):
    kind_by_minute = {0: "EM", 200: "MM", 201: "ME", 600: "EM", 601: "ME"}
    rows = [
        segment(kind, minute, start=AIRPORT) for minute, kind in kind_by_minute.items()
    ]
    runner = landing(RevenueFromSegments, watch_segments)
    runner.segments(rows[:1])

    stop_after_next_commit()
    with pytest.raises(Exception, match="stopped by the test"):
        runner.segments(rows[1:])
    assert_rows_equal(runner.catch_up(), [(date(2022, 2, 7), 1, 3.5)])
    assert_rows_equal(runner.job.waiting(), rows[3:])
    assert_rows_equal(runner.tick(NOON_MS + DAY), [(date(2022, 2, 7), 2, 7.0)])
    assert_rows_equal(runner.job.trips(), brute_force.summarize_trips(rows))


def test_skewed_key_is_detected_without_extra_scan(
    spark, landing, small_slices, monkeypatch
):
    skew_results = []

    def detect_skew_without_scan(segments_df, *arguments):
        skew_results.append(
            in_large_group(
                segments_df.filter("raise_error('read') IS NULL"), *arguments
            )
        )
        return skew_results[-1]

    monkeypatch.setattr(
        "cabtrail.operators.segments.in_large_group", detect_skew_without_scan
    )
    rows = generate_segments(200)
    runner = landing(LiveTrips, watch_segments)
    runner.segments([row._replace(taxi_id=row.taxi_id or None) for row in rows])
    assert_rows_equal(runner.tick(NOON_MS + DAY), brute_force.summarize_trips(rows))
    assert [result is not None for result in skew_results] == [True, True]


def test_live_trips_match_batch_result(landing):
    rows = generate_segments(300)
    delays = [(i * 37 % 125) * MINUTE for i in range(len(rows))]
    arrivals = sorted((row.start_ms + delay, row) for row, delay in zip(rows, delays))
    runner = landing(LiveTrips, watch_segments)
    trip_counts = []
    for batch in (arrivals[:150], arrivals[150:160], arrivals[160:]):
        trip_counts.append(
            runner.segments(
                [row for _, row in batch], [received_ms for received_ms, _ in batch]
            ).count()
        )
    assert 0 < trip_counts[0] < trip_counts[-1]
    assert 0 < runner.job.waiting().count() < len(rows) / 4

    on_time_rows = [row for row, delay in zip(rows, delays) if delay <= 2 * HOUR]
    assert_rows_equal(
        runner.tick(NOON_MS + DAY), brute_force.summarize_trips(on_time_rows)
    )
    assert runner.job.late().count() == len(rows) - len(on_time_rows) > 0
    assert runner.job.waiting().isEmpty()


def test_open_trip_is_recovered_and_counted_once_after_crash(
    landing, stop_after_next_commit
):
    outside_airport = offset_position(AIRPORT, 2)
    trip_segments = [
        segment("EM", 0, start=AIRPORT),
        segment("MM", 200, start=outside_airport),
        segment("ME", 400, start=outside_airport),
    ]
    runner = landing(RevenueFromSegments, watch_segments)
    runner.segments(trip_segments[:2])
    assert runner.segments(trip_segments[2:]).isEmpty()

    stop_after_next_commit()
    with pytest.raises(Exception, match="stopped by the test"):
        runner.tick(NOON_MS + DAY)
    assert_rows_equal(
        runner.catch_up(),
        [(date(2022, 2, 7), 1, *brute_force.compute_airport_fares(trip_segments))],
    )
    assert_rows_equal(runner.job.trips(), brute_force.summarize_trips(trip_segments))


def test_trip_files_update_revenue_exactly_once_after_crash(
    landing, stop_after_next_commit
):
    # Synthetic trip lines, one of which is deliberately malformed.
    line = f"1\t1,{NOON_MS},{NOON_MS},1,{AIRPORT[0]},{AIRPORT[1]}"
    runner = landing(RevenueFromTripFiles, watch_lines)
    runner.lines(line, "broken")
    stop_after_next_commit()
    with pytest.raises(Exception, match="stopped by the test"):
        runner.lines(line)
    revenue_df = runner.lines(line, f"1\t1,0,0,2,{AIRPORT[0]},{AIRPORT[1]},NaN,0")
    assert_rows_equal(
        revenue_df, [(date(2022, 2, 7), 3, 10.5), (date(1969, 12, 31), 1, NAN)]
    )


def test_late_reading_does_not_overwrite_newer_position(spark, landing):
    runner = landing(LastPositions, watch_readings)
    runner.table(
        create_readings_df(
            spark,
            [
                (1, NOON_MS, *TOWN, True, NOON_MS),
                (2, NOON_MS, *TOWN, True, NOON_MS + 9),
            ],
        )
    )
    second_batch = [
        (1, NOON_MS - 1, *AIRPORT, False, NOON_MS + DAY),
        (1, NOON_MS + 1, NAN, TOWN[1], False, NOON_MS + DAY),
        (2, NOON_MS, *AIRPORT, False, NOON_MS + 5),
        (None, NOON_MS, *TOWN, True, NOON_MS),
    ]
    expected = [(1, NOON_MS, *TOWN, True, 2), (2, NOON_MS, *AIRPORT, False, 2)]
    assert_rows_equal(runner.table(create_readings_df(spark, second_batch)), expected)


def test_pickup_is_counted_in_three_sliding_windows_per_matching_geofence(
    spark, landing
):
    fences_df = literal_table(
        spark,
        [(1, "a", *TOWN, 1.0), (2, None, *TOWN, 50.0), (3, "c", *AIRPORT, 1.0)],
        GEOFENCES_SCHEMA,
    )
    pickup = segment("EM", minute=9)
    deadline_ms = pickup.end_ms + 2 * HOUR
    runner = landing(GeofencePickups, watch_segments, fences_df)
    assert runner.segments(
        [pickup, segment("ME")], [pickup.end_ms, deadline_ms]
    ).isEmpty()

    counts_df = runner.segments(
        [pickup] * 3, [deadline_ms, deadline_ms + 1, NOON_MS + DAY]
    )
    assert_rows_equal(
        counts_df,
        [
            (fence_id, NOON_MS + minute * MINUTE, 2)
            for fence_id in (1, 2)
            for minute in (-10, 0, 10)
        ],
    )
    assert runner.rows_in_state == 0


def test_out_of_order_row_merges_two_speeding_episodes(landing):
    def make_speeding_row(minute):
        return segment("EM", minute, start=TOWN, end=AIRPORT)

    after_gap_row = make_speeding_row(30)._replace(start_ms=NOON_MS + 30 * MINUTE + 1)
    runner = landing(SpeedingEpisodes, watch_segments)
    assert runner.segments(
        [make_speeding_row(0), make_speeding_row(20), after_gap_row, segment("MM", 25)]
    ).isEmpty()

    alerts_df = runner.segments(
        [make_speeding_row(10), make_speeding_row(10), make_speeding_row(25)],
        [NOON_MS + HOUR, NOON_MS + HOUR, NOON_MS + DAY],
    )
    km = brute_force.km(TOWN, AIRPORT)
    single_row_episode = (1, after_gap_row.start_ms, after_gap_row.start_ms, 1, km)
    assert_rows_equal(
        alerts_df, [(1, NOON_MS, NOON_MS + 20 * MINUTE, 4, km), single_row_episode]
    )
