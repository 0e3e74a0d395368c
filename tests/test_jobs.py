"""End-to-end tests for the batch jobs, including failure recovery and idempotency."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from cabtrail import Rules, cli
from cabtrail.jobs import airport_revenue, restatement
from cabtrail.jobs.revenue_store import RevenueStore
from cabtrail.jobs.trip_store import TripStore
from cabtrail.plans.frames import literal_table
from cabtrail.sources.commits import AppendTable, KeyedTable
from cabtrail.sources.folders import Folder
from cabtrail.sources.revenue_text import read_revenue
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRPORT,
    DAY,
    MINUTE,
    NAN,
    NOON_MS,
    create_archive_df,
    create_feed_df,
    generate_segments,
    segment,
)

# Synthetic records, some intentionally malformed: out-of-order input and a trip spanning midnight
# (taxi 1), a speed rejection (2), a restart (3), an unparseable timestamp (4), a skipped NaN record
# mid-trip (5), an hour-long drop-off (6), unparseable IDs (0) and truncated records (7).
SEGMENT_TEXT = """\
1,'2010-03-01 23:57:00',37.62,-122.38,'E','2010-03-01 23:58:00',37.62,-122.38,'E'
1,'2010-03-01 23:58:00',37.62,-122.38,'E','2010-03-01 23:59:00',37.62,-122.38,'M'
1,'2010-03-02 00:00:00',37.63,-122.39,'M','2010-03-02 00:01:00',37.64,-122.40,'E'
1,'2010-03-01 23:59:00',37.62,-122.38,'M','2010-03-02 00:00:00',37.63,-122.39,'M'
2,'2010-03-02 08:00:00',37.62,-122.38,'E','2010-03-02 08:01:00',37.62,-122.38,'M'
2,'2010-03-02 08:01:00',37.62,-122.38,'M','2010-03-02 08:02:00',37.78,-122.41,'M'
2,'2010-03-02 08:02:00',37.78,-122.41,'M','2010-03-02 08:03:00',37.78,-122.41,'E'
2,'2010-03-02 08:03:00',37.78,-122.41,'E','2010-03-02 08:04:00',37.78,-122.41,'M'
2,'2010-03-02 08:04:00',37.78,-122.41,'M','2010-03-02 08:05:00',37.79,-122.40,'E'
3,'2010-03-02 09:00:00',37.65,-122.41,'E','2010-03-02 09:01:00',37.64,-122.40,'M'
3,'2010-03-02 09:02:00',37.64,-122.40,'E','2010-03-02 09:03:00',37.63,-122.39,'M'
3,'2010-03-02 09:03:00',37.63,-122.39,'M','2010-03-02 09:04:00',37.62,-122.38,'M'
3,'2010-03-02 09:04:00',37.62,-122.38,'M','2010-03-02 09:05:00',37.61,-122.37,'E'
4,'2010-03-02 10:00:00',37.62,-122.38,'E',NULL,37.62,-122.38,'M'
4,'2010-03-02 10:01:00',37.62,-122.38,'M','2010-03-02 10:02:00',37.63,-122.39,'E'
5,'2010-03-02 11:00:00',37.62,-122.38,'M','2010-03-02 11:01:00',37.62,-122.38,'E'
5,'2010-03-02 11:01:00',37.62,-122.38,'E','2010-03-02 11:02:00',37.62,-122.38,'M'
5,'2010-03-02 11:02:00',37.62,-122.38,'M','2010-03-02 11:02:00',37.62,-122.38,'M'
5,'2010-03-02 11:03:00',37.62,-122.38,'M','2010-03-02 11:04:00',NaN,-122.39,'M'
5,'2010-03-02 11:04:00',37.63,-122.39,'M','2010-03-02 11:05:00',37.78,-122.41,'E'
6,'2010-03-02 12:00:00',37.62,-122.38,'E','2010-03-02 12:01:00',37.62,-122.38,'M'
6,'2010-03-02 12:01:00',37.62,-122.38,'M','2010-03-02 13:01:00',37.63,-122.39,'E'
x,'2010-03-02 14:00:00',37.78,-122.41,'E','2010-03-02 14:01:00',37.78,-122.41,'M',extra
y,'2010-03-02 14:01:00',37.78,-122.41,'M','2010-03-02 14:02:00',37.79,-122.40,'m'
7,'2010-03-02 15:00:00',37.62,-122.38,'M','2010-03-02 15:01:00',37.63,-122.39,''
7,'2010-03-02 15:01:00',37.63
"""
TRIP_LINES = [
    "0\t1,1267567260000,1267567320000,2,37.78,-122.41,37.79,-122.4",
    "1\t1,1267516740000,1267516860000,3,37.62,-122.38,37.63,-122.39,37.64,-122.4",
    "2\t2,1267545840000,1267545900000,2,37.78,-122.41,37.79,-122.4",
    "3\t1,1267549380000,1267549500000,3,37.63,-122.39,37.62,-122.38,37.61,-122.37",
    "4\t1,0,1267552920000,2,37.62,-122.38,37.63,-122.39",
    "5\t1,1267556520000,1267556700000,3,37.62,-122.38,37.62,-122.38,37.78,-122.41",
]
EXPECTED_REVENUE = [
    (date(1969, 12, 31), 5.925580195992047),
    (date(2010, 3, 1), 8.351034594067821),
    (date(2010, 3, 2), 42.607228479714294),
]


@pytest.fixture
def source(tmp_path):
    """Write the sample segments, splitting trips across a plain-text file and a gzip file."""
    input_dir = tmp_path / "segments"
    lines = SEGMENT_TEXT.splitlines()
    input_dir.mkdir()
    (input_dir / "a.segments").write_text("\r\n".join(lines[::2]))
    (input_dir / "b.segments.gz").write_bytes(
        gzip.compress("\n".join(lines[1::2]).encode())
    )
    return str(input_dir)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def fail(*_, **__):
    raise OSError("stopped by the test")


def test_pipeline_writes_trips_and_revenue_from_segment_files(spark, source, tmp_path):
    output = tmp_path / "out"
    assert_rows_equal(airport_revenue.run(spark, source, str(output)), EXPECTED_REVENUE)
    files = [
        path.read_text().splitlines() for path in (output / "pass1").glob("part-*")
    ]
    assert all(lines == sorted(lines) for lines in files)
    assert sorted(line for lines in files for line in lines) == TRIP_LINES

    mtimes = get_file_mtimes(output)
    with pytest.raises(FileExistsError):
        airport_revenue.run(spark, source, str(output))
    assert_rows_equal(
        airport_revenue.run(spark, source, str(output), resume=True), EXPECTED_REVENUE
    )
    assert get_file_mtimes(output) == mtimes


def test_resume_rejects_changed_input_or_rules(spark, source, tmp_path):
    output = tmp_path / "out"
    airport_revenue.run(spark, source, str(output))
    mtimes = get_file_mtimes(output)
    with pytest.raises(airport_revenue.RunConflictError, match="input"):
        airport_revenue.run(spark, str(tmp_path / "missing"), str(output), resume=True)
    with pytest.raises(airport_revenue.RunConflictError, match="fare_per_km"):
        airport_revenue.run(
            spark, source, str(output), Rules(fare_per_km=9), resume=True
        )
    assert_rows_equal(
        airport_revenue.run(spark, f"file://{source}/", str(output), resume=True),
        EXPECTED_REVENUE,
    )
    assert get_file_mtimes(output) == mtimes


def test_no_stage_starts_if_any_output_exists(spark, source, tmp_path):
    (tmp_path / "out" / "pass2").mkdir(parents=True)
    for job in (
        airport_revenue.run,
        airport_revenue.build_trip_files,
        airport_revenue.build_revenue_files,
    ):
        with pytest.raises(FileExistsError):
            job(spark, source, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").rglob("*")] == ["pass2"]


@pytest.mark.parametrize("stage, writer", [(1, "write_trips"), (2, "write_revenue")])
def test_failed_run_reports_stage_and_can_resume(
    spark, source, tmp_path, monkeypatch, stage, writer
):
    output = tmp_path / "out"

    def fail_after_partial_write(*_):
        (output / f"pass{stage}").mkdir(parents=True)
        (output / f"pass{stage}" / "part-torn").write_text(TRIP_LINES[1])
        fail()

    with monkeypatch.context() as patch, pytest.raises(
        airport_revenue.StageFailed
    ) as exc_info:
        patch.setattr(airport_revenue, writer, fail_after_partial_write)
        airport_revenue.run(spark, source, str(output))
    assert exc_info.value.stage == stage and (output / "pass2").exists() == (stage == 2)

    trip_mtimes = get_file_mtimes(output / "pass1")
    assert_rows_equal(
        airport_revenue.run(spark, source, str(output), resume=True), EXPECTED_REVENUE
    )
    assert (get_file_mtimes(output / "pass1") == trip_mtimes) == (stage == 2)
    assert len(list(output.glob("_superseded/*/*/part-torn"))) == 1


def test_cli_passes_rules_and_reports_failed_stage(spark, source, tmp_path):
    output = str(tmp_path / "out")
    assert (
        cli.main(["run", source, output, "--base-fare", "1", "--fare-per-km", "0"]) == 0
    )
    assert sorted(
        row.revenue for row in read_revenue(spark, f"{output}/pass2").collect()
    ) == [1, 1, 2]
    assert cli.main(["revenue", f"{output}/pass1", f"{output}/again"]) == 0
    assert_rows_equal(read_revenue(spark, f"{output}/again"), EXPECTED_REVENUE)
    assert cli.main(["run", source, output]) == cli.EXIT_OUTPUT_EXISTS
    assert cli.main(["run", str(tmp_path / "missing"), str(tmp_path / "other")]) == 1


def test_cli_runs_table_and_streaming_jobs(spark, source, tmp_path):
    feed_path, archive_path, trips_path = (
        str(tmp_path / name) for name in ("feed", "archive", "trips")
    )
    create_feed_df(
        spark, [segment("EM", 0, start=AIRPORT), segment("ME", 1)]
    ).write.parquet(feed_path)
    create_archive_df(
        spark, [(1, NOON_MS, NOON_MS + 1, [AIRPORT, AIRPORT])]
    ).write.parquet(archive_path)

    def run_cli(command, source_path, output, *options):
        assert cli.main([command, source_path, str(tmp_path / output), *options]) == 0
        return str(tmp_path / output)

    run_cli("trips", source, "trips")
    revenue_df = RevenueStore(spark, run_cli("load", trips_path, "revenue")).revenue()
    assert_rows_equal(revenue_df.select("ride_date", "revenue"), EXPECTED_REVENUE)
    assert TripStore(
        spark, run_cli("merge", feed_path, "store", "--delivery", "a")
    ).applied() == ["a"]
    run_cli("publish", feed_path, "published")
    restated_path = run_cli("restate", feed_path, "published", "--fare-per-km", "0")
    assert spark.read.parquet(restated_path).first().revenue == 3.5
    assert (
        spark.read.parquet(run_cli("curate-tracks", feed_path, "a") + "/tracks").count()
        == 2
    )
    assert (
        spark.read.parquet(
            run_cli("curate-trips", archive_path, "b") + "/trips"
        ).count()
        == 1
    )
    ingested_path = run_cli("stream", source, "ingested", "--job", "ingest", "--once")
    assert spark.read.parquet(f"{ingested_path}/segments").count() == 21


@pytest.mark.parametrize("snapshot_every, grows", [(2, False), (1, True)])
def test_keyed_table_merges_changes_across_snapshots(
    spark, tmp_path, snapshot_every, grows
):
    table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], snapshot_every, grows
    )
    expected = {}
    for label, changes in enumerate(
        [{1: 1, 2: 2}, {2: None, 3: 3}, {1: None, 2: 20}, {}, {3: 30}]
    ):
        changes_df = literal_table(spark, list(changes.items()), "k int, v int")
        assert table.commit(label, changes_df, deleted=F.isnull("v"))
        assert not table.commit(0, changes_df.withColumn("v", F.lit(-1)))
        expected |= changes
        assert_rows_equal(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert table.labels() == list("01234")


def test_commit_avoids_listing_all_generations(spark, tmp_path, monkeypatch):
    for version in range(1001):
        commit_dir = tmp_path / str(version // 2) / f"{version:010d}-changes-{version}"
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    listed_paths = set()
    list_children = Folder.complete_children
    monkeypatch.setattr(
        Folder,
        "complete_children",
        lambda folder: listed_paths.add(folder.path) or list_children(folder),
    )
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=2)
    assert table.commit("new", spark.range(1)) and table.last_label() == "new"
    assert len(listed_paths) < 20


def test_append_table_ignores_incomplete_commits_and_rejects_path_traversal(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append("a", spark.range(5))
    (tmp_path / "commit=a" / "_SUCCESS").unlink()
    assert table.read().isEmpty()
    assert table.append("a", spark.range(2)) and table.read().count() == 2
    with pytest.raises(ValueError):
        table.append("../elsewhere", spark.range(1))


def test_folder_is_deleted_only_by_its_writer(spark, tmp_path):
    owner = Folder(spark, tmp_path / "state")
    non_owner = Folder(spark, tmp_path / "state")
    owner.write_once(spark.range(1).write.parquet)
    assert not non_owner.write_once(fail)
    non_owner.discard_own()
    assert non_owner.exists()
    owner.discard_own()
    assert not non_owner.exists()


def test_incremental_trips_match_full_rebuild_after_each_batch(spark, tmp_path):
    rows = sorted(generate_segments(500), key=lambda row: row.start_ms)
    late = rows[::9]
    in_order = [row for i, row in enumerate(rows) if i % 9]
    applied_rows = []
    for batch_id, batch in enumerate([in_order[:200], in_order[200:], late]):
        assert TripStore(spark, str(tmp_path)).apply(
            str(batch_id), create_feed_df(spark, batch)
        )
        applied_rows += batch
        assert_rows_equal(
            TripStore(spark, str(tmp_path)).trips(),
            brute_force.summarize_trips(applied_rows),
        )

    mtimes = get_file_mtimes(tmp_path)
    assert not TripStore(spark, str(tmp_path)).apply("1", create_feed_df(spark, late))
    assert get_file_mtimes(tmp_path) == mtimes


def test_batch_reads_only_history_affected_by_late_rows(spark, tmp_path):
    def make_day_segments(day, transitions):
        return [
            segment(transition, day * DAY // MINUTE + minute)
            for minute, transition in transitions.items()
        ]

    def corrupt_files(pattern):
        # Zero out the matching files so that any attempt to read them fails.
        originals = {
            path: path.read_bytes() for path in tmp_path.glob(f"{pattern}/**/*.parquet")
        }
        for path, content in originals.items():
            path.write_bytes(bytes(len(content)))
        assert originals
        return originals

    def apply_with_corrupt_files(patterns, batch_id, rows):
        originals = [
            entry for pattern in patterns for entry in corrupt_files(pattern).items()
        ]
        store.apply(batch_id, create_feed_df(spark, rows))
        for path, content in originals:
            path.write_bytes(content)

    store = TripStore(spark, str(tmp_path))
    initial = [
        row
        for day in range(3)
        for row in make_day_segments(day, {0: "EM", 5: "ME", 9: "EM"})
    ]
    in_order = make_day_segments(3, {0: "MM", 1: "ME"})
    late = make_day_segments(2, {2: "MM"})
    store.apply("first", create_feed_df(spark, initial))
    apply_with_corrupt_files(["segments", "trips"], "in-order", in_order)
    assert_rows_equal(store.trips(), brute_force.summarize_trips(initial + in_order))
    apply_with_corrupt_files(
        [f"segments/*/day={NOON_MS // DAY}", "trips"], "late", late
    )
    assert_rows_equal(
        store.trips(), brute_force.summarize_trips(initial + in_order + late)
    )


def test_trip_store_recovers_from_partially_committed_batch(spark, tmp_path):
    rows = [
        segment(transition, minute)
        for minute, transition in enumerate(["EM", "ME", "EM", "MM", "ME"])
    ]
    store = TripStore(spark, str(tmp_path))
    store.apply("first", create_feed_df(spark, rows[:3]))
    next(tmp_path.glob("taxis/*/*-first/_SUCCESS")).unlink()
    store.apply("second", create_feed_df(spark, rows[3:]))
    assert_rows_equal(store.trips(), brute_force.summarize_trips(rows))


def test_late_segment_deletes_only_affected_trip(spark, tmp_path, monkeypatch):
    store = TripStore(spark, str(tmp_path))
    transitions = {0: "EM", 1: "ME", 10: "EM", 12: "ME"}
    store.apply(
        "first",
        create_feed_df(
            spark,
            [
                segment(t, minute, taxi_id)
                for taxi_id in (1, 2)
                for minute, t in transitions.items()
            ],
        ),
    )
    speeding_df = create_feed_df(spark, [segment("MM", 11, taxi=1, end=AIRPORT)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "commit", fail)
        store.apply("late", speeding_df)
    assert store.applied() == ["first"] and store.trips().count() == 4

    store.apply("late", speeding_df)
    assert_rows_equal(
        store.trips().select("taxi_id", "trip_id"), [(1, 1), (2, 1), (2, 2)]
    )
    changes_df = spark.read.parquet(str(next(tmp_path.glob("trips/*/*-late/changes"))))
    assert_rows_equal(changes_df.select("taxi_id", "trip_id"), [(1, 2)])


def test_trip_files_load_exactly_once_after_commit_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    store = RevenueStore(spark, str(tmp_path / "store"))
    fare = EXPECTED_REVENUE[1][1]
    (landing_dir / "depot [1]*.trips").write_text(
        f"{TRIP_LINES[1]}\nbroken on purpose\n{TRIP_LINES[1]}"
    )
    assert store.load(str(landing_dir)) == 1

    (landing_dir / "b.trips").write_text(f"{TRIP_LINES[1]}\n{TRIP_LINES[4]}")
    (landing_dir / "c.trips").write_text(TRIP_LINES[0])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "commit", fail)
        store.load(str(landing_dir))
    assert store.loaded_files().count() == 1

    assert [store.load(str(landing_dir), files_per_commit=1) for _ in range(2)] == [
        2,
        0,
    ]
    assert_rows_equal(
        store.revenue(),
        [
            (EXPECTED_REVENUE[1][0], 3, 2, 3 * fare),
            (EXPECTED_REVENUE[0][0], 1, 1, EXPECTED_REVENUE[0][1]),
        ],
    )


def test_file_manifest_is_compacted_and_excludes_failed_loads(
    spark, tmp_path, monkeypatch
):
    store = RevenueStore(spark, str(tmp_path / "store"), snapshot_every=2)

    def write_and_load(name):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "day.trips").write_text(TRIP_LINES[1])
        return store.load(str(tmp_path / name))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("cabtrail.jobs.revenue_store.add_to_dates", fail)
        write_and_load("a")
    assert store.loaded_files().count() == 0
    assert [write_and_load(name) for name in "baab"] == [1, 1, 0, 0]
    assert_rows_equal(
        store.revenue(), [(EXPECTED_REVENUE[1][0], 2, 2, 2 * EXPECTED_REVENUE[1][1])]
    )
    assert (
        len({file.rpartition("/")[0] for file in store.loaded_files().inputFiles()})
        == 1
    )


def test_revenue_store_rejects_load_when_manifest_is_missing(spark, tmp_path):
    commit_dir = tmp_path / "store" / "revenue" / "0" / "0000000000-changes-a"
    commit_dir.mkdir(parents=True)
    (commit_dir / "_SUCCESS").touch()
    with pytest.raises(RuntimeError, match="count twice"):
        RevenueStore(spark, str(tmp_path / "store")).load(str(tmp_path))


def test_restatement_adds_replaces_and_removes_only_changed_dates(spark, tmp_path):
    def make_segment(day, transition, minute, **kwargs):
        return segment(
            transition, day * DAY // MINUTE + minute, start=AIRPORT, **kwargs
        )

    on_time = [
        make_segment(day, transition, minute)
        for day in range(3)
        for transition, minute in (("EM", 0), ("ME", 2))
    ]
    corrupt_segment = make_segment(1, "MM", 1, end=(float("inf"), -122.0))
    late = [
        corrupt_segment,
        make_segment(2, "MM", 1, end=(38.0, -122.0)),
        make_segment(3, "EM", 0),
        make_segment(3, "ME", 1),
    ]
    received_ms = [row.start_ms + 120 * MINUTE for row in on_time] + [
        NOON_MS + 9 * DAY
    ] * len(late)
    feed_df = create_feed_df(spark, on_time + late, received_ms)
    table_path = tmp_path / "revenue"

    restatement.publish_on_time(feed_df, str(table_path))
    partition_mtimes = get_file_mtimes(table_path / "ride_date=2022-02-07")
    expected = [
        (date(2022, 2, 7), 1, 3.5, 1, 3.5, False),
        (date(2022, 2, 8), 1, 3.5, 1, NAN, True),
        (date(2022, 2, 9), 1, 3.5, 0, 0.0, True),
        (date(2022, 2, 10), 0, 0.0, 1, 3.5, True),
    ]
    assert_rows_equal(restatement.restate(feed_df, str(table_path)), expected)
    assert get_file_mtimes(table_path / "ride_date=2022-02-07") == partition_mtimes
    stored_df = spark.read.parquet(str(table_path)).select(
        "ride_date", "airport_trips", "revenue"
    )
    assert_rows_equal(stored_df, [(row[0], *row[3:5]) for row in expected if row[3]])
    assert restatement.restate(feed_df, str(table_path)).filter("restated").isEmpty()
