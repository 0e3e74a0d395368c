"""Command-line interface for the batch jobs, streaming jobs and predefined queries."""

import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cabtrail.jobs import airport_revenue, restatement
from cabtrail.jobs.revenue_store import RevenueStore
from cabtrail.jobs.trip_store import TripStore
from cabtrail.operators import curation
from cabtrail.rules import Rules
from cabtrail.session import build_session
from cabtrail.sources.folders import Folder
from cabtrail.streaming.feeds import watch_lines, watch_readings, watch_segments
from cabtrail.streaming.ingest import SegmentDeduplication, SegmentIngest
from cabtrail.streaming.monitoring import (
    GeofencePickups,
    LastPositions,
    SpeedingEpisodes,
)
from cabtrail.streaming.revenue import RevenueFromSegments, RevenueFromTripFiles
from cabtrail.streaming.trips import LiveTrips

log = logging.getLogger(__name__)

# Exit codes 1 and 2 identify which stage of the main pipeline failed.
EXIT_OUTPUT_EXISTS = 3

_PACKAGES = (
    "jobs sources operators audits reports fleet networks estimates models".split()
)

_STREAMS = {
    "ingest": (SegmentIngest, watch_lines),
    "dedup": (SegmentDeduplication, watch_segments),
    "trips": (LiveTrips, watch_segments),
    "revenue-from-segments": (RevenueFromSegments, watch_segments),
    "revenue-from-trips": (RevenueFromTripFiles, watch_lines),
    "positions": (LastPositions, watch_readings),
    "pickups": (GeofencePickups, watch_segments),
    "speeding": (SpeedingEpisodes, watch_segments),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"cabtrail.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def _rules(args: Namespace) -> Rules:
    return Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})


def _run(spark: SparkSession, args: Namespace) -> None:
    """Build trip text files and daily airport revenue from segment text files."""
    airport_revenue.run(spark, args.input, args.output, _rules(args), args.resume)


def _trips(spark: SparkSession, args: Namespace) -> None:
    """Build trip text files from segment text files."""
    airport_revenue.build_trip_files(spark, args.input, args.output, _rules(args))


def _revenue(spark: SparkSession, args: Namespace) -> None:
    """Compute daily airport revenue from trip text files."""
    airport_revenue.build_revenue_files(spark, args.input, args.output, _rules(args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of segments into the trip store."""
    TripStore(spark, args.output, _rules(args)).apply(
        args.delivery, spark.read.parquet(args.input)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new trip files from a directory into the daily revenue store."""
    log.info(
        "loaded %d files",
        RevenueStore(spark, args.output, _rules(args)).load(args.input),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily airport revenue of a feed table's on-time rows."""
    restatement.publish_on_time(
        spark.read.parquet(args.input), args.output, _rules(args)
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate published revenue from the full feed table and show the changed dates."""
    comparison = restatement.restate(
        spark.read.parquet(args.input), args.output, _rules(args)
    )
    comparison.filter("restated").orderBy("ride_date").show(n=366)


def _curate_tracks(spark: SparkSession, args: Namespace) -> None:
    """Split a segment table into clean tracks and quarantined rows."""
    curation.curate_tracks(spark.read.parquet(args.input), args.output, _rules(args))


def _curate_trips(spark: SparkSession, args: Namespace) -> None:
    """Split a trip archive into clean trips and quarantined rows."""
    curation.curate_trips(spark.read.parquet(args.input), args.output, _rules(args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    job_class, read_stream = _STREAMS[args.job]
    options = {
        "rules": _rules(args),
        "trigger": {"availableNow": True} if args.once else None,
    }
    if job_class is GeofencePickups:
        options["fences"] = spark.read.parquet(args.fences)
    spark.streams.resetTerminated()
    queries = job_class(spark, args.output, **options).start(
        read_stream(spark, args.input)
    )
    # Raises as soon as any one of the job's queries fails.
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    query = discover_queries()[args.name]
    if args.output:
        Folder(spark, args.output).require_absent()
        query(spark, args.tables).write.parquet(args.output)
    else:
        query(spark, args.tables).show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cabtrail", description="Taxi GPS analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(execute=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("input", help="a file, a folder or a glob")
        subparser.add_argument("output", help="the folder that the job writes")
        for rule in fields(Rules):
            flag = "--" + rule.name.replace("_", "-")
            subparser.add_argument(
                flag, type=rule.type, default=rule.default, help="[%(default)s]"
            )
        return subparser

    add_job("run", _run).add_argument(
        "--resume", action="store_true", help="reuse complete stages"
    )
    add_job("trips", _trips)
    add_job("revenue", _revenue)
    add_job("merge", _merge).add_argument(
        "--delivery", required=True, help="a name that counts once"
    )
    add_job("load", _load)
    add_job("publish", _publish)
    add_job("restate", _restate)
    add_job("curate-tracks", _curate_tracks)
    add_job("curate-trips", _curate_trips)

    stream = add_job("stream", _stream)
    stream.add_argument("--job", required=True, choices=_STREAMS)
    stream.add_argument(
        "--once", action="store_true", help="stop when all landed files are done"
    )
    stream.add_argument(
        "--fences", help="the geofence table, which the pickups job needs"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables", help="the folder that holds the Parquet tables")
    query.add_argument(
        "output", nargs="?", help="where to write Parquet; else rows are shown"
    )
    commands.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        queries = discover_queries().items()
        print("\n".join(f"{name:32}{inspect.getdoc(query)}" for name, query in queries))
        return 0
    if args.command == "stream" and args.job == "pickups" and not args.fences:
        parser.error("the pickups job needs --fences")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabtrail").setLevel(logging.INFO)
    try:
        args.execute(build_session(f"cabtrail {args.command}"), args)
    except FileExistsError as error:
        log.error("%s", error)
        return EXIT_OUTPUT_EXISTS
    except airport_revenue.StageFailed as error:
        log.error("%s: %s", error, error.__cause__)
        return error.stage
    return 0
