"""The main pipeline: segment text to trip text, then trip text to daily airport revenue."""

import logging
import time
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.fares import (
    airport_revenue_of_segments,
    airport_revenue_of_trips,
)
from cabtrail.operators.segments import from_feed, keep_valid, skew_aware_timelines
from cabtrail.operators.trips import reconstruct_trips
from cabtrail.plans.scratch import get_checkpoint_dir
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.sources.folders import Folder
from cabtrail.sources.lines import read_lines
from cabtrail.sources.revenue_text import read_revenue, write_revenue
from cabtrail.sources.segment_text import parse_segments, parse_taxi_id
from cabtrail.sources.trip_text import read_trips, write_trips

log = logging.getLogger(__name__)

TRIPS_FOLDER = "pass1"
REVENUE_FOLDER = "pass2"


class StageFailed(RuntimeError):
    """Raised when stage 1 (trips) or stage 2 (revenue) of the pipeline fails."""

    def __init__(self, stage: int, folder: str):
        super().__init__(f"stage {stage} failed to write {folder}")
        self.stage = stage


class RunConflictError(FileExistsError):
    """Raised on resume when a stage's output was built from a different input path or rules."""


def _build_run_metadata(spark: SparkSession, input_path: str, rules: Rules) -> dict:
    return {"input": Folder(spark, input_path).full_path(), **asdict(rules)}


def _is_reusable(folder: Folder, origin: dict) -> bool:
    stored = folder.read_note() if folder.is_complete() else None
    if stored not in (None, origin):
        changed_keys = ", ".join(
            key for key in origin if stored.get(key) != origin[key]
        )
        raise RunConflictError(
            f"cannot resume: {folder.path} was made with another {changed_keys}"
        )
    return stored is not None


def build_trip_files(
    spark: SparkSession, input_path: str, output_path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Build trip text files from segment text, sorted by taxi and trip within each file."""
    get_checkpoint_dir(spark)
    Folder(spark, output_path).require_absent()
    timelines = skew_aware_timelines(
        read_lines(spark, input_path),
        parse_taxi_id(F.col("line")),
        lambda lines: keep_valid(parse_segments(lines, rules), rules),
    )
    trips = reconstruct_trips(timelines, "stops", rules=rules)
    write_trips(trips.sortWithinPartitions("taxi_id", "trip_id"), output_path)
    Folder(spark, output_path).write_note(_build_run_metadata(spark, input_path, rules))


def build_revenue_files(
    spark: SparkSession, input_path: str, output_path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Build revenue text files from trip text by summing airport trip fares per date."""
    Folder(spark, output_path).require_absent()
    write_revenue(
        airport_revenue_of_trips(read_trips(spark, input_path), rules), output_path
    )
    Folder(spark, output_path).write_note(_build_run_metadata(spark, input_path, rules))


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
) -> DataFrame:
    """Write trips to ``<output_path>/pass1`` and revenue to ``pass2``, and return the revenue.

    An existing stage folder is an error unless ``resume`` is set. When resuming, completed stages
    are reused and the run restarts at the first incomplete stage, after moving its partial output
    aside. Each stage records its input path and rules, and resuming with different ones raises
    ``RunConflictError``.
    """
    get_checkpoint_dir(spark)
    output = Folder(spark, output_path)
    trips = output / TRIPS_FOLDER
    revenue = output / REVENUE_FOLDER
    if not resume:
        trips.require_absent()
        revenue.require_absent()
    reuse_trips = _is_reusable(trips, _build_run_metadata(spark, input_path, rules))
    if not (
        reuse_trips
        and _is_reusable(revenue, _build_run_metadata(spark, trips.path, rules))
    ):
        revenue.set_aside()
    if not reuse_trips:
        trips.set_aside()

    stages = [
        (trips, partial(build_trip_files, spark, input_path, rules=rules)),
        (revenue, partial(build_revenue_files, spark, trips.path, rules=rules)),
    ]
    for stage, (folder, build_fn) in enumerate(stages, start=1):
        start_time = time.monotonic()
        try:
            status = "written" if folder.write_once(build_fn) else "reused"
        except Exception as error:
            raise StageFailed(stage, folder.path) from error
        log.info(
            "stage %d: %s %s in %.1f s",
            stage,
            folder.path,
            status,
            time.monotonic() - start_time,
        )
    return read_revenue(spark, revenue.path)


def compute_revenue_from_table(
    feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily airport revenue from a typed segment table, without intermediate files.

    Raises ``ValueError`` unless ``feed`` has the nine segment columns with the expected types.
    """
    return airport_revenue_of_segments(keep_valid(from_feed(feed), rules), rules)
