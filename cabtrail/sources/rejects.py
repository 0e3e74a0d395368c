"""Quarantine lines that the text readers skip or only partially parse, so they can be corrected."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabtrail.functions.checks import Checks, first_failed_check
from cabtrail.plans.frames import literal_table
from cabtrail.sources import segment_text, trip_text
from cabtrail.sources.tables import write_table

log = logging.getLogger(__name__)

REASONS = {"segment": ["short_line", "bad_date"], "trip": ["no_tab", "short_line"]}


def _with_reason(lines: DataFrame, layout: str, checks: Checks) -> DataFrame:
    checked_lines = lines.select(
        F.lit(layout).alias("layout"), "*", first_failed_check(checks).alias("reason")
    )
    return checked_lines.drop("fields").withColumn(
        "dropped", F.col("reason") != "bad_date"
    )


def check_segment_lines(lines: DataFrame) -> DataFrame:
    """Validate segment lines, adding ``layout``, ``reason`` (null if valid) and ``dropped``."""
    start_time = segment_text.wall_clock("start")
    end_time = segment_text.wall_clock("end")
    checks = {
        "short_line": segment_text.has_all_fields(),
        "bad_date": start_time.isNotNull() & end_time.isNotNull(),
    }
    split_lines = lines.withColumn("fields", segment_text.split_fields(F.col("line")))
    return _with_reason(split_lines, "segment", checks)


def check_trip_lines(lines: DataFrame) -> DataFrame:
    """Validate trip lines, adding the same columns as :func:`check_segment_lines`."""
    checks = {
        "no_tab": F.col("fields").isNotNull(),
        "short_line": trip_text.has_all_fields(),
    }
    return _with_reason(
        lines.withColumn("fields", trip_text.split_body(F.col("line"))), "trip", checks
    )


def quarantine_lines(checked_lines: DataFrame, path: str) -> DataFrame:
    """Write invalid lines to ``<path>/lines`` and return them.

    Counts of lines read and of each rejection reason are collected per layout in the same pass,
    then logged and written to ``<path>/counts``.
    """
    conditions = {}
    for layout, reasons in REASONS.items():
        conditions[f"{layout} read"] = f"layout = '{layout}'"
        for reason in reasons:
            conditions[f"{layout} {reason}"] = (
                f"layout = '{layout}' AND reason = '{reason}'"
            )
    observation = Observation()
    metrics = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    invalid_lines = checked_lines.observe(observation, *metrics).filter(
        "reason IS NOT NULL"
    )
    quarantined_lines = write_table(invalid_lines, f"{path}/lines")

    counts = observation.get
    log.info("lines by layout and outcome: %s", counts)
    rows = [(*name.split(), count) for name, count in counts.items()]
    report = literal_table(
        checked_lines.sparkSession, rows, "layout string, outcome string, lines bigint"
    )
    write_table(report.coalesce(1), f"{path}/counts")
    return quarantined_lines
