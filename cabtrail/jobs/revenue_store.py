"""A persistent daily revenue table with incremental, exactly-once loading of trip files."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.fares import priced_airport_trips
from cabtrail.plans.frames import alias_columns, literal_table
from cabtrail.rules import DEFAULT_RULES, Rules
from cabtrail.sources.commits import KeyedTable
from cabtrail.sources.lines import read_lines
from cabtrail.sources.trip_text import parse_trips

_DAILY_SCHEMA = "ride_date date, airport_trips bigint, files bigint, revenue double"
_FILES_SCHEMA = "path string, label string"


def add_to_dates(table: KeyedTable, label: object, increments: DataFrame) -> bool:
    """Add ``increments`` to the stored totals and upsert the affected dates.

    Every column other than ``ride_date`` must be additive.
    """
    stored = table.read().withColumn("changed", F.lit(False))
    sums = (
        F.sum(name).alias(name) for name in increments.columns if name != "ride_date"
    )
    totals = (
        increments.withColumn("changed", F.lit(True))
        .unionByName(stored)
        .groupBy("ride_date")
        .agg(*sums, *alias_columns(changed="bool_or(changed)"))
    )
    return table.commit(label, totals.filter("changed"))


class RevenueStore:
    """Maintains ``<path>/revenue`` and a manifest of the loaded files in ``<path>/files``.

    Files are committed to the manifest first, but count as loaded only once the revenue commit with
    the same label exists. A failure between the two commits leaves them unloaded, so they are
    picked up the next time a load includes them. A load reads at most the last ``snapshot_every``
    commits, regardless of the length of the commit history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._rules = rules
        self._files = KeyedTable(
            spark, f"{path}/files", _FILES_SCHEMA, ["path"], snapshot_every
        )
        self._revenue = KeyedTable(
            spark, f"{path}/revenue", _DAILY_SCHEMA, ["ride_date"], snapshot_every
        )

    def revenue(self) -> DataFrame:
        """Return the airport trip count, source file count and revenue for each date."""
        return self._revenue.read()

    def loaded_files(self) -> DataFrame:
        """Return the full ``path`` of every file included in the revenue totals."""
        return self._files.read().filter(~self._abandoned()).select("path")

    def _abandoned(self) -> Column:
        """Build a predicate for an interrupted load's manifest rows. The next load deletes them."""
        latest_label = self._files.last_label()
        if latest_label is None and self._revenue.last_label() is not None:
            raise RuntimeError(
                "the revenue has no record of its files, so they could count twice"
            )
        if latest_label is None or self._revenue.has(latest_label):
            return F.lit(False)
        return F.col("label") == latest_label

    def load(self, folder: str, files_per_commit: int = 50_000) -> int:
        """Load the unprocessed trip files under ``folder`` and return how many were loaded."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        source_files = reader.load(folder).select("path")
        num_loaded = 0
        while True:
            new_files = source_files.join(self.loaded_files(), "path", "left_anti")
            paths = [row.path for row in new_files.limit(files_per_commit).collect()]
            if paths:
                self._add(paths)
            num_loaded += len(paths)
            if len(paths) < files_per_commit:
                return num_loaded

    def _add(self, paths: list[str]) -> None:
        escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
        lines = read_lines(self._spark, escaped_paths).select(
            "line", "_metadata.file_path"
        )
        increments = (
            priced_airport_trips(parse_trips(lines), self._rules)
            .groupBy("ride_date")
            .agg(
                *alias_columns(
                    airport_trips="count(*)",
                    files="count(DISTINCT file_path)",
                    revenue="sum(fare)",
                )
            )
        )
        label = uuid.uuid4().hex
        entries = literal_table(
            self._spark, [(path, label) for path in paths], _FILES_SCHEMA
        )
        orphaned = self._files.read().filter(self._abandoned()).select("path")
        self._files.commit(
            label, entries.join(orphaned, "path", "full"), deleted=F.isnull("label")
        )
        add_to_dates(self._revenue, label, increments)
