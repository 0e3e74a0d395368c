"""Parquet tables with atomic, idempotent commits identified by label.

Each commit writes a new folder and becomes visible only once complete. The label is part of the
folder name, which keeps the data and commit history consistent, and committing the same label
again is a no-op. Concurrent writers to the same table are not supported.
"""

import re
from bisect import bisect
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.plans.frames import literal_table
from cabtrail.schemas import column_names
from cabtrail.sources.folders import Folder


def _validate_label(label: object) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(label)):
        raise ValueError(
            f"a label may hold only letters, digits and _.- but was {label!r}"
        )
    return str(label)


def _read(
    folder: Folder, subpaths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    if not subpaths:
        return literal_table(folder.spark, [], schema)
    reader = folder.spark.read.schema(schema).options(**options)
    return reader.parquet(*(f"{folder.path}/{subpath}" for subpath in subpaths))


class AppendTable:
    """An append-only table. Its folder can also be read as plain partitioned Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_cols: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partitions = partition_cols

    def append(self, label: object, df: DataFrame) -> bool:
        """Append ``df`` unless ``label`` is already committed. Return True if it was written."""
        target = self._folder / f"commit={_validate_label(label)}"
        df = df.select(*column_names(self._schema))
        df = df.hint("rebalance", *self._partitions) if self._partitions else df
        return target.write_once(df.write.partitionBy(*self._partitions).parquet)

    def read(self, labels: Sequence[object] | None = None) -> DataFrame:
        """Read the commits with the given labels, or all commits by default."""
        if labels is None:
            commits = self._folder.complete_children()
        else:
            commits = [f"commit={label}" for label in labels]
        return _read(
            self._folder, commits, self._schema, basePath=self._folder.path
        ).drop("commit")


class _Commit(NamedTuple):
    generation: int
    version: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.generation}/{self.version:010d}-{self.kind}-{self.label}"


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    A commit writes only the changed rows and never modifies existing files. Every
    ``snapshot_every`` commits, a new *generation* starts in its own folder with a full snapshot,
    which bounds the cost of listing and merging. Set ``grows`` for tables that grow with every
    commit: snapshots are then taken only when the generation number is a power of two, so each row
    is rewritten about once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        grows: bool = False,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = column_names(schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._grows = grows

    def _generation(self, generation: int) -> list[_Commit]:
        name_parts = (
            name.split("-", 2)
            for name in (self._folder / str(generation)).complete_children()
        )
        return [
            _Commit(generation, int(version), kind, label)
            for version, kind, label in name_parts
        ]

    def _newest(self) -> list[_Commit]:
        """Return the latest generation's commits, using binary search to avoid a full listing."""
        upper_bound = 1
        while self._generation(upper_bound):
            upper_bound *= 2
        count = bisect(
            range(upper_bound),
            False,
            upper_bound // 2 + 1,
            key=lambda n: not self._generation(n),
        )
        return self._generation(count - 1)

    def _commits(self, since_snapshot: bool) -> list[_Commit]:
        commits = self._newest()
        while commits and commits[0].generation:
            if since_snapshot and commits[0].kind == "snapshot":
                break
            commits = self._generation(commits[0].generation - 1) + commits
        return commits

    def _receipt(self, label: str) -> Folder:
        return self._folder / f"_labels/label={label}"

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [commit.label for commit in self._commits(since_snapshot=False)]

    def last_label(self) -> str | None:
        """Return the latest commit's label, or None if there are no commits."""
        return next((commit.label for commit in reversed(self._newest())), None)

    def has(self, label: object) -> bool:
        """Return whether ``label`` has ever been committed."""
        label = _validate_label(label)
        in_latest_generation = any(commit.label == label for commit in self._newest())
        return in_latest_generation or self._receipt(label).exists()

    def read(self) -> DataFrame:
        """Read the current table version. Later commits do not affect the returned DataFrame."""
        return self._merged(self._commits(since_snapshot=True))

    def commit(
        self, label: object, df: DataFrame, deleted: Column | None = None
    ) -> bool:
        """Upsert the rows of ``df``, treating those that match ``deleted`` as deletes.

        ``df`` must have one row per key and is evaluated once. Return False without writing if
        ``label`` is already committed.
        """
        if self.has(label):
            return False
        recent_commits = self._newest()
        version = recent_commits[-1].version + 1 if recent_commits else 0
        generation, offset = divmod(version, self._snapshot_every)
        starts_generation = generation > 0 and offset == 0
        needs_snapshot = starts_generation and (
            not self._grows or generation.bit_count() == 1
        )
        commit = _Commit(
            generation, version, "snapshot" if needs_snapshot else "changes", str(label)
        )
        # has() lists only the latest generation, so write a marker per label in the previous one.
        for previous_commit in recent_commits if starts_generation else ():
            self._receipt(previous_commit.label).write_note(
                {"version": previous_commit.version}
            )
        changes = df.select(
            *self._columns,
            F.lit(version).alias("_version"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )

        def write_commit(path: str) -> None:
            changes.write.parquet(f"{path}/changes")
            if needs_snapshot:
                base_commits = self._commits(since_snapshot=True)
                self._merged(base_commits, f"{commit.name}/changes").write.parquet(
                    f"{path}/snapshot"
                )

        return (self._folder / commit.name).write_once(write_commit)

    def _merged(self, commits: list[_Commit], *extra_change_paths: str) -> DataFrame:
        snapshot_paths, change_paths = [], []
        for commit in commits:
            if commit.kind == "snapshot":
                snapshot_paths = [f"{commit.name}/snapshot"]
                change_paths = []
            else:
                change_paths.append(f"{commit.name}/changes")
        change_paths += extra_change_paths
        changelog = _read(
            self._folder,
            change_paths,
            f"{self._schema}, _version int, _deleted boolean",
        )
        latest_row = F.max_by(F.struct(*self._columns, "_deleted"), "_version").alias(
            "row"
        )
        latest_changes = changelog.groupBy(*self._keys).agg(latest_row).select("row.*")
        unchanged_rows = _read(self._folder, snapshot_paths, self._schema).join(
            latest_changes, self._keys, "left_anti"
        )
        return (
            latest_changes.filter("NOT _deleted")
            .select(*self._columns)
            .unionByName(unchanged_rows)
        )
