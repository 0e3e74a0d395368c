"""Checkpoints and staging tables that let intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabtrail.plans.frames import alias_columns
from cabtrail.session import overriding
from cabtrail.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tables staged by the current stage_sequentially call, oldest first.
_chain_tables: ContextVar[list[Folder]] = ContextVar("chain_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a local session, whose tasks share one filesystem, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabtrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, not yet created, in this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/cabtrail-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet staging table and read it back.

    Use this to truncate lineage in loops. Unlike a checkpoint, a written table gives the optimizer
    its actual size instead of an estimate that compounds with every join.
    """
    table = Folder(df.sparkSession, scratch_path(df.sparkSession, "stage"))
    table.write_once(df.write.parquet)
    _chain_tables.get([]).append(table)
    return df.sparkSession.read.schema(df.schema).parquet(table.path)


def collect_metrics(df: DataFrame, **metrics: Column | str) -> dict:
    """Compute global aggregates without a shuffle. The same pass materializes a cached ``df``."""
    observation = Observation()
    # The empty select lets Spark prune every column that the metrics do not need.
    df.observe(observation, *alias_columns(**metrics)).select().write.format(
        "noop"
    ).mode("append").save()
    return observation.get


def stage_with_metrics(
    df: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also return global aggregates computed in the same pass."""
    observation = Observation()
    return stage(df.observe(observation, *alias_columns(**metrics))), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up a job's shuffle files as soon as its table is written.

    A chain of staged tables then needs disk space for its largest shuffle instead of all of them.
    """
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def stage_sequentially(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, staging each result, and return the last staged result.

    Once a result is staged, all earlier tables staged by this call are deleted. The chain needs
    disk space for one step at a time and leaves only its result. The input is never modified.
    """
    staged_tables: list[Folder] = []
    token = _chain_tables.set(staged_tables)
    try:
        with releasing_shuffles(df.sparkSession):
            for step in steps:
                df = stage(step(df))
                while len(staged_tables) > 1:
                    staged_tables.pop(0).discard_own()
    finally:
        _chain_tables.reset(token)
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
