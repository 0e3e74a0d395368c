"""Skew-aware joins: size-checked broadcasts, key salting and grid-based range joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.scratch import stage, stage_with_metrics
from cabtrail.session import get_shuffle_partitions

BLOCK = "_block"

MAX_BROADCAST_ROWS_SETTING = "spark.cabtrail.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 500_000

# Column holding each join key's row count on the other side of the join; see join_counted.
USE_COUNT = "_uses"
_SALT = "_salt"
_STREAM_SALTS = 8
_SPLITS_PER_PARTITION = 8
_MIN_SPLIT_ROWS = 100

# Column holding the offset of a candidate's part from the probe row's first part.
PART_OFFSET = "_parts_ahead"
_PARTS_PER_SLICE, _SLICES_PER_BLOCK = 32, 32


def _fits_broadcast(df: DataFrame, rows: int) -> bool:
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS)
    )
    return rows <= int(limit)


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if _fits_broadcast(df, rows) else df


def stage_lookup_table(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Stage a narrow lookup table and add a broadcast hint if it is within the row limit.

    A row that holds an array counts as ``weight`` narrow rows. Larger tables use a shuffle join,
    so use :func:`join_lookup` instead if the join key may be skewed.
    """
    size = F.count("*") if weight is None else F.sum(weight)
    staged, metrics = stage_with_metrics(df, rows=size)
    return _broadcast_if_small(staged, metrics["rows"] or 0)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table to ``rows``, whose join keys may be skewed.

    The table is broadcast if it is within the row limit. Otherwise ``rows`` are salted by their
    ``spread`` columns, and each lookup row is replicated for the salts that occur with its key.
    A stream's keys are not known in advance, so the whole table is replicated for a few salts.
    """
    staged, metrics = stage_with_metrics(table, rows="count(*)")
    return join_staged(rows, staged, metrics["rows"], keys, spread, how)


def join_staged(
    rows: DataFrame,
    table: DataFrame,
    table_row_count: int,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like :func:`join_lookup`, for a table that is already staged and counted."""
    if _fits_broadcast(table, table_row_count):
        return rows.join(F.broadcast(table), list(keys), how)
    num_salts = (
        _STREAM_SALTS if rows.isStreaming else get_shuffle_partitions(rows.sparkSession)
    )
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*spread), F.lit(num_salts)))
    if rows.isStreaming:
        replicated = table.withColumn(_SALT, F.explode(F.lit(list(range(num_salts)))))
    else:
        replicated = salted.select(*keys, _SALT).distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def join_counted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join to a table whose ``USE_COUNT`` column holds each key's count in ``rows``.

    Keys that exceed the target split size are salted by the ``spread`` columns. Only the list of
    these hot keys is broadcast, and its length is bounded by the number of splits.
    """
    staged, metrics = stage_with_metrics(
        table, total=F.sum(USE_COUNT), most=F.max(USE_COUNT)
    )
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    split_size = max(_MIN_SPLIT_ROWS, (metrics["total"] or 0) // num_splits)
    if (metrics["most"] or 0) <= split_size:
        return rows.join(staged.drop(USE_COUNT).hint("merge"), list(keys), how)
    num_salts = F.ceil(F.col(USE_COUNT) / split_size)
    hot_keys = F.broadcast(
        staged.filter(num_salts > 1).select(*keys, num_salts.alias(_SALT))
    )
    salt = F.pmod(F.xxhash64(*spread), F.coalesce(_SALT, F.lit(1)))
    salted = rows.join(hot_keys, list(keys), "left").withColumn(_SALT, salt)
    replicated = staged.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(USE_COUNT)
    return salted.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)


class Axis(NamedTuple):
    """One dimension of a range join: matches lie in ``[value - below, value + above]``."""

    column: str
    below: float
    above: float


def with_blocks(
    df: DataFrame,
    axes: Sequence[Axis],
    search: Sequence[Axis] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Assign rows to grid blocks that are as wide as the search range on each axis.

    Along the ``search`` axes, a row is replicated to both blocks that can contain a match. If each
    axis is searched by exactly one side of a join, every matching pair shares exactly one block.
    Rows that differ in the ``keys`` columns get different blocks.
    """
    index_cols = [f"_index_{i}" for i in range(len(axes))]
    for index_col, axis in zip(index_cols, axes):
        value = F.col(axis.column)
        width = axis.below + axis.above
        if axis in search:
            bounds = F.floor((value - axis.below) / width), F.floor(
                (value + axis.above) / width
            )
            df = df.withColumn(index_col, F.explode(F.sequence(*bounds)))
        else:
            df = df.withColumn(index_col, F.floor(value / width))
    return df.withColumn(BLOCK, F.xxhash64(*index_cols, *keys)).drop(*index_cols)


class Candidates:
    """The candidate side of a block join, with skewed blocks hashed into evenly sized parts.

    Comparisons are quadratic in block size, so a block causes a straggler long before it reaches
    Spark's byte threshold for splitting. With parts, each probe row is compared with about
    ``part_rows`` candidates per task.
    """

    def __init__(self, rows: DataFrame, id_cols: Sequence[str], part_rows: int):
        part_counts = rows.groupBy(BLOCK).agg(
            F.ceil(F.count("*") / part_rows).alias("_parts")
        )
        skewed_blocks, metrics = stage_with_metrics(
            part_counts.filter("_parts > 1"), rows="count(*)", most=F.max("_parts")
        )
        self.most_parts = metrics["most"] or 1
        self._crowded = _broadcast_if_small(skewed_blocks, metrics["rows"])
        part = F.pmod(F.xxhash64(*id_cols), F.col("_parts"))
        self.rows = self._with_part_count(rows).withColumn("_part", part).drop("_parts")

    def _with_part_count(self, df: DataFrame) -> DataFrame:
        if self.most_parts == 1:
            return df.withColumn("_parts", F.lit(1))
        joined = df.join(self._crowded, BLOCK, "left")
        return joined.withColumn("_parts", F.coalesce("_parts", F.lit(1)))

    def meet_all(self, probes: DataFrame) -> DataFrame:
        """Join each probe row to all candidates in its block, to filter and aggregate in-stage."""
        return self.meet_some(probes, self.most_parts, F.lit(0))

    def meet_some(
        self, probes: DataFrame, num_parts: int, first_part: Column
    ) -> DataFrame:
        """Like :meth:`meet_all`, limited to ``num_parts`` parts per block from ``first_part`` on.

        Use this when one match is enough: most probe rows in a dense block match immediately, and
        the rest can be retried with more parts, up to ``most_parts``.
        """
        offsets = F.expr(f"explode(sequence(0, least(_parts, {num_parts}) - 1))")
        part = F.pmod(
            F.pmod(first_part, F.col("_parts")) + F.col("_step"), F.col("_parts")
        )
        probe_rows = (
            self._with_part_count(probes)
            .withColumn("_step", offsets)
            .withColumn("_part", part)
        )
        # Size estimates ignore the grid replication, so they must not trigger a broadcast join.
        return probe_rows.drop("_parts", "_step").join(
            self.rows.hint("merge"), [BLOCK, "_part"]
        )

    def meet_rest(self, probes: DataFrame, first_part: Column) -> DataFrame:
        """Join each probe row to all candidates outside ``first_part``, adding ``PART_OFFSET``.

        Only skewed blocks are shuffled. Their parts are grouped into a bounded number of slices,
        so slice size grows with the block while probe row replication stays bounded.
        """
        num_slices = F.expr(
            f"least(ceil(_parts / {_PARTS_PER_SLICE}), {_SLICES_PER_BLOCK})"
        )
        probe_rows, candidates = (
            df.join(self._crowded, BLOCK) for df in (probes, self.rows)
        )
        probe_rows = probe_rows.withColumn(
            "_first", F.pmod(first_part, F.col("_parts"))
        )
        probe_rows = probe_rows.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        )
        candidates = candidates.withColumn("_slice", F.col("_part") % num_slices).drop(
            "_parts"
        )
        return (
            probe_rows.join(candidates.hint("merge"), [BLOCK, "_slice"])
            .filter("_part != _first")
            .withColumn(PART_OFFSET, F.expr("pmod(_part - _first, _parts)"))
            .drop("_first", "_parts", "_slice")
        )
