"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy("taxi_id")`` sorts each id in one task, and one id can hold a third of a feed:
every unconfigured device reports as taxi 0. :class:`OrderedGroups` range-partitions such a group
into slices by sort order and runs the window per slice. A one-row summary of each slice then
propagates totals and neighbouring values across boundaries, so the result matches a plain window.

Slice boundaries are sampled, then embedded in the plan as literals. They affect only where a row is
processed, never the result, and the assignment is deterministic across task retries. If no group
is large, the plan is a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import (
    Column,
    DataFrame,
    Observation,
    Row,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cabtrail.functions.checks import all_of
from cabtrail.plans.scratch import checkpoint, get_checkpoint_dir
from cabtrail.session import get_shuffle_partitions

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.cabtrail.minSliceRows"
_MIN_SLICE_ROWS = 25_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
# Bounds the collected sample, the boundaries sent to every task and the broadcast summaries.
_MAX_SLICES = 16_384


@dataclass(frozen=True)
class Fold:
    """A window function that can be computed per slice and then merged across slices.

    ``over`` is applied to the rows of a slice, and again to the ``summary`` values of a group's
    slices. ``merge`` combines the local and cross-slice results.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def sum_before(value: Column | str) -> Fold:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""
    return Fold(
        _to_column(value),
        over=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        summary=lambda column, _: F.sum(column),
        merge=lambda local, cross_slice: F.coalesce(local, F.lit(0))
        + F.coalesce(cross_slice, F.lit(0)),
    )


def group_sum(value: Column | str) -> Fold:
    """Sum ``value`` over the whole group."""
    return Fold(
        _to_column(value),
        over=lambda name, window: F.sum(name).over(_unbounded_frame(window)),
        summary=lambda column, _: F.sum(column),
        merge=lambda local, cross_slice: F.coalesce(cross_slice, local),
    )


def last_before(value: Column | str) -> Fold:
    """Find the last non-null value before the current row."""
    return Fold(
        _to_column(value),
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def first_after(value: Column | str) -> Fold:
    """Find the first non-null value after the current row."""
    return Fold(
        _to_column(value),
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summary=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with large groups split into slices."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Predicate matching the rows of sliced groups; None if no group is sliced.
    is_cut: Column | None = None
    # Whether duplicate rows were collapsed, so that one row can represent several input rows.
    has_heaps: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies: str | None = None,
    ) -> "OrderedGroups":
        """Compute the group sizes in ``df`` and split large groups into slices.

        ``df`` is read several times, so it should be a table scan or a checkpoint. The ``order``
        columns sort ascending and must hold non-null numbers or booleans.

        Rows that tie on ``order`` always share a slice. If ``df`` may contain many duplicate rows,
        pass ``copies`` to add a column of that name counting the input rows each row represents.
        """
        # Fail fast: only large inputs need a checkpoint directory, but small runs must check too.
        get_checkpoint_dir(df.sparkSession)
        group_hash = f"xxhash64({', '.join(keys) or 0})"
        sort_cols = [F.expr(group_hash).alias("_group"), *order]
        sort_keys = df.select(*sort_cols)
        boundaries = _choose_slice_boundaries(sort_keys)

        if not boundaries:
            return cls.uncut(df, keys, order, copies)
        collapse_duplicates = copies is not None and len(set(boundaries)) < len(
            boundaries
        )
        if collapse_duplicates:
            df = df.groupBy(*df.columns).agg(F.count("*").alias(copies))
        else:
            df = _as_single_copies(df, copies)

        large_groups = sorted({str(boundary["_group"]) for boundary in boundaries})
        is_sliced = F.expr(f"{group_hash} IN ({', '.join(large_groups)})")
        rows = _with_slices(
            df, F.when(is_sliced, F.struct(*sort_cols)), boundaries, sort_keys.schema
        )
        return cls(rows, keys, order, is_sliced, collapse_duplicates)

    @classmethod
    def uncut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies: str | None = None,
    ) -> "OrderedGroups":
        """Skip the size check and use a plain window, for groups that are known to be small."""
        return cls(
            _as_single_copies(df, copies).withColumn(SLICE, F.lit(0)), keys, order
        )

    def extend(self, rows: DataFrame) -> "OrderedGroups":
        """Return a copy that uses ``rows``, which must be ``self.rows`` plus per-row columns."""
        return replace(self, rows=rows)

    def scan(self, **folds: Fold) -> DataFrame:
        """Return the rows with one additional column per fold."""
        rows = self.rows.withColumns({name: fold.value for name, fold in folds.items()})
        partition_cols = self.keys if self.is_cut is None else [SLICE, *self.keys]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        windowed = rows.withColumns(
            {name: fold.over(name, window) for name, fold in folds.items()}
        )
        if self.is_cut is None:
            cross_slice = dict.fromkeys(folds, F.lit(None))
        else:
            same_slice = all_of(
                F.col(c).eqNullSafe(F.col(f"_far_{c}")) for c in partition_cols
            )
            windowed = windowed.join(
                F.broadcast(self._across_slices(rows, folds)), same_slice, "left"
            )
            cross_slice = {name: F.col(f"_far_{name}") for name in folds}
        merged = (
            fold.merge(F.col(name), cross_slice[name]).alias(name)
            for name, fold in folds.items()
        )
        return windowed.select(*self.rows.columns, *merged)

    def derive(
        self, rows: DataFrame, order: Sequence[str] | None = None
    ) -> "OrderedGroups":
        """Reuse the boundaries for ``rows``, a :meth:`scan` result with slices and order intact."""
        rows = rows if self.is_cut is None else checkpoint(rows)
        return replace(self, rows=rows, order=order or self.order)

    def _across_slices(self, rows: DataFrame, folds: dict[str, Fold]) -> DataFrame:
        """Compute each slice's cross-slice values, giving at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        summaries = (
            rows.filter(self.is_cut)
            .groupBy(SLICE, *self.keys)
            .agg(
                *(
                    fold.summary(F.col(name), sort_key).alias(name)
                    for name, fold in folds.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return summaries.select(
            *(F.col(c).alias(f"_far_{c}") for c in (SLICE, *self.keys)),
            *(
                fold.over(name, window).alias(f"_far_{name}")
                for name, fold in folds.items()
            ),
        )


def _as_single_copies(df: DataFrame, copies: str | None) -> DataFrame:
    return df.withColumn(copies, F.lit(1).cast("bigint")) if copies else df


def _slice_count(spark: SparkSession) -> int:
    return min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)


def _slice_rows(spark: SparkSession, total_rows: int) -> float:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return max(total_rows / _slice_count(spark), min_rows)


def in_large_group(
    df: DataFrame, key: Column, counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate for rows whose ``key`` has enough rows to slice, or None if no key does.

    Only the key is read. Each such key has over two slices' worth of rows, bounding their number.
    If ``counts`` is given, with one row per key and a ``count`` column, ``df`` is not read at all.
    """
    spark = df.sparkSession
    group_hash = F.xxhash64(key)
    observation = Observation()
    get_checkpoint_dir(spark)
    sizes = (
        df.groupBy(group_hash).count()
        if counts is None
        else counts.select(group_hash, "count")
    )
    sizes = sizes.observe(observation, F.sum("count").alias("rows"))
    top_groups = sizes.orderBy(F.desc("count")).take(_slice_count(spark) // 2)
    threshold = 2 * _slice_rows(spark, observation.get["rows"]) if top_groups else 0
    large_groups = [
        key_hash for key_hash, row_count in top_groups if row_count > threshold
    ]
    return group_hash.isin(large_groups) if large_groups else None


def _choose_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Sample sorted boundaries that evenly split each group with over two slices' worth of rows."""
    spark = sort_keys.sparkSession
    sizes = sort_keys.groupBy("_group").count()
    total_rows, max_group_size = sizes.agg(F.sum("count"), F.max("count")).first()
    if not total_rows:
        return []
    num_slices = _slice_count(spark)
    slice_rows = _slice_rows(spark, total_rows)
    if max_group_size <= 2 * slice_rows:
        return []

    step = min(_SAMPLES_PER_SLICE, int(slice_rows))
    sample = sort_keys.filter(F.rand(seed=0) < step / slice_rows).orderBy(
        *sort_keys.columns
    )
    boundaries = []
    for _, group_rows in groupby(
        sample.limit(4 * num_slices * step).collect(), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        if len(group_rows) > 1.5 * step:
            boundaries += group_rows[step::step]
    return boundaries


def _with_slices(
    df: DataFrame, sort_key: Column, boundaries: list[Row], schema: StructType
) -> DataFrame:
    """Add the slice index: the number of boundaries at or before ``sort_key``, or 0 if it is null.

    The binary search is unrolled into one projection per bit, which keeps it in generated code.
    """
    rows = df.withColumns({"_position": sort_key, SLICE: F.lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = [
            boundary.asDict() for boundary in boundaries[(1 << bit) - 1 :: 2 << bit]
        ]
        midpoint = F.get(
            F.from_json(F.lit(json.dumps(midpoints)), ArrayType(schema)), SLICE
        )
        in_upper_half = (midpoint <= F.col("_position")).eqNullSafe(True)
        rows = rows.withColumn(SLICE, F.col(SLICE) * 2 + in_upper_half.cast("int"))
    return rows.drop("_position")
