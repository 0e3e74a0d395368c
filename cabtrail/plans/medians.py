"""Exact medians for groups of any size.

Spark's built-in ``median`` buffers a group's distinct values in one task's memory. This module
ranks the values with a range-partitioned sort and keeps only the middle one or two.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.ordered import OrderedGroups, group_sum, sum_before


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size (``members``), ``median`` and ``lower_median`` for ``value_col``.

    For an even count, ``median`` is the mean of the middle two and ``lower_median`` the smaller.
    ``df`` is read several times, so it should be a table scan or a checkpoint.
    """
    groups = OrderedGroups.of(
        df.select(*keys, value_col), keys, [value_col], copies="copies"
    )
    ranked = groups.scan(below=sum_before("copies"), members=group_sum("copies"))
    middle_rows = ranked.filter(
        "2 * below <= members AND 2 * (below + copies) >= members"
    )
    return middle_rows.groupBy(*keys).agg(
        *alias_columns(
            members="max(members)",
            median=f"(min({value_col}) + max({value_col})) / 2",
            lower_median=f"min({value_col})",
        )
    )
