"""Hierarchical group means, with small groups shrunk towards their parent's mean.

The model is a table of sums and counts. It is fitted in a single pass, and finer groups
automatically gain weight as the data grows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_staged
from cabtrail.sources.tables import write_table


def load_global_mean(spark: SparkSession, path: str) -> Column:
    """Return a saved model's global mean as a literal, or null if it had no training rows."""
    root = spark.read.parquet(path).filter("depth = 0").first()
    return F.lit(root.total / root.size if root and root.size else None).cast("double")


@dataclass(frozen=True)
class BackoffMeans:
    """Hierarchical mean estimator with shrinkage towards the parent group.

    ``levels`` defines the grouping keys, coarsest first. ``strength`` is the weight of the parent's
    mean, expressed as a number of rows.
    """

    levels: Mapping[str, Column]
    strength: float

    def fit(self, df: DataFrame, value: Column, path: str) -> None:
        """Save the sum of ``value`` and the row count for every group at every ``depth``."""
        depth = f"{len(self.levels)} - bit_count(grouping_id())"
        totals = (
            df.select(*alias_columns(**self.levels, value=value))
            .rollup(*self.levels)
            .agg(*alias_columns(depth=depth, total="sum(value)", size="count(*)"))
        )
        write_table(totals, path)

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add each row's smoothed group mean as ``output_col``; null if there were no training rows."""
        model = df.sparkSession.read.parquet(path)
        group_counts = dict(map(tuple, model.groupBy("depth").count().collect()))
        keyed = df.withColumns(dict(self.levels))
        scored = keyed.withColumn(output_col, load_global_mean(df.sparkSession, path))
        smoothed_mean = f"(nvl(total, 0) + {self.strength}D * {output_col}) / (nvl(size, 0) + {self.strength}D)"
        for depth in range(1, len(self.levels) + 1):
            keys = list(self.levels)[:depth]
            groups = model.filter(f"depth = {depth}").select(*keys, "total", "size")
            scored = join_staged(
                scored, groups, group_counts.get(depth, 0), keys, df.columns
            )
            scored = scored.withColumn(output_col, F.expr(smoothed_mean)).drop(
                "total", "size"
            )
        return scored.select(*df.columns, output_col)
