"""Revenue text format: one line per date, with ``yyyy-MM-dd``, a tab and the unrounded revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.sources.lines import read_lines


def write_revenue(daily_revenue: DataFrame, path: str) -> None:
    """Write daily revenue, sorted by date within each file. Fails if ``path`` exists."""
    line = F.concat_ws("\t", "ride_date", "revenue")
    daily_revenue.sortWithinPartitions("ride_date").select(line).write.text(path)


def read_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read daily revenue files written by :func:`write_revenue`."""
    fields = F.split("line", "\t")
    return read_lines(spark, path).select(
        fields[0].cast("date").alias("ride_date"),
        fields[1].cast("double").alias("revenue"),
    )
