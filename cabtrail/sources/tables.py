"""Parquet I/O for the fleet's input tables and the curated tables that jobs write."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame, path: str, by: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write ``df`` as Parquet, optionally partitioned by the column ``by``, and read it back.

    The rebalance hint reduces small files while splitting skewed partitions across tasks.
    """
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
