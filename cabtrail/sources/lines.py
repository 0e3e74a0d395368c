"""Read and write text files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files, folders or globs into a ``line`` column. Compressed files are supported."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def restore_files(landing_log: DataFrame, path: str) -> str:
    """Write a landing log's lines back to text files for reprocessing and return ``path``."""
    landing_log.select("line").write.text(path)
    return path
