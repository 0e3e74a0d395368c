"""Small DataFrame utilities."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias columns or SQL expressions by keyword name, for use in ``select`` and ``agg``."""
    return [
        (F.expr(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add a barrier that blocks predicate pushdown without changing the rows.

    A pushed-down filter re-evaluates a column's expression for every reference to that column,
    which multiplies the scan cost if the expression parses text. Spark does not push filters on a
    generator's output below the generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame of settings or metrics without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename columns to ``<prefix>_<name>`` for a self-join, except those starting with ``_``."""
    return df.toDF(
        *(name if name.startswith("_") else f"{prefix}_{name}" for name in df.columns)
    )
