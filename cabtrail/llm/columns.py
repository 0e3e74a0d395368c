"""Column helpers that isolate an operator's intermediate columns from its input columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"

# Composite key for joining results back to documents. Rows with the same id but different text are
# treated as distinct documents, and duplicate rows get the same result.
IDENTITY_COLUMNS = ["doc_key", "text_hash"]
_NULL_ID_KEY = 2**63 - 1


def build_identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS`` expressions. They are never null, and null ids sort last."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_KEY))
    return [key.alias("doc_key"), F.xxhash64("text").alias("text_hash")]


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string, preserving the column name."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def wrap_input_columns(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all input columns into a single struct and select ``extra_cols`` alongside it."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *extra_cols)


def restore_input_columns(df: DataFrame, *names: str, **outputs: Column) -> DataFrame:
    """Undo :func:`wrap_input_columns` and add outputs, overwriting columns of the same name."""
    row = F.col(ROW_COLUMN)
    for name, value in ({name: F.col(name) for name in names} | outputs).items():
        row = row.withField(name, value)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
