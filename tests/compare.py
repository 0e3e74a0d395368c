"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_floats, floats


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, with a 1e-9 float tolerance and NaN equal to NaN."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        schema = connection.sql(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's column names, types and rows; return the row count."""
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows_equal(df, rows)
    return len(rows)
