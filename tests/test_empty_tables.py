"""Test that every query handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabtrail.cli import discover_queries


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, empty_dir, side_by_side):
    return side_by_side(
        "name", lambda name: discover_queries()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(results, name):
    rows = results[name].result()
    if name == "speed_limit_sweep":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0.0)] * 5
    else:
        assert rows == []
