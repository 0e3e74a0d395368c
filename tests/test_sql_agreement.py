"""Check that every query with a SQL equivalent matches DuckDB on the fleet dataset."""

import pytest

from cabtrail.plans.ordered import MIN_SLICE_ROWS_SETTING
from tests.compare import assert_matches_sql
from tests.stated_queries import ORDERED_QUERIES, REFERENCE_QUERIES

CASES = [(query, "whole") for query in REFERENCE_QUERIES] + [
    (query, "sliced") for query in ORDERED_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, side_by_side):
    sessions = {"whole": spark, "sliced": spark.newSession()}
    sessions["sliced"].conf.set(MIN_SLICE_ROWS_SETTING, 1)

    def compare_with_reference(case):
        query, slicing_mode = case
        return assert_matches_sql(
            query(sessions[slicing_mode], data_dir), REFERENCE_QUERIES[query], data_dir
        )

    return side_by_side("case", compare_with_reference)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_matches_reference_sql(comparisons, case):
    matched_row_count = comparisons[case].result()
    assert matched_row_count > 0
