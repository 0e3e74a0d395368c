"""Tests for cleanup and retention of scratch tables during sequential staging."""

import os
from urllib.parse import urlsplit

import pytest

from cabtrail.plans.scratch import stage, stage_sequentially


def get_input_paths(df):
    return [urlsplit(uri).path for uri in df.inputFiles()]


def test_sequential_staging_retains_only_input_and_latest_result(spark):
    source_df = stage(spark.range(5))
    staged_paths = [get_input_paths(source_df)]
    exists_by_step = []

    def add_one(df):
        staged_paths.append(get_input_paths(df))
        exists_by_step.append(
            [all(map(os.path.exists, paths)) for paths in staged_paths]
        )
        intermediate_df = stage(df.selectExpr("id + 1 AS id"))
        staged_paths.append(get_input_paths(intermediate_df))
        return intermediate_df

    result_df = stage_sequentially(source_df, [add_one, add_one])
    assert sorted(row.id for row in result_df.collect()) == [2, 3, 4, 5, 6]
    assert exists_by_step[1] == [True, True, False, True]
    assert [any(map(os.path.exists, paths)) for paths in staged_paths] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert source_df.count() == 5


def test_tables_staged_after_failed_sequence_are_not_deleted(spark):
    def fail(df):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        stage_sequentially(spark.range(1), [fail])
    staged_df = stage(spark.range(3))
    assert (
        stage_sequentially(staged_df, [lambda df: df, lambda df: df]).count()
        == staged_df.count()
        == 3
    )
