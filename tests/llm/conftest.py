"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from cabtrail.plans.joins import MAX_BROADCAST_ROWS_SETTING
from cabtrail.session import overriding


@pytest.fixture(scope="session")
def stored_texts(data_dir):
    """Return the texts in ``documents.parquet``, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    settings = {
        MAX_BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overriding(spark, settings):
        yield
