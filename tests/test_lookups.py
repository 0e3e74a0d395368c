"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from cabtrail.functions.geo import point
from cabtrail.models.backoff import BackoffMeans
from cabtrail.operators.geofences import match_fences
from cabtrail.plans.joins import MAX_BROADCAST_ROWS_SETTING, join_lookup
from cabtrail.session import overriding
from cabtrail.sources.tables import load_table

SALTED_JOIN_CONF = {
    MAX_BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "id + 1 AS value")
    with overriding(spark, SALTED_JOIN_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], ["id"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (3000, 2950) and max(
        row_counts
    ) < 1500


def test_geofence_matches_are_equal_in_batch_and_streaming(spark, data_dir, tmp_path):
    geofences_df = load_table(spark, data_dir, "geofences")
    path = str(tmp_path / "positions")
    load_table(spark, data_dir, "gps_readings").select("lat", "lon").write.parquet(path)
    positions_df = spark.read.parquet(path)
    expected = sorted(match_fences(positions_df, point(), geofences_df).collect())
    with overriding(spark, SALTED_JOIN_CONF):
        assert (
            sorted(match_fences(positions_df, point(), geofences_df).collect())
            == expected
            != []
        )
        stream_df = spark.readStream.schema(positions_df.schema).parquet(path)
        writer = match_fences(stream_df, point(), geofences_df).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{tmp_path}/matches", checkpointLocation=f"{tmp_path}/log"
        ).awaitTermination()
    assert sorted(spark.read.parquet(f"{tmp_path}/matches").collect()) == expected


@pytest.mark.parametrize(
    "settings", [{}, SALTED_JOIN_CONF], ids=["broadcast", "salted"]
)
def test_backoff_means_shrink_towards_parent_mean(spark, tmp_path, settings):
    model = BackoffMeans({"side": F.col("id") % 3}, strength=2.0)
    path = str(tmp_path / "model")
    model.fit(spark.range(6).filter("id % 3 < 2"), F.col("id"), path)
    with overriding(spark, settings):
        predictions = model.predict(spark.range(3), path, "mean").collect()
    assert dict(map(tuple, predictions)) == {0: 1.75, 1: 2.25, 2: 2.0}
