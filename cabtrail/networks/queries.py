"""Entry points that run the network analyses on a data directory. Output goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail import datasets
from cabtrail.networks import districts, flow_rank, roads, travel_times, zones
from cabtrail.plans.scratch import scratch_path
from cabtrail.sources.tables import write_table


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup hotspots of arbitrary shape."""
    return zones.pickup_zones(datasets.trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score map cells by PageRank over trip flows."""
    return flow_rank.cell_flow_rank(datasets.trips(spark, data_dir))


def airport_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest driving time from the airport to every reachable cell."""
    return travel_times.airport_travel_times(datasets.tracks(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the map into districts so that most movement stays within a district."""
    return districts.flow_districts(datasets.load_trips_with_stops(spark, data_dir))


def road_matched_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the road network from the feed's tracks, then price archived trips along it."""
    network = roads.infer_roads(datasets.tracks(spark, data_dir))
    stored = write_table(network, scratch_path(spark, "roads"))
    return roads.road_distances(datasets.load_trips_with_stops(spark, data_dir), stored)
