"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import join_lookup
from cabtrail.plans.scratch import stage_with_metrics
from cabtrail.plans.workers import shipped

EDGES_PER_TASK = 250_000


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Reduce each component to a star that links every other node to its smallest node."""
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["component"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.table({"node": nodes, "component": roots}).filter(nodes != roots)


def _contract_edges(
    edges: DataFrame, partition_key: Column, num_partitions: int
) -> tuple[DataFrame, int]:
    grouped = edges.withColumn(
        "part", F.pmod(partition_key, F.lit(num_partitions))
    ).groupBy("part")
    star_edges = grouped.applyInArrow(
        shipped(_to_star_edges), "node long, component long"
    )
    staged_edges, metrics = stage_with_metrics(star_edges, edges="count(*)")
    return staged_edges, metrics["edges"]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id it is connected to.

    ``edges`` has two integer columns. The smallest node of each component is omitted from the output.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Each iteration hashes the edges into bounded-size partitions, contracts each partition into
    stars, and redirects each edge to its target's smallest target. These are the small-star and
    large-star steps of Kiveris et al. (SoCC 2014), and the iteration count is logarithmic. To avoid
    skew from high-degree nodes, the first iteration partitions by edge, leaving each node at most
    one outgoing edge per partition.
    """
    src, dst = (F.col(name).cast("long") for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    )
    edges, metrics = stage_with_metrics(oriented_edges.distinct(), edges="count(*)")
    num_edges = metrics["edges"]
    partition_key = F.xxhash64("node", "component")
    while num_edges:
        num_partitions = math.ceil(num_edges / edges_per_task)
        edges, num_edges = _contract_edges(edges, partition_key, num_partitions)
        if num_partitions == 1:
            break
        targets = edges.groupBy("node").agg(
            *alias_columns(low="min(component)", high="max(component)")
        )
        min_targets, conflict_metrics = stage_with_metrics(
            targets, count="count_if(low < high)"
        )
        parent_lookup = min_targets.select(F.col("node").alias("component"), "low")
        joined, redirect_metrics = stage_with_metrics(
            join_lookup(edges, parent_lookup, ["component"], ["node"]),
            count=F.count("low"),
        )
        if not conflict_metrics["count"] and not redirect_metrics["count"]:
            return min_targets.select("node", F.col("low").alias("component"))
        edges = joined.select("node", F.coalesce("low", "component").alias("component"))
        partition_key = F.xxhash64("node")
    return edges
