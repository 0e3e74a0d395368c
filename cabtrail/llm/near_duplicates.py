"""Near-duplicate detection using circulant MinHash LSH and exact Jaccard verification.

Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further
work. Nodes whose signatures match in a band share a bucket. Buckets are neither capped nor exploded
into pairs:

1. Each node is compared with the *pivot* (earliest member) of each of its buckets. This takes
   linear time and resolves dense clusters of any size.
2. A node still disconnected from one of its pivots is compared with all of that pivot's candidates.
   Any edge that could still merge two components has such a node as an endpoint.

Both steps run in tiles of bounded size, each returning a spanning forest instead of every edge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    IDENTITY_COLUMNS,
    ROW_COLUMN,
    wrap_input_columns,
    build_identity_columns,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.llm.components import connected_components
from cabtrail.llm.minhash import (
    CirculantMinHash,
    choose_rows_per_band,
    iter_shingle_sets,
)
from cabtrail.llm.words import sizes_to_offsets, text_batches
from cabtrail.plans.joins import (
    USE_COUNT,
    join_counted,
    join_lookup,
    stage_lookup_table,
)
from cabtrail.plans.scratch import releasing_shuffles, stage, stage_with_metrics
from cabtrail.plans.workers import WorkerSingleton, shipped, small_batches

_SKETCH_SCHEMA = "doc_id long, doc_key long, text_hash long, node long, n_shingles long, buckets array<long>"
# Fixed weight added to each node's shingle count, so the number of nodes per tile is bounded too.
_NODE_OVERHEAD = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. ``miss_rate`` is the maximum false negative rate for pairs exactly at
    that threshold. Each side of a tile holds about ``tile_shingles`` shingles; this setting never
    affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 192
    miss_rate: float = 1e-4
    seed: int = 0
    tile_shingles: int = 1_000_000


def _shingle_batch(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return list(
        iter_shingle_sets(pc.ascii_lower(batch["text"]), similarity.shingle_words)
    )


def _compute_sketches(
    minhash: WorkerSingleton,
    similarity: SimilarityConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        shingle_sets = _shingle_batch(batch, similarity)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64)
        buckets = minhash.get().buckets(shingle_sets)
        offsets = np.arange(len(shingle_sets) + 1) * buckets.shape[1]
        yield (
            batch.drop_columns("text")
            .append_column("node", pa.array(digests.view(np.int64)))
            .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )
        )


def _serialize_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        serialized = [
            shingles.tobytes() for shingles in _shingle_batch(batch, similarity)
        ]
        yield pa.record_batch(
            {"node": batch["node"], "shingles": pa.array(serialized, pa.binary())}
        )


def _diff_from_majority(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, as 0-based ids and offsets.

    Two sets have the same symmetric difference as their diffs do, and for near-duplicates the
    diffs are much smaller than the sets.
    """
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    majority = shingles[2 * counts > len(shingle_sets)]
    diffs = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in shingle_sets
    ]
    diff_ids = np.searchsorted(shingles, np.concatenate(diffs))
    return diff_ids, sizes_to_offsets([len(diff) for diff in diffs])


def _verify_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Compare a tile's probe nodes with its other nodes and return a spanning forest of matches."""
    nodes = tile["node"].to_numpy()
    is_probe = tile["seeks"].to_numpy()
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    diff_ids, offsets = _diff_from_majority(shingle_sets)
    diff_sizes = np.diff(offsets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), diff_sizes)
    in_probe_diff = np.zeros(sizes.sum(), bool)
    components = nodes.copy()
    edges = []
    for probe in np.flatnonzero(is_probe):
        probe_diff = diff_ids[offsets[probe] : offsets[probe + 1]]
        in_probe_diff[probe_diff] = True
        diff_overlap = np.bincount(
            set_indices[in_probe_diff[diff_ids]], minlength=len(shingle_sets)
        )
        in_probe_diff[probe_diff] = False
        n_differing = diff_sizes + diff_sizes[probe] - 2 * diff_overlap
        n_common = (sizes + sizes[probe] - n_differing) // 2
        is_match = ~is_probe & (100 * n_common >= percent * (n_common + n_differing))
        matched_components = np.unique(
            components[is_match & (components != components[probe])]
        )
        edges += [(nodes[probe], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between the probe nodes (``seeks``) and other nodes of each ``pivot``.

    Both sides are hash-partitioned into blocks of bounded weight. Each pair of blocks is one tile.
    """
    is_probe = F.col("seeks")
    weight = F.col("n_shingles") + _NODE_OVERHEAD
    n_rows, n_columns = (
        F.ceil(F.sum(F.when(side, weight)) / similarity.tile_shingles)
        for side in (is_probe, ~is_probe)
    )
    grid_sizes = candidates.groupBy("pivot").agg(
        n_rows.alias("rows"), n_columns.alias("columns")
    )
    block = F.pmod(
        F.xxhash64("node"), F.when(is_probe, F.col("rows")).otherwise(F.col("columns"))
    )
    n_opposite_blocks = F.when(is_probe, F.col("columns")).otherwise(F.col("rows"))
    tile_assignments = (
        join_lookup(candidates, grid_sizes, ["pivot"], ["node"], "inner")
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_opposite_blocks - 1)))
        .withColumn(
            "tile",
            F.when(is_probe, F.array(block, "facing")).otherwise(
                F.array("facing", block)
            ),
        )
        .select("pivot", "tile", "seeks", "node")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(similarity.percent, tile)

    tiles = tile_assignments.join(shingle_sets.hint("merge"), "node").groupBy(
        "pivot", "tile"
    )
    return tiles.applyInArrow(shipped(verify), "node long, other long")


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, each with the distinct pivots of its buckets."""
    members = nodes.select("node", "doc_key", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", "doc_key").alias("pivot"), F.count("*").alias(USE_COUNT)
    )
    shared_buckets = buckets.filter(F.col(USE_COUNT) > 1)
    members_with_pivot = join_counted(
        members.drop("doc_key"), shared_buckets, ["bucket"], ["node"]
    )
    pivots = members_with_pivot.groupBy("node").agg(
        F.collect_set("pivot").alias("pivots")
    )
    return pivots.join(nodes.select("node", "n_shingles", *IDENTITY_COLUMNS), "node")


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = stage(_assign_bucket_pivots(nodes))
    shingle_sets = stage(
        texts.join(
            stage_lookup_table(candidates.select(*IDENTITY_COLUMNS, "node")),
            IDENTITY_COLUMNS,
        )
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(
            shipped(partial(_serialize_shingle_sets, similarity)),
            "node long, shingles binary",
        )
    )
    pivot_pairs = candidates.select(
        "node", "n_shingles", F.explode("pivots").alias("pivot")
    )
    pivot_pairs = pivot_pairs.withColumn("seeks", F.col("node") == F.col("pivot"))
    components = connected_components(
        _verify_candidates(pivot_pairs, shingle_sets, similarity)
    )

    assigned = pivot_pairs.join(components, "node", "left")
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    pivot_components = assigned.groupBy("pivot").agg(
        F.max(F.when(F.col("seeks"), F.col("component"))).alias("home"),
        (F.min("component") == F.max("component")).alias("settled"),
    )
    unresolved_pivots = pivot_components.filter("NOT settled")
    remaining = join_lookup(
        assigned.filter("NOT seeks"), unresolved_pivots, ["pivot"], ["node"], "inner"
    )
    remaining, metrics = stage_with_metrics(remaining, rows="count(*)")
    if not metrics["rows"]:
        return components
    unmatched = remaining.filter("component <> home").withColumn("seeks", F.lit(True))
    return connected_components(
        components.union(
            _verify_candidates(remaining.union(unmatched), shingle_sets, similarity)
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's sketch with its group's ``first`` document and size (null if unique)."""
    spark = docs.sparkSession
    rows_per_band = choose_rows_per_band(
        similarity.coordinates, similarity.percent / 100, similarity.miss_rate
    )
    bands = similarity.coordinates // rows_per_band
    minhash = WorkerSingleton(
        spark, CirculantMinHash, bands, rows_per_band, similarity.seed
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *build_identity_columns(), null_to_empty("text")
    )
    with releasing_shuffles(spark), small_batches(spark):
        sketch_fn = shipped(partial(_compute_sketches, minhash, similarity))
        sketches = stage(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
        first_doc = F.min(
            F.struct(*IDENTITY_COLUMNS, "doc_id", "n_shingles", "buckets")
        ).alias("first")
        exact_groups = sketches.filter("n_shingles > 0").groupBy("node")
        exact_groups = exact_groups.agg(first_doc, F.count("*").alias("copies"))
        nodes = stage(exact_groups.select("node", "first.*", "copies"))
        components = _find_duplicate_components(texts, nodes, similarity)
        component = F.coalesce("component", "node").alias("component")
        groups = nodes.join(components, "node", "left").groupBy(component)
        groups = groups.agg(
            F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first"),
            F.sum("copies").alias("group_size"),
        )
        assigned = join_lookup(
            sketches.drop("buckets"), components, ["node"], IDENTITY_COLUMNS
        )
        assigned = assigned.withColumn("component", component)
        return join_lookup(
            assigned, groups.filter("group_size > 1"), ["component"], IDENTITY_COLUMNS
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``group_size``. Text is ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the
    lowest id in the document's connected component, and the document with that id is ``kept``.
    Every match is verified on the full shingle sets, stored as 64-bit hashes.

    Null or blank text has no shingles, matches nothing and is kept. Text shorter than a shingle
    forms a single shingle, and text is never truncated. The threshold is inclusive. Null ids sort
    last. Duplicate rows each produce an output row, other columns are ignored, and empty input
    returns an empty result.
    """
    component = F.when(F.isnull("first"), F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per group found by :func:`find_near_duplicate_groups`.

    The row with the lowest id is kept. Ties are broken by text hash, then by full-row hash.
    """
    is_canonical = F.struct(*IDENTITY_COLUMNS) == F.struct(
        *(f"first.{name}" for name in IDENTITY_COLUMNS)
    )
    grouped = _assign_duplicate_groups(docs, similarity).filter("first IS NOT NULL")
    duplicate_keys = (
        grouped.groupBy(*IDENTITY_COLUMNS, is_canonical.alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    duplicate_keys, metrics = stage_with_metrics(
        duplicate_keys, repeated_leaders=F.count_if("leads")
    )
    rows = wrap_input_columns(docs, *build_identity_columns())
    deduplicated = rows.join(
        stage_lookup_table(duplicate_keys.select(*IDENTITY_COLUMNS)),
        IDENTITY_COLUMNS,
        "left_anti",
    ).select(ROW_COLUMN)
    if metrics["repeated_leaders"]:
        tied_rows = rows.join(
            stage_lookup_table(duplicate_keys.filter("leads")),
            IDENTITY_COLUMNS,
            "left_semi",
        )
        canonical_row = F.min_by(ROW_COLUMN, F.xxhash64(F.to_json(ROW_COLUMN))).alias(
            ROW_COLUMN
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*IDENTITY_COLUMNS).agg(canonical_row).select(ROW_COLUMN)
        )
    return restore_input_columns(deduplicated)
