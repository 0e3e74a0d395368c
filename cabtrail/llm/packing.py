"""Pack lexically similar documents together into training sequences.

1. Tokenize documents once and split them into *parts* no longer than a sequence.
2. Compute corpus-wide document frequencies (over parts) and topic sizes in one pass. A part's
   *topic* is the MinHash of its tokens, so the chance of sharing one tracks Jaccard similarity.
3. Range-partition topics into evenly sized shards, so a hot topic spans many shards. Within a
   topic, additional MinHash coordinates position the parts, which co-locates similar ones.
4. Build a BM25 index per shard. Fill each sequence with its seed's best unused neighbours. The part
   that overflows is split and seeds the next sequence, so only a shard's last one needs padding.

The search is local to each shard, so better neighbours in other shards are missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.bm25 import Bm25Index, compute_idf, build_postings
from cabtrail.llm.columns import null_to_empty
from cabtrail.llm.tokens import TextEncoder
from cabtrail.llm.words import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    expand_ranges,
    text_batches,
)
from cabtrail.plans.scratch import stage
from cabtrail.plans.workers import WorkerSingleton, shipped, small_batches

_BANDS = ("band_1", "band_2", "band_3")
_PART_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, topic long, ids binary"
)
_PART_SCHEMA += "".join(f", {band} long" for band in _BANDS)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " score double, token_ids binary"
)
_SEQUENCE_BITS = 24
_CELLS_PER_SHARD = 32
# Cells up to this fraction of the shard size are never split across shards.
_WHOLE_CELL_SHARE = 0.25


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing and neighbour search.

    A seed's ``query_terms`` most informative tokens are used to query a shard of about
    ``shard_tokens`` tokens. Larger shards give closer neighbours but need more memory per task.
    """

    sequence_tokens: int = 4096
    end_id: int = 2
    query_terms: int = 64
    shard_tokens: int = 2_000_000


class _CorpusStats(NamedTuple):
    """Corpus-wide statistics over all parts. Each field is bounded by the vocabulary size."""

    id_type: np.dtype
    idf: np.ndarray
    mean_length: float


def _decode_token_ids(
    cells: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(cells)
    return data.view(id_type), offsets // id_type.itemsize


def _parts(
    per_worker: WorkerSingleton, plan: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = per_worker.get()
    rng = np.random.RandomState(0)
    id_count = encoder.id_count
    permutations = [rng.permutation(id_count) for _ in range(1 + 2 * len(_BANDS))]
    ranks = np.array(permutations, encoder.id_type)
    # Every document ends with the EOS token, so rank it last to keep it from being their topic.
    ranks[:, plan.end_id] = id_count - 1
    for batch in text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], plan.end_id)
        doc_tokens = np.diff(offsets) + 1
        part_counts = -(-doc_tokens // plan.sequence_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), part_counts)
        starts = (
            expand_ranges(np.zeros_like(part_counts), part_counts)
            * plan.sequence_tokens
        )
        bounds = np.append(sizes_to_offsets(doc_tokens)[doc_indices] + starts, len(ids))
        vocab_indices = ids.astype(np.intp)
        min_hashes = [
            np.minimum.reduceat(rank.take(vocab_indices), bounds[:-1]) for rank in ranks
        ]
        signature = np.array(min_hashes, np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_tokens": doc_tokens[doc_indices],
                "start": starts,
                "length": np.diff(bounds),
                "topic": signature[0],
                "ids": to_binary_array(ids, bounds),
                **dict(zip(_BANDS, signature[1::2] * id_count + signature[2::2])),
            }
        )


def _compute_partial_stats(
    id_count: int, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute per-partition document frequencies and topic sizes.

    ``key`` is the token id for ``holders``, and the topic for ``parts`` and ``tokens``.
    """
    doc_freqs, part_counts, token_counts = np.zeros((3, id_count), np.int64)
    for batch in batches:
        ids, offsets = _decode_token_ids(batch["ids"], id_type)
        for part in np.split(ids, offsets[1:-1]):
            # NumPy increments a repeated index only once, so each token counts once per part.
            doc_freqs[part] += 1
        np.add.at(part_counts, batch["topic"].to_numpy(), 1)
        np.add.at(token_counts, batch["topic"].to_numpy(), np.diff(offsets))
    stats = {
        "key": np.arange(id_count),
        "holders": doc_freqs,
        "parts": part_counts,
        "tokens": token_counts,
    }
    yield pa.record_batch(stats).filter(doc_freqs + part_counts > 0)


def _with_layout(parts: DataFrame, cells: np.ndarray, tokens: np.ndarray) -> DataFrame:
    """Add the cumulative start offset (``first``) and token count (``size``) of each part's cell."""
    layout = pa.table(
        {"cell": cells, "first": sizes_to_offsets(tokens)[:-1], "size": tokens}
    )
    layout = F.broadcast(parts.sparkSession.createDataFrame(layout))
    return parts.drop("first", "size").join(layout, "cell")


def _assign_shards(
    parts: DataFrame, topics: np.ndarray, topic_tokens: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Assign parts to balanced shards, co-locating those with similar signatures.

    Each topic starts as one *cell*, a contiguous range of token offsets. Each band in turn hashes a
    cell's parts across its range, which is then split into smaller cells whose sizes are
    recomputed. Duplicates match in every band, so they are separated only when their cell is large
    enough to skew the shards.
    """

    def hash_to_offset(*columns: str) -> Column:
        return F.col("first") + F.pmod(F.xxhash64(*columns), F.col("size"))

    cell_tokens = max(shard_tokens // _CELLS_PER_SHARD, 1)
    parts = _with_layout(parts.withColumnRenamed("topic", "cell"), topics, topic_tokens)
    for band in _BANDS:
        parts = parts.withColumn("cell", F.floor(hash_to_offset(band) / cell_tokens))
        cell_sizes = parts.groupBy("cell").sum("length").toArrow().sort_by("cell")
        parts = _with_layout(
            parts, *(column.to_numpy() for column in cell_sizes.columns)
        )
    is_oversized = F.col("size") > _WHOLE_CELL_SHARE * shard_tokens
    offset = F.when(is_oversized, hash_to_offset("doc_id", "start", "ids")).otherwise(
        F.col("first")
    )
    shard = F.floor(offset / shard_tokens).alias("shard")
    return parts.select(shard, "doc_id", "doc_tokens", "start", "ids")


def _fill_sequences(
    ids: np.ndarray, offsets: np.ndarray, index: Bm25Index, plan: PackingConfig
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (part index, offset in ``ids``, length, score) for each piece, in packing order."""
    cursors, ends = offsets[:-1].copy(), offsets[1:]

    def take_piece(
        part: int, capacity: int, score: float
    ) -> tuple[int, int, int, float]:
        start = cursors[part]
        cursors[part] = min(ends[part], start + capacity)
        return part, start, cursors[part] - start, score

    seed = 0
    while (has_tokens := cursors < ends).any():
        seed = seed if has_tokens[seed] else has_tokens.argmax()
        piece = take_piece(seed, plan.sequence_tokens, np.nan)
        yield piece
        capacity, has_tokens[seed] = plan.sequence_tokens - piece[2], False
        if capacity:
            query = index.telling_terms(
                ids[offsets[seed] : ends[seed]], plan.query_terms
            )
            scores = np.where(has_tokens, index.scores(query), -1.0)
            while capacity and scores[best := scores.argmax()] >= 0:
                piece = take_piece(best, capacity, scores[best])
                yield piece
                seed, capacity, scores[best] = best, capacity - piece[2], -1.0


def _pack_shard(
    corpus_stats: _CorpusStats, plan: PackingConfig, parts: pa.Table
) -> pa.Table:
    parts = parts.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids, offsets = _decode_token_ids(parts["ids"], corpus_stats.id_type)
    index = Bm25Index(ids, offsets, corpus_stats.idf, corpus_stats.mean_length)
    part_indices, starts, lengths, scores = map(
        np.array, zip(*_fill_sequences(ids, offsets, index, plan))
    )
    bounds = sizes_to_offsets(lengths)
    sequence_indices, sequence_offsets = np.divmod(bounds[:-1], plan.sequence_tokens)
    pieces = [ids[start : start + length] for start, length in zip(starts, lengths)]
    return pa.table(
        {
            "doc_id": parts["doc_id"].take(part_indices),
            "start": parts["start"].to_numpy()[part_indices]
            + starts
            - offsets[part_indices],
            "length": lengths,
            "doc_tokens": parts["doc_tokens"].take(part_indices),
            "sequence_id": (parts["shard"][0].as_py() << _SEQUENCE_BITS)
            + sequence_indices,
            "offset": sequence_offsets,
            "score": pa.array(scores, from_pandas=True),
            "token_ids": to_binary_array(np.concatenate(pieces, dtype="<u4"), bounds),
        }
    )


def pack_with_neighbours(
    docs: DataFrame, tokenizer_path: str, plan: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with its position.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens. A piece
    covers ``length`` tokens from ``start``, stored in ``token_ids`` as little-endian 32-bit
    integers, and begins at ``offset`` in sequence ``sequence_id``. Every token belongs to exactly
    one piece, and sequences have no gaps. ``score`` is the piece's BM25 score against its
    sequence's seed, or null for the seed itself.

    Null or empty text produces only ``end_id``, and long text spans as many sequences as needed.
    Score ties go to the lower ``doc_id``, and the result does not depend on partitioning. Duplicate
    rows are each packed, and null ids are preserved. Other columns are ignored, and empty input
    returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    driver_encoder = TextEncoder(tokenizer_json)
    if not 0 <= plan.end_id < driver_encoder.id_count:
        raise ValueError(f"the tokenizer has no id {plan.end_id}")
    worker_encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json)
    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty("text"))
    with small_batches(spark):
        parts = stage(
            texts.mapInArrow(
                shipped(partial(_parts, worker_encoder, plan)), _PART_SCHEMA
            )
        )

    partial_stats = parts.select("topic", "ids").mapInArrow(
        shipped(
            partial(
                _compute_partial_stats, driver_encoder.id_count, driver_encoder.id_type
            )
        ),
        "key long, holders long, parts long, tokens long",
    )
    totals = (
        partial_stats.groupBy("key")
        .sum("holders", "parts", "tokens")
        .toArrow()
        .sort_by("key")
    )
    keys, key_doc_freqs, topic_parts, topic_tokens = (
        column.to_numpy() for column in totals.columns
    )
    doc_freqs = np.zeros(driver_encoder.id_count)
    part_count = max(topic_parts.sum(), 1)
    doc_freqs[keys] = key_doc_freqs
    corpus_stats = _CorpusStats(
        driver_encoder.id_type,
        compute_idf(doc_freqs, part_count),
        topic_tokens.sum() / part_count,
    )

    sharded = _assign_shards(parts, keys, topic_tokens, plan.shard_tokens)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(corpus_stats, plan, shard)

    return sharded.groupBy("shard").applyInArrow(shipped(pack), _PIECE_SCHEMA)
