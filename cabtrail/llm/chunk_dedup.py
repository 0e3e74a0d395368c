"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, with chunk boundaries at local minima.
A boundary depends only on the few dozen surrounding bytes, so a passage is chunked the same way at
any position, and an insertion affects only adjacent chunks. Chunks are then compared by digest
across the corpus. Only digests and positions are shuffled to find duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    IDENTITY_COLUMNS,
    wrap_input_columns,
    build_identity_columns,
    let,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.llm.words import combine_hashes, flatten_bytes, text_batches
from cabtrail.plans.joins import USE_COUNT, join_counted, stage_lookup_table
from cabtrail.plans.scratch import releasing_shuffles
from cabtrail.plans.workers import shipped

# The 16-bit hash shifts left by one bit per byte, so it depends only on the last 16 bytes.
_WINDOW = 16
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_BATCH_BYTES = 1 << 20
_CHUNK_SCHEMA = (
    "doc_key long, text_hash long, digest long, start int, size int, echo boolean"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte, vectorised by window doubling."""
    hashes, width = _GEAR[data], 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def chunk_starts(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return start offsets for chunks of about ``2 * radius`` bytes in concatenated UTF-8 texts.

    Word starts take priority over mid-word positions, and characters are never split. Unlike a
    bitmask test on the hash, local minima produce few very small or very large chunks. Every tied
    minimum is a boundary, so text that repeats within ``radius`` bytes gets one chunk per period.
    """
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    if len(data) <= _WINDOW + 2 * radius:
        return text_starts
    rank = np.full(len(data), 0xFFFF, np.uint16)
    rank[1:] = (
        gear_hashes(data[:-1]) >> 1 | (data[:-1] > ord(" ")).astype(np.uint16) << 15
    )
    is_continuation_byte = data & 0xC0 == 0x80
    rank[is_continuation_byte] = 0xFFFF
    window_min = _sliding_minimum(rank, radius)
    center_rank = rank[radius:-radius]
    splits = radius + np.flatnonzero(
        (center_rank <= window_min[: -radius - 1])
        & (center_rank <= window_min[radius + 1 :])
    )
    splits = splits[~is_continuation_byte[splits]]
    # Drop boundaries near either end of a text, as they would depend on the adjacent text.
    doc_idx = np.searchsorted(offsets, splits, "right") - 1
    is_interior = (splits - offsets[doc_idx] >= _WINDOW + radius) & (
        offsets[doc_idx + 1] - splits > radius
    )
    return np.sort(np.concatenate([text_starts, splits[is_interior]]))


def _split_into_chunks(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk. ``echo`` flags a duplicate of an earlier chunk in the same text.

    Consecutive duplicates of a chunk are merged, so short-period text does not inflate the row count.
    """
    for batch in text_batches(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        starts = chunk_starts(data, offsets, radius)
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        raw, bounds = data.tobytes(), np.append(starts, len(data))
        digests = np.array(
            [
                xxhash.xxh3_64_intdigest(raw[start:end])
                for start, end in pairwise(bounds.tolist())
            ],
            np.uint64,
        )
        is_dup = np.ones(len(starts), bool)
        is_dup[
            np.unique(
                combine_hashes(doc_idx.astype(np.uint64), digests), return_index=True
            )[1]
        ] = False
        keep = np.ones(len(starts), bool)
        keep[1:] = ~(is_dup[1:] & is_dup[:-1] & (digests[1:] == digests[:-1]))
        starts, doc_idx, digests, is_dup = (
            starts[keep],
            doc_idx[keep],
            digests[keep],
            is_dup[keep],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_idx) for name in IDENTITY_COLUMNS},
                "digest": digests.view(np.int64),
                "start": (starts - offsets[doc_idx]).astype(np.int32),
                "size": np.diff(starts, append=len(data)).astype(np.int32),
                "echo": is_dup,
            }
        )


def _merge_adjacent_chunks(condition: Column, min_bytes: int) -> Column:
    """Aggregate adjacent chunks matching ``condition`` into spans of at least ``min_bytes``."""
    starts = F.collect_set(F.when(condition, F.col("start")))
    ends = F.collect_set(F.when(condition, F.col("start") + F.col("size")))
    spans = F.zip_with(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)


def _total_bytes(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.concat_ws("", let(text.cast("binary"), extract_remaining_segments))


def remove_repeated_passages(
    docs: DataFrame, radius: int = 16, min_passage_bytes: int = 128
) -> DataFrame:
    """Remove passages that already occur earlier in the same ``text`` or under a lower ``doc_id``.

    A passage is a run of adjacent duplicate chunks totalling at least ``min_passage_bytes``, so
    short common phrases are kept, as is the first occurrence of every chunk. Adds ``removed_spans``
    (``start`` and ``end`` as UTF-8 byte offsets), ``removed_bytes`` (their total size) and
    ``repeated_bytes`` (which also counts first occurrences of duplicated passages). The few words
    at either end of a passage that share a chunk with the surrounding text are left in place.

    Null and empty texts are returned unchanged, and long texts are never truncated. Null ids sort
    last. Rows with the same id are not deduplicated against each other, so duplicate rows get the
    same result. No row is dropped, even if its text becomes empty, and empty input gives empty
    output. Other columns pass through unless overwritten by an output column of the same name.
    """
    texts = docs.select(*build_identity_columns(), null_to_empty("text"))
    # Chunking twice is cheaper than materialising a table nearly as large as the corpus.
    chunks = texts.mapInArrow(
        shipped(partial(_split_into_chunks, radius)), _CHUNK_SCHEMA
    )
    counts = chunks.groupBy("digest").agg(
        F.min("doc_key").alias("owner"), F.count("*").alias(USE_COUNT)
    )
    with releasing_shuffles(docs.sparkSession):
        duplicate_chunks = join_counted(
            chunks,
            counts.filter(F.col(USE_COUNT) > 1),
            ["digest"],
            ["doc_key", "start"],
        )
        is_later_occurrence = F.col("echo") | (F.col("doc_key") > F.col("owner"))
        doc_spans = duplicate_chunks.groupBy(*IDENTITY_COLUMNS).agg(
            _merge_adjacent_chunks(is_later_occurrence, min_passage_bytes).alias(
                "spans"
            ),
            _total_bytes(_merge_adjacent_chunks(F.lit(True), min_passage_bytes)).alias(
                "repeated_bytes"
            ),
        )
        doc_spans = stage_lookup_table(
            doc_spans.filter("repeated_bytes > 0"), 1 + F.size("spans")
        )

    text = F.col("row.text")
    spans = F.coalesce("spans", F.array())
    return restore_input_columns(
        wrap_input_columns(docs, *build_identity_columns()).join(
            doc_spans, IDENTITY_COLUMNS, "left"
        ),
        text=F.when(F.size(spans) > 0, _remove_spans(text, spans)).otherwise(text),
        repeated_bytes=F.coalesce("repeated_bytes", F.lit(0)),
        removed_bytes=_total_bytes(spans),
        removed_spans=spans,
    )
