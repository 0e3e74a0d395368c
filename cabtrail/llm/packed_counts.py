"""Aggregate per-block count tables into corpus-wide totals.

A corpus has about as many distinct n-grams as tokens, so a join with one row per n-gram would
shuffle many times the corpus size. Instead, each row holds a compressed, sorted range of one
block's keys. Rows are grouped by range and their counts summed, and each row gets back the totals
for its keys in the same order. A frequent key takes only one entry per block, which avoids skew.

Each group holds at most ``fan_in`` rows. With more blocks than that, a tree aggregation merges each
group into an intermediate table and computes the totals of those tables recursively.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.words import sizes_to_offsets
from cabtrail.plans.scratch import stage
from cabtrail.plans.workers import shipped

# Decodes a row into sorted, distinct 64-bit keys and a count matrix with one row per measure.
TableReader = Callable[[dict], tuple[np.ndarray, np.ndarray]]

_TABLE_SCHEMA = "prefix long, block long, keys binary, counts binary"
_TOTALS_SCHEMA = "prefix long, block long, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0))).ravel()
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    # Flush a block after each byte plane so that planes are entropy-coded separately.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([downcast.itemsize]), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress :func:`pack` output into a flat array of the smallest unsigned dtype that fits."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{packed[0]}").ravel()


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit keys and each input key's index into them.

    A direct sort is several times faster than argsort, so each key's index is stored in its low
    bits. The rare keys that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys & ~index_mask
    tagged |= np.arange(len(keys), dtype=np.uint32)
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys.sort(kind="stable")
    is_new = np.ones(len(keys), bool)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_keys[is_new], inverse


def _encode_table_row(
    prefix: int, block: int, keys: np.ndarray, counts: np.ndarray
) -> dict:
    deltas = keys[:1].tobytes() + pack(np.diff(keys))
    return {"prefix": prefix, "block": block, "keys": deltas, "counts": pack(counts)}


def _decode_table_row(row: dict) -> tuple[np.ndarray, np.ndarray]:
    deltas = [np.frombuffer(row["keys"], np.uint64, 1), unpack(row["keys"][8:])]
    keys = np.cumsum(np.concatenate(deltas))
    return keys, unpack(row["counts"]).reshape(-1, len(keys))


def _split_by_key_prefix(
    read: TableReader, prefix_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each count table into key ranges that share their leading ``prefix_bits`` bits."""
    for batch in batches:
        for row_index in range(len(batch)):
            [row] = batch.slice(row_index, 1).to_pylist()
            keys, counts = read(row)
            prefixes = keys >> np.uint64(64 - prefix_bits)
            bounds = [0, *(np.flatnonzero(np.diff(prefixes)) + 1), len(keys)]
            yield pa.RecordBatch.from_pylist(
                [
                    _encode_table_row(
                        int(prefixes[start]),
                        row["block"],
                        keys[start:end],
                        counts[:, start:end],
                    )
                    for start, end in pairwise(bounds)
                ]
            )


def _merge(ranges: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the unique keys across rows, their summed counts and each row's indices into them."""
    keys, counts = zip(
        *map(_decode_table_row, ranges.select(["keys", "counts"]).to_pylist())
    )
    unique_keys, inverse = unique_with_inverse(np.concatenate(keys))
    sums = [np.bincount(inverse, measure) for measure in np.concatenate(counts, axis=1)]
    row_starts = sizes_to_offsets([len(row_keys) for row_keys in keys])[1:-1]
    return unique_keys, np.array(sums, np.int64), np.split(inverse, row_starts)


def _answers(
    ranges: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    packed_totals = pa.array(
        [pack(totals[:, indices]) for indices in key_indices], pa.binary()
    )
    return ranges.select(["prefix", "block"]).append_column("totals", packed_totals)


def concat_totals(range_totals: pa.Table, n_measures: int) -> np.ndarray:
    """Concatenate one table's per-range totals into a matrix with the same shape as its counts."""
    ranges = range_totals.sort_by("prefix")["totals"].to_pylist()
    return np.concatenate(
        [unpack(totals).reshape(n_measures, -1) for totals in ranges], axis=1
    )


def _lookup_local_totals(ranges: pa.Table) -> pa.Table:
    return _answers(ranges, *_merge(ranges)[1:])


def _merge_to_table(ranges: pa.Table) -> pa.Table:
    prefix, parent_block = (ranges[name][0].as_py() for name in ("prefix", "team"))
    return pa.Table.from_pylist(
        [_encode_table_row(prefix, parent_block, *_merge(ranges)[:2])]
    )


def _lookup_parent_totals(ranges: pa.Table, above: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge(ranges)
    return _answers(ranges, concat_totals(above, len(sums)), key_indices)


def _range_bits(n_tables: int, fan_in: int) -> int:
    """Return the number of prefix bits to split tables on.

    Using as many ranges as there are rows per group keeps each group about the size of one table.
    """
    return max((min(n_tables, fan_in) - 1).bit_length(), 1)


def compute_corpus_totals(
    tables: DataFrame,
    read: TableReader,
    n_tables: int,
    fan_in: int,
    prefix_bits: int = 0,
) -> DataFrame:
    """Compute corpus-wide totals for the keys of ``n_tables`` count tables of bounded size.

    Returns one row per ``block`` and key range. Combine a block's rows with :func:`concat_totals`.
    ``prefix_bits`` is for recursive calls, which have ``n_tables`` tables per prefix of that length.
    """
    prefix_bits += _range_bits(n_tables, fan_in)
    ranges = tables.mapInArrow(
        shipped(partial(_split_by_key_prefix, read, prefix_bits)), _TABLE_SCHEMA
    )
    if n_tables <= fan_in:
        return stage(
            ranges.groupBy("prefix").applyInArrow(_lookup_local_totals, _TOTALS_SCHEMA)
        )
    n_parents = math.ceil(n_tables / fan_in)
    ranges = ranges.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(n_parents)))
    groups = ranges.groupBy("prefix", "team")
    merged = stage(groups.applyInArrow(_merge_to_table, _TABLE_SCHEMA))
    parent_totals = compute_corpus_totals(
        merged, _decode_table_row, n_parents, fan_in, prefix_bits
    )
    parent_totals = parent_totals.withColumn(
        "own_prefix", F.shiftright("prefix", _range_bits(n_parents, fan_in))
    )
    cogrouped = groups.cogroup(parent_totals.groupBy("own_prefix", "block"))
    return stage(cogrouped.applyInArrow(_lookup_parent_totals, _TOTALS_SCHEMA))
