"""Vectorised text handling inside tasks: bounded batches, words and their hashes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BATCH_BYTES = 4 << 20
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each one's non-null ``text`` exceeds ``max_bytes`` by one row at most.

    A worker outlives its task, so the memory that Arrow has freed goes back to the system at the
    end. It would otherwise count against the executor in all later jobs.
    """
    for batch in batches:
        part = (
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // max_bytes
        )
        _, starts, sizes = np.unique(part, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and sizes, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of ``values`` between consecutive offsets, each as one binary cell."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash for each of these non-null strings."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts(NamedTuple):
    """Texts as places in a vocabulary: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word, which is the same in every batch."""
        return string_hashes(self.vocabulary)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at spaces, tabs and ASCII line breaks."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    filled = pc.binary_length(pieces).to_numpy() > 0
    if not filled.all():
        pieces = pieces.filter(filled)
        offsets = sizes_to_offsets(filled)[offsets]
    encoded = pieces.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of ordered pairs of 64-bit hashes."""
    mixed = earlier * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed += later
    mixed *= np.uint64(_HASH_MULTIPLIER)
    return mixed


def lag_within_text(values: np.ndarray, offsets: np.ndarray, first) -> np.ndarray:
    """For each position the value before it in its text, or ``first`` where a text begins."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = first
    return shifted


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words that end at each position, or of fewer near a text's start."""
    hashes = word_hashes
    for _ in range(n - 1):
        hashes = combine_hashes(lag_within_text(hashes, offsets, 0), word_hashes)
    return hashes
