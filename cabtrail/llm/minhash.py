"""Shingle sets and their circulant MinHash signatures (Li and Li, ICML 2022).

Classic MinHash needs one permutation per coordinate. Circulant MinHash needs only two: the first
randomizes the set, and successive circular shifts of the second produce the coordinates. A
shingle's values across all shifts are therefore one contiguous slice of a single lookup table.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cabtrail.llm.words import combine_hashes, ngram_hashes, split_words

# Shingles are hashed to 2**22 positions. A collision can only add a false positive candidate.
_POSITION_BITS = 22
_SHINGLE_BATCH_SIZE = 512


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text shorter than ``shingle_words`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    hashes = ngram_hashes(
        words.vocabulary_hashes()[words.ids], words.offsets, shingle_words
    )
    for start, end in pairwise(words.offsets.tolist()):
        first = max(start, min(start + shingle_words, end) - 1)
        shingles = np.sort(hashes[first:end])
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def choose_rows_per_band(
    signature_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the largest LSH band size with a false negative rate of at most ``miss_rate``.

    The rate is evaluated at Jaccard similarity ``threshold``. Falls back to 1 if no size qualifies.
    """
    valid_sizes = (
        rows
        for rows in range(1, signature_size + 1)
        if (1 - threshold**rows) ** (signature_size // rows) <= miss_rate
    )
    return max(valid_sizes, default=1)


class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` from two seeded permutations."""

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.RandomState(seed)
        self._shape = (bands, rows)
        self._first = rng.permutation(1 << _POSITION_BITS).astype(np.uint32)
        second_permutation = rng.permutation(1 << _POSITION_BITS).astype(np.uint32)
        wrapped = np.concatenate(
            [second_permutation, second_permutation[: bands * rows - 1]]
        )
        self._shifted = sliding_window_view(wrapped, bands * rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        The fraction of matching coordinates in two signatures estimates Jaccard similarity.
        """
        positions = self._first[shingles >> np.uint64(64 - _POSITION_BITS)]
        min_hashes = np.full(self._shifted.shape[1], 1 << _POSITION_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self._shifted[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashing the band's number and coordinates."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        bands = signatures.reshape(len(shingle_sets), *self._shape)
        keys = np.tile(
            np.arange(1, self._shape[0] + 1, dtype=np.uint64), (len(shingle_sets), 1)
        )
        for row in range(self._shape[1]):
            keys = combine_hashes(keys, bands[:, :, row])
        return keys.view(np.int64)
