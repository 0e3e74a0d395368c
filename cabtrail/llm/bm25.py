"""An inverted index with Okapi BM25 scoring over one shard of tokenized documents."""

import numpy as np

# Standard BM25 parameters for term frequency saturation (k1) and length normalisation (b).
_K1, _B = 1.2, 0.75


def build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term IDs, document indices and term frequencies, sorted by term and then document."""
    num_docs = len(offsets) - 1
    doc_bits = num_docs.bit_length()
    key_type = np.uint32 if 8 * ids.itemsize + doc_bits <= 32 else np.uint64
    keys = ids.astype(key_type) << doc_bits
    keys |= np.repeat(np.arange(num_docs, dtype=key_type), np.diff(offsets))
    keys, term_freqs = np.unique(keys, return_counts=True)
    return keys >> doc_bits, keys & ((1 << doc_bits) - 1), term_freqs


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute each term's IDF from its document frequency and the number of documents."""
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


class Bm25Index:
    """Posting lists keyed by token ID. ``idf`` and ``mean_length`` are corpus-wide statistics."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
    ):
        terms, doc_indices, tf = build_postings(ids, offsets)
        length_norms = (_K1 * (1 - _B + _B * np.diff(offsets) / mean_length)).astype(
            np.float32
        )
        tf = tf.astype(np.float32)
        self._texts = doc_indices.astype(np.int64)
        self._weights = idf[terms] * tf * (_K1 + 1) / (tf + length_norms[self._texts])
        self._starts = np.searchsorted(
            terms, np.arange(len(idf) + 1, dtype=terms.dtype)
        ).tolist()
        self._idf, self._size = idf, len(length_norms)

    def telling_terms(self, ids: np.ndarray, top_k: int) -> np.ndarray:
        """Return a document's ``top_k`` terms, ranked by IDF times saturated term frequency."""
        terms, tf = np.unique(ids.astype(np.uint32), return_counts=True)
        weights = self._idf[terms] * tf / (tf + _K1)
        return terms[np.argsort(-weights, kind="stable")[:top_k]]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Score every document for a query of distinct terms, reading only their posting lists."""
        slices = [
            slice(self._starts[term], self._starts[term + 1]) for term in terms.tolist()
        ]
        doc_indices = np.concatenate([self._texts[term_slice] for term_slice in slices])
        weights = np.concatenate([self._weights[term_slice] for term_slice in slices])
        return np.bincount(doc_indices, weights, self._size)
