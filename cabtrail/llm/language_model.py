"""Document scoring using an n-gram model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the maximum-likelihood estimates of every order with a uniform
distribution. The weights depend on a *bucket*: the length and frequency of the longest context seen
in training. To fit them, a subset of the training documents is held out ("deleted") from the counts,
and expectation maximisation finds the weights that maximise the held-out likelihood.

The model is as large as the corpus and is never collected or pruned. Documents are stored in
blocks, and each block looks up corpus-wide counts for its own n-grams only.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import null_to_empty
from cabtrail.llm.packed_counts import (
    compute_corpus_totals,
    unique_with_inverse,
    concat_totals,
    pack,
    unpack,
)
from cabtrail.llm.words import (
    ngram_hashes,
    sizes_to_offsets,
    lag_within_text,
    split_words,
    text_batches,
)
from cabtrail.plans.joins import stage_lookup_table
from cabtrail.plans.scratch import releasing_shuffles, stage
from cabtrail.plans.workers import shipped

# All documents in a block share one role: scoring only, always counted, or held out during tuning.
_SCORED, _RETAINED, _DELETED = range(3)
_END_HASH = np.uint64(1)
_BLOCK_SCHEMA = (
    "role long, n_tokens long, doc_ids array<long>,"
    " lengths binary, vocabulary binary, tokens binary"
)
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
# Context counts are bucketed by log2, giving 64 buckets for a 64-bit count.
_OCTAVES = 64
# Held-out tokens are grouped by each estimate's log2 ratio to the largest, quantised to steps of 1/4.
_STEPS_PER_OCTAVE, _IMPOSSIBLE = 4, 255
_MAX_ORDER = 5
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class ModelConfig:
    """N-gram model settings. One in ``deleted_one_in`` training texts is held out for tuning.

    ``block_bytes`` is the text size per block, and ``fan_in`` is the number of blocks merged at
    once. Both limit task memory, and neither affects the result.
    """

    order: int = 3
    deleted_one_in: int = 10
    block_bytes: int = 5 << 20
    fan_in: int = 512


class _TrainingStats(NamedTuple):
    tokens: int
    deleted_tokens: int
    vocabulary: int


def _block(role: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    vocabulary = np.append(words.vocabulary_hashes(), _END_HASH)
    tokens = np.insert(words.ids, words.offsets[1:], len(vocabulary) - 1)
    return pa.record_batch(
        {
            "role": [role],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [pack(np.diff(words.offsets) + 1)],
            "vocabulary": [vocabulary.tobytes()],
            "tokens": [pack(tokens)],
        }
    )


def _blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in (_SCORED, _RETAINED, _DELETED):
            for sub_batch in text_batches(
                [batch.filter(pc.equal(batch["role"], role))], block_bytes
            ):
                yield _block(role, sub_batch)


def _decode_token_hashes(block: dict) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = np.frombuffer(block["vocabulary"], np.uint64)
    return vocabulary[unpack(block["tokens"])], sizes_to_offsets(
        unpack(block["lengths"])
    )


def _build_count_table(n: int, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram hashes with their training and held-out counts."""
    keys, counts = np.unique(
        ngram_hashes(*_decode_token_hashes(block), n), return_counts=True
    )
    return keys, np.outer([block["role"] != _SCORED, block["role"] == _DELETED], counts)


def _iter_ngram_indices(block: dict, order: int) -> Iterator[np.ndarray]:
    """For each order from 1, yield the count table index of the n-gram ending at each token."""
    _, unigram_indices = unique_with_inverse(
        np.frombuffer(block["vocabulary"], np.uint64)
    )
    yield unigram_indices[unpack(block["tokens"])]
    hashes, offsets = _decode_token_hashes(block)
    for n in range(2, order + 1):
        yield unique_with_inverse(ngram_hashes(hashes, offsets, n))[1]


class _CountedBlock:
    """A block with the training counts of the n-grams of every order ending at each token."""

    def __init__(
        self, row: pa.Table, totals: pa.Table, order: int, without_deleted: bool
    ):
        [self.row] = row.to_pylist()
        self.offsets = sizes_to_offsets(unpack(self.row["lengths"]))
        self.counts = []
        for n, indices in enumerate(_iter_ngram_indices(self.row, order), 1):
            train_counts, held_out_counts = concat_totals(
                totals.filter(pc.field("n") == n), 2
            )
            self.counts.append(
                (train_counts - held_out_counts if without_deleted else train_counts)[
                    indices
                ]
            )

    def estimates(
        self, num_tokens: int, vocab_size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and probability estimates, from uniform to highest order."""
        unigrams = self.counts[0]
        estimates = [
            np.full(len(unigrams), 1 / (vocab_size + 1)),
            unigrams / max(num_tokens, 1),
        ]
        buckets = np.full(len(unigrams), _OCTAVES if num_tokens else 0)
        for n, (prev_counts, counts) in enumerate(zip(self.counts, self.counts[1:]), 2):
            # Use the preceding (n-1)-gram's count, or the end-token count at the start of a text.
            contexts = lag_within_text(
                prev_counts.astype(np.float64), self.offsets, unigrams[-1]
            )
            estimates.append(counts / np.maximum(contexts, 1))
            buckets = np.where(
                contexts > 0, n * _OCTAVES + np.frexp(contexts)[1] - 1, buckets
            )
        return buckets, estimates

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def _count_held_out_events(
    order: int, stats: _TrainingStats, row: pa.Table, totals: pa.Table
) -> pa.Table:
    """Count a held-out block's tokens by ``event``: a bucket packed with one byte per estimate."""
    block = _CountedBlock(row, totals, order, without_deleted=True)
    events, estimates = block.estimates(
        stats.tokens - stats.deleted_tokens, stats.vocabulary
    )
    max_estimate = reduce(np.maximum, estimates)
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            steps = np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate / max_estimate))
        events = events << 8 | np.minimum(steps, _IMPOSSIBLE).astype(np.int64)
    return pa.table(list(np.unique(events, return_counts=True)), ["event", "count"])


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood mixture weights by EM, given one row of ``estimates`` per event.

    A pseudocount of one is split evenly across the components so that no weight is zero.
    """
    num_components = estimates.shape[1]
    weights = np.full(num_components, 1 / num_components)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates)
        weights, prev_weights = (expected_counts + 1 / num_components) / (
            counts.sum() + 1
        ), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_bucket(order: int, event_counts: pa.Table) -> pa.Table:
    event_counts = event_counts.sort_by("event")
    bucket = event_counts["bucket"][0].as_py()
    shifts = 8 * (order - np.arange(bucket // _OCTAVES + 1))
    steps = event_counts["event"].to_numpy()[:, None] >> shifts & 0xFF
    estimates = np.where(steps < _IMPOSSIBLE, np.exp2(-steps / _STEPS_PER_OCTAVE), 0)
    weights = fit_mixture(estimates, event_counts["count"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _build_weight_table(
    order: int, fitted_weights: dict[int, list[float]]
) -> np.ndarray:
    """Build the weight table. Empty buckets use the nearest fitted bucket of the same order."""
    table = np.zeros(((order + 1) * _OCTAVES, order + 1))
    for bucket in range(len(table)):
        n = bucket // _OCTAVES
        same_order_buckets = sorted(
            other for other in fitted_weights if other // _OCTAVES == n
        )
        nearest = min(
            same_order_buckets, key=lambda other: abs(other - bucket), default=None
        )
        table[bucket, : n + 1] = fitted_weights.get(nearest, 1 / (n + 1))
    return table


def _score_block(
    weights: np.ndarray, stats: _TrainingStats, row: pa.Table, totals: pa.Table
) -> pa.Table:
    block = _CountedBlock(row, totals, weights.shape[1] - 1, without_deleted=False)
    buckets, estimates = block.estimates(stats.tokens, stats.vocabulary)
    probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    smoothed_total = stats.tokens + (stats.vocabulary + 1) / 2
    baseline_probs = (block.counts[0] + np.float64(0.5)) / smoothed_total
    return pa.table(
        {
            "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
            "trained": np.full(len(block.offsets) - 1, block.row["role"] != _SCORED),
            "n_tokens": np.diff(block.offsets),
            "n_known": block.per_document((block.counts[0] > 0).astype(np.int64)),
            "base_score": block.per_document(np.log10(baseline_probs)),
            "score": block.per_document(np.log10(probs)),
        }
    )


def _vocabulary_size(blocks: DataFrame) -> int:
    def explode_vocabulary(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes in batch["vocabulary"]:
                yield pa.record_batch({"word": np.frombuffer(hashes.as_py(), np.int64)})

    train_vocab = blocks.filter(F.col("role") != _SCORED).select("vocabulary")
    return (
        train_vocab.mapInArrow(shipped(explode_vocabulary), "word long")
        .distinct()
        .count()
    )


class InterpolatedModel:
    """Interpolated n-gram model that trains on rows where ``train`` is true and scores all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Words
    and n-grams are identified by 64-bit hashes. All out-of-vocabulary words share one class.

    A null or empty text yields only the end token, and long texts are never truncated. A null
    ``train`` is treated as false. Duplicate rows are each counted and scored, and identical training
    texts fall on the same side of the held-out split. Ids may be null. With no training data, every
    token has probability 1. Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self, docs: DataFrame, train: Column, config: ModelConfig = ModelConfig()
    ):
        if not 1 <= config.order <= _MAX_ORDER:
            raise ValueError(f"the order must lie between 1 and {_MAX_ORDER}")
        self._order = config.order
        is_held_out = (
            F.pmod(F.crc32(null_to_empty("text")), F.lit(config.deleted_one_in)) == 0
        )
        role = (
            F.when(train & is_held_out, _DELETED)
            .when(train, _RETAINED)
            .otherwise(_SCORED)
        )
        texts = docs.select(
            F.col("doc_id").cast("long"), role.alias("role"), null_to_empty("text")
        )
        blocks = texts.mapInArrow(
            shipped(partial(_blocks, config.block_bytes)), _BLOCK_SCHEMA
        )
        with releasing_shuffles(docs.sparkSession):
            self._blocks = stage(
                blocks.withColumn("block", F.monotonically_increasing_id())
            )
            self._training = self._measure_training()
            self._answers = self._count_ngrams(config.fan_in)
            self._weights = self._tune()

    def _measure_training(self) -> _TrainingStats:
        tokens_by_role = dict(
            map(tuple, self._blocks.groupBy("role").sum("n_tokens").collect())
        )
        retained, held_out = (
            tokens_by_role.get(role, 0) for role in (_RETAINED, _DELETED)
        )
        return _TrainingStats(
            retained + held_out, held_out, _vocabulary_size(self._blocks)
        )

    def _count_ngrams(self, fan_in: int) -> DataFrame:
        """Count one order at a time, highest first, so only one order's shuffle is on disk."""
        blocks = self._blocks.drop("doc_ids")
        num_blocks = self._blocks.count()
        totals_by_order = [
            compute_corpus_totals(
                blocks, partial(_build_count_table, n), num_blocks, fan_in
            ).withColumn("n", F.lit(n))
            for n in range(self._order, 0, -1)
        ]
        return reduce(DataFrame.union, totals_by_order)

    def _tune(self) -> np.ndarray:
        order, stats = self._order, self._training

        def count_events(block: pa.Table, totals: pa.Table) -> pa.Table:
            return _count_held_out_events(order, stats, block, totals)

        def fit_weights(event_counts: pa.Table) -> pa.Table:
            return _fit_bucket(order, event_counts)

        blocks = self._blocks.filter(F.col("role") == _DELETED)
        totals = self._answers.join(
            stage_lookup_table(blocks.select("block")), "block", "left_semi"
        )
        cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
        events = cogrouped.applyInArrow(shipped(count_events), "event long, count long")
        events = events.groupBy("event").agg(F.sum("count").alias("count"))
        bucketed_events = events.withColumn(
            "bucket", F.shiftright("event", 8 * (order + 1))
        )
        fitted_weights = bucketed_events.groupBy("bucket").applyInArrow(
            shipped(fit_weights), "bucket long, weights array<double>"
        )
        return _build_weight_table(order, dict(map(tuple, fitted_weights.collect())))

    def mixture(self, n: int, context_count: int = 1) -> list[float]:
        """Return the weights, uniform first, when the longest seen context has ``n - 1`` tokens."""
        return self._weights[
            n * _OCTAVES + context_count.bit_length() - 1, : n + 1
        ].tolist()

    def scores(self) -> DataFrame:
        """Return one row per document with ``score``, its log10 probability under the model.

        ``trained`` flags training documents. ``n_known`` is how many of the document's ``n_tokens``
        are in the vocabulary, and ``train_tokens`` is the total training token count. ``base_score``
        is a baseline: the log10 probability under a unigram model with add-0.5 smoothing.
        """
        weights, stats = self._weights, self._training

        def score_documents(block: pa.Table, totals: pa.Table) -> pa.Table:
            return _score_block(weights, stats, block, totals)

        cogrouped = self._blocks.groupBy("block").cogroup(
            self._answers.groupBy("block")
        )
        doc_scores = cogrouped.applyInArrow(shipped(score_documents), _SCORE_SCHEMA)
        return doc_scores.withColumn("train_tokens", F.lit(stats.tokens).cast("long"))
