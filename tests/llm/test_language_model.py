"""Test packed counts, expectation maximisation and model scores against a reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabtrail.llm import queries
from cabtrail.llm.language_model import InterpolatedModel, ModelConfig, fit_mixture
from cabtrail.llm.packed_counts import unique_with_inverse, pack, unpack
from tests.llm.corpus import (
    collect_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)

START, END = " start", " end"


def trigrams(text):
    tokens = [START, START, *tokenize_lowercase(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        ngrams = [
            ngram[skip:]
            for text in texts
            for ngram in trigrams(text)
            for skip in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, trigram, vocab_size):
        """Return estimates for each order with a seen context, and the longest context's count."""
        ngrams = [
            trigram[skip:] for skip in (2, 1, 0) if self.contexts[trigram[skip:-1]]
        ]
        probs = [self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams]
        return [1 / (vocab_size + 1), *probs], (
            self.contexts[ngrams[-1][:-1]] if len(ngrams) > 1 else 1
        )

    def base(self, text):
        counts = [self.grams[ngram[2:]] for ngram in trigrams(text)]
        total = self.contexts[()] + 0.5 * (self.vocabulary + 1)
        score = sum(math.log10((count + 0.5) / total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            self.contexts[()],
            pytest.approx(score),
        )


def generate_markov_texts(count):
    """Yield synthetic texts in which most words are determined by the previous two."""
    rng = random.Random(1)
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(60)):
            words.append(
                sum(words[-2:]) % 12
                if rng.random() < 0.8
                else int(rng.paretovariate(0.5))
            )
        yield " ".join(f"W{word}" for word in words)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)))
def test_unique_with_inverse_handles_keys_differing_only_in_low_bits(keys):
    unique_keys, inverse = unique_with_inverse(np.array(keys, np.uint64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[inverse].tolist() == keys
    )


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.7, 0.1, 0.1], [0.2, 0.8, 0.1], [0.1, 0.1, 0.8]])
    weights = np.array([0.2, 0.3, 0.5])
    assert fit_mixture(components, 1e6 * components @ weights) == pytest.approx(
        weights, abs=1e-4
    )


@pytest.mark.parametrize(
    "shape", [ModelConfig(), ModelConfig(block_bytes=2000, fan_in=4)]
)
def test_weights_and_scores_match_reference_model(spark, shape):
    texts = [*generate_markov_texts(300), None, "", "never SEEN É"]
    model = InterpolatedModel(documents(spark, texts), F.expr("doc_id % 4 <> 2"), shape)
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4 != 2]
    reference = ReferenceLanguageModel(train_texts)
    rows = collect_by_id(model.scores())
    for doc_id, text in enumerate(texts):
        events = (
            reference.estimates(ngram, reference.vocabulary) for ngram in trigrams(text)
        )
        token_probs = [
            np.dot(probs, model.mixture(len(probs) - 1, context_count))
            for probs, context_count in events
        ]
        row = rows[doc_id]
        assert row.score == pytest.approx(
            np.log10(token_probs).sum()
        ) and row.trained == (doc_id % 4 != 2)
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == reference.base(text)
    held_out_rows = [row for row in rows.values() if not row.trained]
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )

    validation_texts = [
        text for text in train_texts if zlib.crc32((text or "").encode()) % 10 == 0
    ]
    retained_reference = ReferenceLanguageModel(
        text for text in train_texts if text not in validation_texts
    )
    buckets = defaultdict(list)
    for ngram in (ngram for text in validation_texts for ngram in trigrams(text)):
        probs, context_count = retained_reference.estimates(ngram, reference.vocabulary)
        buckets[len(probs) - 1, 1 << context_count.bit_length() - 1].append(probs)
    assert len(buckets) > 8
    for bucket, events in buckets.items():
        expected_weights = fit_mixture(np.array(events), np.ones(len(events)))
        assert model.mixture(*bucket) == pytest.approx(expected_weights, abs=0.05)
        assert sum(model.mixture(*bucket)) == pytest.approx(1)


def test_handles_duplicate_ids_null_ids_and_long_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, generate_text(200_000, 1))]
    scores_df = InterpolatedModel(
        with_conflicting_columns(documents(spark, rows)), F.expr("doc_id > 0")
    ).scores()
    actual = sorted(scores_df.collect(), key=lambda row: str(row.doc_id))
    assert [row[:3] for row in actual] == [
        (1, True, 3),
        (1, True, 3),
        (2, True, 200_001),
        (None, False, 3),
    ]
    assert (
        actual[0].score == actual[1].score == actual[3].score < 0
        and actual[0].train_tokens == 200_007
    )


def test_handles_empty_training_set_and_empty_input(spark):
    config = ModelConfig(order=2)
    [row] = (
        InterpolatedModel(documents(spark, ["a b"]), F.lit(False), config)
        .scores()
        .collect()
    )
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert (
        InterpolatedModel(documents(spark, []), F.lit(True), config).scores().collect()
        == []
    )


def test_query_counts_all_stored_training_documents(spark, data_dir, stored_texts):
    held_out_ids = {
        doc_id for doc_id in stored_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in stored_texts.items() if doc_id not in held_out_ids
    )
    rows = collect_by_id(queries.interpolated_model_scores(spark, data_dir))
    assert rows.keys() == stored_texts.keys()
    for doc_id, row in rows.items():
        assert row[1:6] == (
            doc_id in held_out_ids,
            *reference.base(stored_texts[doc_id]),
        )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
