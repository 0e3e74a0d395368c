"""Test the memory usage of corpus operators in Python workers. All texts are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabtrail.llm import decontamination, near_duplicates, packing, tokens
from cabtrail.llm.settings import get_tokenizer_path
from cabtrail.llm.words import text_batches
from tests.llm.corpus import documents, generate_text

MB = 1 << 20


@pytest.mark.parametrize("module", [near_duplicates, decontamination, packing])
def test_large_partition_is_fully_processed_in_small_batches(
    spark, monkeypatch, module
):
    row_count, oversized_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def track_batches(batches, *limit):
        for batch in batches:
            row_count.add(len(batch))
            oversized_count.add(batch.nbytes > 5 * MB)
            yield from text_batches([batch], *limit)

    monkeypatch.setattr(module, "text_batches", track_batches)
    docs_df = spark.range(0, 500, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat('international', id, ' '), 1000) AS text"
    )
    benchmark_df = documents(spark, [generate_text(20, 0)]).toDF("item_id", "text")
    operators = {
        near_duplicates: lambda: module.drop_near_duplicates(docs_df),
        decontamination: lambda: module.drop_contaminated(docs_df, benchmark_df),
        packing: lambda: module.pack_with_neighbours(docs_df, get_tokenizer_path()),
    }
    assert operators[module]().select("doc_id").distinct().count() == 500
    assert (row_count.value, oversized_count.value) == (500, 0)


def test_cache_memory_stays_bounded_with_long_words():
    baseline_bytes = pa.total_allocated_bytes()
    cache = tokens._BoundedCache(lambda words: pa.array(words, pa.binary()))
    for batch in range(16):
        words = pa.array([f"{batch}-{n}-{'語' * 1000}" for n in range(1000)])
        assert cache(words) == words.cast(pa.binary())
    assert pa.total_allocated_bytes() - baseline_bytes < 40 * MB


def test_cached_words_are_encoded_only_once():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return pa.array(words, pa.binary())

    cache = tokens._BoundedCache(encode)
    for words in (["b", "a", "b", ""], [], ["c", "a", "", "b"], ["c", "b"]):
        assert cache(pa.array(words, pa.string())) == pa.array(words, pa.binary())
    assert sorted(encoded_words) == ["", "a", "b", "c"]


def test_token_ids_are_correct_with_full_cache_and_hash_collisions(monkeypatch):
    def hash_by_length(strings):
        return np.array([len(string) for string in strings.to_pylist()], np.uint64)

    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5_000)
    monkeypatch.setattr(tokens, "string_hashes", hash_by_length)
    encoder = tokens.TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert encoder._word_by_word
    for text in (generate_text(300, seed) for seed in (1, 2, 1)):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_releases_unused_memory_after_last_batch(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for _ in text_batches([pa.record_batch({"text": ["a", "b"]})] * 2):
        pool.release_unused.assert_not_called()
    pool.release_unused.assert_called_once()
