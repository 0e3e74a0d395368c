"""Test tokenization, BM25 scoring and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabtrail.llm import queries
from cabtrail.llm.bm25 import Bm25Index, compute_idf
from cabtrail.llm.packing import PackingConfig, pack_with_neighbours
from cabtrail.llm.settings import get_tokenizer_path
from cabtrail.llm.tokens import TextEncoder
from cabtrail.llm.words import sizes_to_offsets
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(segments):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer(name):
    path = Path(get_tokenizer_path()).with_name(name)
    texts = [
        "",
        " \n",
        "It's  12:30,\tisn't it?",
        "a<|endoftext|> b",
        "x\xa0y\x1cz İ ΟΔΟΣ 😀",
        generate_text(500, 1),
    ]
    encoder = TextEncoder(path.read_text(encoding="utf-8"))
    for batch in (texts, texts[::-1], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == token_ids(
            batch, str(path)
        )


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 30, rng.integers(1, 40), np.uint16) for _ in range(50)]
    doc_freqs = np.array([sum(term in text for text in texts) for term in range(32)])
    avg_doc_length = np.mean([len(text) for text in texts])
    offsets = sizes_to_offsets([len(text) for text in texts])
    index = Bm25Index(
        np.concatenate(texts), offsets, compute_idf(doc_freqs, 50), avg_doc_length
    )

    def score_term(term, text):
        term_freq = (text == term).sum()
        idf = math.log(1 + (50 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / avg_doc_length))
        )

    query = np.array([3, 17, 29, 31])
    expected = [sum(score_term(term, text) for term in query) for text in texts]
    assert index.scores(query) == pytest.approx(expected, rel=1e-5)


def test_packs_same_topic_documents_together(spark):
    topics = [
        "sail mast keel deck",
        "oven flour yeast dough",
        "piano violin cello flute",
    ]
    texts = [f"{topics[n % 3]} and the rest" for n in range(36)]
    doc_lengths = {len(ids) + 1 for ids in token_ids(texts)}
    config = PackingConfig(sequence_tokens=4 * max(doc_lengths))
    topics_by_sequence = defaultdict(set)
    for segment in pack_with_neighbours(
        documents(spark, texts), get_tokenizer_path(), config
    ).collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 3)
    assert (
        len(topics_by_sequence) >= 8
        and sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 2
    )


def test_duplicates_share_shard_when_topic_spans_multiple_shards(spark):
    texts = [generate_text(20, n) for n in range(400)]
    config = PackingConfig(sequence_tokens=256, shard_tokens=8_000)
    segments = pack_with_neighbours(
        documents(spark, texts * 2), get_tokenizer_path(), config
    ).collect()
    shard_by_doc = {segment.doc_id: segment.sequence_id >> 24 for segment in segments}
    assert len(set(shard_by_doc.values())) > 4
    assert [
        doc_id
        for doc_id in range(400)
        if shard_by_doc[doc_id] != shard_by_doc[400 + doc_id]
    ] == []


def test_edge_case_packing_is_lossless_balanced_and_partition_independent(spark):
    rows = [
        (0, None),
        (1, ""),
        (None, generate_text(30, 1)),
        (2, generate_text(20_000, 2)),
    ]
    rows += [(doc_id, generate_text(40, 3)) for doc_id in range(3, 400)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = PackingConfig(sequence_tokens=256, shard_tokens=20_000)
    segments = pack_with_neighbours(docs_df, get_tokenizer_path(), config).collect()
    tokens_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        tokens_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    expected = token_ids(text for _, text in rows)
    assert tokens_by_doc == {
        doc_id: [*ids, 2] for (doc_id, _), ids in zip(rows, expected)
    }

    shard_sizes = Counter()
    for segment in segments:
        shard_sizes[segment.sequence_id >> 24] += segment.length
    lengths = sequence_lengths(segments)
    assert max(lengths) == 256 and sum(length < 256 for length in lengths) <= len(
        shard_sizes
    )
    assert (
        len(shard_sizes) > 4 and max(shard_sizes.values()) < 1.4 * config.shard_tokens
    )
    repartitioned_segments = pack_with_neighbours(
        docs_df.repartition(7), get_tokenizer_path(), config
    ).collect()
    assert Counter(repartitioned_segments) == Counter(segments)


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    segments = pack_with_neighbours(
        documents(spark, [(1, "a b")] * 2), get_tokenizer_path()
    ).collect()
    assert [
        (segment.doc_id, segment.offset, segment.length) for segment in segments
    ] == [(1, 0, 3), (1, 3, 3)]
    assert (
        pack_with_neighbours(documents(spark, []), get_tokenizer_path()).collect() == []
    )


def test_query_packs_every_stored_token_once(spark, data_dir, stored_texts):
    tokens_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(stored_texts, token_ids(stored_texts.values()))
    }
    segments = queries.retrieval_packing(spark, data_dir).collect()
    doc_offsets = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids),
        )
        doc_offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : doc_offsets[segment.doc_id]], "<u4")
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    lengths = sequence_lengths(segments)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
