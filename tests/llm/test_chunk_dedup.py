"""Tests for content-defined chunking and hash-based passage deduplication."""

import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq

from cabtrail.llm import queries
from cabtrail.llm.chunk_dedup import chunk_starts, gear_hashes, remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def split_into_chunks(text):
    data = text.encode()
    starts = chunk_starts(np.frombuffer(data, np.uint8), np.array([0, len(data)]), 16)
    return [data[start:end] for start, end in pairwise([*starts, len(data)])]


def deduplicate_chunks(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        flagged_chunks = []
        for chunk in split_into_chunks(texts[doc_id]):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, key=lambda pair: pair[0])
        ]
        result[doc_id] = b"".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 128
        ).decode()
    return result


def find_duplicate_spans(texts, ngram_size=51):
    """Map document IDs to the byte spans of word n-grams that also occur in a lower-ID document."""
    first_doc_ids, duplicate_spans = {}, {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for (start, _), (_, end) in zip(spans, spans[ngram_size - 1 :]):
            if first_doc_ids.setdefault(data[start:end], doc_id) < doc_id:
                duplicate_spans.setdefault(doc_id, []).append((start, end))
    return duplicate_spans


def test_gear_hash_matches_recurrence():
    data = np.frombuffer(generate_text(100, 1).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for i in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[i : i + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_only_changes_nearby_chunks():
    cjk_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 3000))
    )
    for text in (generate_text(1500, 1), cjk_text):
        before, after = split_into_chunks(text), split_into_chunks(
            f"{text[:1000]}inserted{text[1000:]}"
        )
        assert "".join(chunk.decode() for chunk in before) == text
        assert len(before) > 200 and (Counter(before) - Counter(after)).total() <= 3


def test_removes_duplicate_passage_from_later_documents_at_any_offset(
    spark, no_broadcasts
):
    passage = generate_text(51, 1)
    phrase = generate_text(12, 2)
    texts = {
        n: f"{generate_text(n + 3, 100 + n)} {passage} {generate_text(40, 900 + n)}"
        for n in range(150)
    }
    texts |= {n: f"{phrase}\n{generate_text(80, 10 * n)}" for n in range(150, 170)}
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    assert {n: row.text for n, row in rows.items()} == deduplicate_chunks(texts)
    assert rows[0].text == texts[0] and rows[0].repeated_bytes >= 128
    assert all(rows[n].removed_bytes > len(passage) / 2 for n in range(1, 150))
    assert all(rows[n].repeated_bytes == 0 for n in range(150, 170))
    [(start, end)] = rows[9].removed_spans
    data = texts[9].encode()
    assert (data[:start] + data[end:]).decode() == rows[9].text


def test_removes_short_period_runs_regardless_of_length_and_context(spark):
    patterns = ["ho ", "red fox ", "over the bridge ", "=", "山川"]
    runs = [
        pattern * (size // len(pattern)) for pattern in patterns for size in (900, 700)
    ]
    texts = {
        n: f"{generate_text(20, n)} {run} {generate_text(20, 100 + n)}"
        for n, run in enumerate(runs)
    }
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts.items())))
    assert {n: row.text for n, row in rows.items()} == deduplicate_chunks(texts)
    for n in range(1, len(runs), 2):
        assert rows[n].removed_bytes > len(runs[n].encode()) - 100
        assert rows[n].text.startswith(generate_text(20, n)) and rows[n].text.endswith(
            generate_text(20, 100 + n)
        )
        assert patterns[n // 2] in rows[n - 1].text


def test_query_trims_every_document_with_a_duplicate_51_word_span(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    stored_docs = pq.read_table(f"{sf_dir}/documents.parquet").to_pydict()
    duplicate_spans = find_duplicate_spans(
        dict(zip(stored_docs["doc_id"], stored_docs["text"]))
    )
    rows = collect_by_id(queries.chunk_deduplication(spark, sf_dir).drop("text"))

    def overlaps_removed_span(doc_id, start, end):
        return any(
            span.start < end and start < span.end for span in rows[doc_id].removed_spans
        )

    missed_ids = [
        n
        for n, spans in duplicate_spans.items()
        if not any(overlaps_removed_span(n, *span) for span in spans)
    ]
    assert duplicate_spans and missed_ids == []


def test_handles_edge_case_rows(spark):
    text = generate_text(100, 1)
    long_text = generate_text(100_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (None, text),
        (5, f"{long_text} {long_text}"),
    ]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert_conflicting_columns_preserved(result)
    *other_rows, long_row, null_id_row = sorted(
        (row[:2] for row in result.collect()), key=str
    )
    assert [*other_rows, null_id_row] == [*rows[:4], (4, ""), (None, "")]
    assert long_row[1].startswith(long_text) and len(long_row[1]) < len(long_text) + 200
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_implementation(spark, data_dir, stored_texts):
    rows = collect_by_id(queries.chunk_deduplication(spark, data_dir))
    assert (
        {n: row.text for n, row in rows.items()}
        == deduplicate_chunks(stored_texts)
        != stored_texts
    )
