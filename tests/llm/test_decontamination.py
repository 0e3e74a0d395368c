"""Tests for pigeonhole fuzzy matching against the full edit-distance matrix, on synthetic data."""

import random

from hypothesis import given
from hypothesis import strategies as st

from cabtrail.llm import queries
from cabtrail.llm.decontamination import (
    LeakRules,
    find_closest_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == substring_edit_distance(pattern, text)


def test_finds_exactly_the_matches_within_max_edit_distance(spark, no_broadcasts):
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(5, 22)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 120)) for _ in range(60)]
    result = find_leaks(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, map(" ".join, items)),
        LeakRules(block_chars=250),
    )
    match_count = 0
    for doc_id, row in collect_by_id(result).items():
        best_matches = [
            (n, *substring_edit_distance(item, texts[doc_id]), len(item))
            for n, item in enumerate(items)
        ]
        expected = [
            (n, edits, size, end)
            for n, edits, end, size in best_matches
            if edits <= size // 5
        ]
        assert list(map(tuple, row.leaks)) == expected and row.contaminated == bool(
            expected
        )
        match_count += len(expected)
    assert 100 < match_count < 1000


def test_ignores_formatting_and_enforces_max_edit_distance(spark):
    item = generate_words(20, 1)

    def substitute_words(count):
        return " ".join(
            "x" if i % 4 == 1 and i < 4 * count else word for i, word in enumerate(item)
        )

    texts = [
        ",\n".join(item).upper(),
        substitute_words(4),
        substitute_words(5),
        " ".join(item[:15]),
        "前文今日は天気が良い後文",
    ]
    items = benchmark(spark, [" ".join(item), "今日は天気が良い"])
    rows = collect_by_id(find_leaks(documents(spark, texts), items))
    assert [[leak.edits for leak in rows[n].leaks] for n in range(5)] == [
        [0],
        [4],
        [],
        [],
        [0],
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text(20, 1)
    items = benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "too short")]
    )
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (4, "clean"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, f"{generate_text(150_000, 2)} {item}")])
    )
    result = find_leaks(docs, items)
    assert_conflicting_columns_preserved(result, replaced=["leaks"])
    assert sorted(len(row.leaks) for row in result.collect()) == [0] * 4 + [1] * 4
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(row[:2] for row in clean_docs.collect()) == [*rows[1:4], (4, "clean")]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 8
    assert find_leaks(documents(spark, []), items).collect() == []


def test_query_flags_all_verbatim_leaks_with_few_extra_matches(
    spark, data_dir, stored_texts
):
    items = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    verbatim_ids = {
        n for n, text in stored_texts.items() if any(item in text for item in items)
    }
    rows = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    flagged_ids = {n for n, row in rows.items() if row.contaminated}
    assert rows.keys() == stored_texts.keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
