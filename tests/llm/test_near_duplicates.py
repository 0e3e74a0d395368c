"""Test circulant MinHash and near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np

from cabtrail.llm import queries
from cabtrail.llm.minhash import CirculantMinHash, choose_rows_per_band
from cabtrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import find_duplicate_groups
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def assert_groups(result_df, texts, shingle_size, threshold_percent):
    rows = collect_by_id(result_df)
    expected = find_duplicate_groups(texts, shingle_size, threshold_percent)
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows.items()
    } == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows.values())
    return rows


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(bands=256, rows=4, seed=1)
    hashes = np.random.default_rng(2).integers(0, 2**64, 4000, np.uint64)
    for overlap in (0, 1000, 1800, 2000):
        left = hashes[:2000]
        right = hashes[2000 - overlap : 4000 - overlap]
        agreement = (minhash.signature(left) == minhash.signature(right)).mean()
        assert abs(agreement - overlap / (4000 - overlap)) < 0.05


def test_chooses_max_rows_per_band_within_false_negative_rate():
    assert [
        choose_rows_per_band(192, similarity, 1e-4) for similarity in (0.8, 0.85, 1)
    ] == [6, 7, 192]


def test_groups_sparse_clusters_and_chains_exactly_across_small_tiles(
    spark, no_broadcasts
):
    rng = random.Random(4)

    def mutate_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [mutate_words(generate_words(60, 1), rng.randint(1, 3)) for _ in range(250)]
    chain_words = generate_words(80, 2)
    for _ in range(40):
        texts.append(chain_words := mutate_words(chain_words, 2))
    texts += [generate_words(30, 3)] * 250
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    config = SimilarityConfig(shingle_words=3, percent=85, tile_shingles=15_000)
    rows = assert_groups(
        find_near_duplicate_groups(documents(spark, texts.items()), config),
        texts,
        3,
        85,
    )
    assert len({row.component_id for row in rows.values() if row.group_size > 1}) > 5


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = generate_words(22, 1)
    long_text = generate_text(120_000, 2)
    other_words = generate_words(22, 3)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "one two",
        "ONE  TWO",
        "two one",
        "É",
        "é",
    ]
    texts += [
        " ".join(part) for part in (words, words[:19], other_words, other_words[:18])
    ]
    texts = dict(enumerate([*texts, long_text, f"{long_text} More."]))
    config = SimilarityConfig(shingle_words=3, percent=85)
    rows = assert_groups(
        find_near_duplicate_groups(documents(spark, texts.items()), config),
        texts,
        3,
        85,
    )
    assert [doc_id for doc_id, row in sorted(rows.items()) if not row.kept] == [
        5,
        7,
        12,
        16,
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} More."),
        (7, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    expected = [(5, text_a), (7, text_b), (8, None), (9, None), (None, text_c)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_groups(spark, data_dir, stored_texts):
    rows = assert_groups(queries.near_duplicates(spark, data_dir), stored_texts, 3, 85)
    assert not all(row.kept for row in rows.values())
