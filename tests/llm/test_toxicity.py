"""Test the fuzzy lexicon, context rules and trained toxicity model. The insults are synthetic."""

import random
import re
from itertools import combinations, pairwise, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cabtrail.llm import abuse_scan, queries
from cabtrail.llm.abuse_scan import AbuseScanner, tokenize_batch
from cabtrail.llm.fuzzy_lexicon import FuzzyLexicon
from cabtrail.llm.toxicity import STARTER_TERMS, learn_toxicity, score_toxicity
from cabtrail.plans.frames import literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def scores(spark, texts, *model):
    rows = collect_by_id(score_toxicity(documents(spark, texts), *model))
    return [rows[doc_id].score for doc_id in range(len(texts))]


def train_toxicity_model(spark, toxic, clean, **limits):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    docs_df = documents(spark, [*toxic, *clean])
    return learn_toxicity(
        docs_df, literal_table(spark, labels, LABELS_SCHEMA), **limits
    )


def generate_shuffled_texts(words, count):
    return [
        " ".join(random.Random(seed).sample(sorted(words), len(words)))
        for seed in range(count)
    ]


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=7), st.integers(0, 2), max_size=12
    ),
    st.lists(st.text("abcd", max_size=8), max_size=20),
)
def test_automaton_matches_brute_force_search(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        distances = [(edit_distance(word, term), term) for term in max_edits]
        matches = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert lexicon.closest(word) == min(matches, default=None)


@settings(deadline=None)
@given(st.lists(st.text("aZ1_ \t\n\x1f\xa0.'*!$-ÉΣİ’中\u0301") | st.text(), max_size=8))
@example(["", " ", "ΟΔΟΣ. 'Σ A.Σ", "İdiot!!", "!st*pid* _a_ it's", "..."])
def test_batch_tokenization_matches_per_text_tokenization(texts):
    tokenized = tokenize_batch(pa.array(texts, pa.string()))
    words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    expected = [re.findall(r"\w+(?:[*@$!]\w+)*", text.lower()) for text in texts]
    assert [words[start:end] for start, end in pairwise(tokenized.offsets)] == expected
    assert len(tokenized.vocabulary) == len(set(words))


def test_fallback_tokenizer_runs_only_on_distinct_mixed_tokens(monkeypatch):
    calls, words_of = [], abuse_scan.words_of
    monkeypatch.setattr(
        abuse_scan, "words_of", lambda text: calls.append(text) or words_of(text)
    )
    texts = pa.array([f"Well, it's day {n}, idiot." for n in range(50)])
    hits = AbuseScanner({"idiot": (1.0, 0.8)}, (), 5).hits(texts)
    assert hits == [[(5, "idiot", "idiot", 0, False, 1.0)]] * 50
    assert calls == ["it's"]


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "''", "‘’", ("\n>", "\n")])
def test_only_hits_inside_quotes_are_flagged_as_quoted(marks):
    text = f"İ idiot {marks[0]}idiot, a idiot{marks[1]} idiot"
    [hits] = AbuseScanner({"idiot": (1.0, 0.8)}, (), 5).hits(pa.array([text]))
    expected = [(1, False), (2, True), (4, True), (5, False)]
    assert [(hit.position, hit.quoted) for hit in hits] == expected


def test_hits_are_independent_of_batching_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(abuse_scan, "_REMEMBERED_WORDS", 4)
    scanner = AbuseScanner({"idiot": (1.0, 0.8)}, (), 5)
    for texts in (
        ["you", "idiot", "", "said idiiot"],
        ["a b", "idiiot"],
        ["idiot", "idiot"],
    ):
        expected = [
            AbuseScanner({"idiot": (1.0, 0.8)}, (), 5).hits(pa.array([text]))[0]
            for text in texts
        ]
        assert scanner.hits(pa.array(texts)) == expected


def test_flags_obfuscated_abuse_but_not_quotes_or_mentions(spark):
    abusive_texts = [
        "What an idiot.",
        "you idiiot",
        "You 1d10t!",
        "such an imb*cile",
        "MOOOOORON",
        "an imbecil",
    ]
    mention_texts = [
        'He wrote "what an idiot" there.',
        "> you moron\nPlease stop.",
        "The word idiot is Greek.",
    ]
    actual = scores(spark, [*abusive_texts, *mention_texts, "A fine day."])
    assert all(score > 0.5 for score in actual[: len(abusive_texts)])
    assert all(actual[-1] < score < 0.5 for score in actual[len(abusive_texts) : -1])


def test_context_cue_applies_only_within_window(spark):
    near_score, far_score, baseline_score = scores(
        spark, ["said a b c d idiot", "said a b c d e idiot", "idiot"]
    )
    assert near_score < far_score == baseline_score


def test_learns_terms_and_benign_lookalikes_ignoring_duplicates(spark):
    rng = random.Random(1)
    common_words = generate_text(60, 0).lower().replace(".", "").split()

    def build_text(*words):
        return " ".join([*rng.sample(common_words, 20), *words])

    rows = [(build_text("grobnik"), 1) for _ in range(15)] + [
        (build_text("grobnik", "bystander"), 1)
    ] * 30
    rows += [(build_text("grobnak"), 0) for _ in range(10)] + [
        (build_text(), 0) for _ in range(100)
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)] + [
        (0, 0),
        (None, 1),
        (50, None),
    ]
    docs_df = documents(spark, [text for text, _ in rows] + [None])
    model = learn_toxicity(
        docs_df, literal_table(spark, [*labels, (len(rows), 0)], LABELS_SCHEMA)
    )
    assert model.terms.keys() == {"grobnik", *STARTER_TERMS} and model.innocent == {
        "grobnak"
    }
    actual = scores(
        spark, ["a grobnik", "a grobnick", "a grobnak", "a bystander"], model
    )
    assert [score > 0.5 for score in actual] == [True, True, False, False]


def test_partially_overlapping_texts_count_as_distinct_examples(spark):
    # Each synthetic insult appears in six texts that share a third of their shingles.
    insults = [f"grobnik{letter * 3}" for letter in "abcdefghijklmnopqrst"]
    texts = [
        f"{generate_text(60, n)} {generate_text(60, 1000 + 10 * n + variant)} {insult}"
        for n, insult in enumerate(insults)
        for variant in range(6)
    ]
    model = train_toxicity_model(
        spark, texts, [generate_text(20, 5000 + n) for n in range(400)]
    )
    weights = {model.terms.get(insult, (0,))[0] for insult in insults}
    assert len(weights) == 1 and min(weights) > 0.9


def test_large_lexicon_is_not_truncated(spark):
    insults = {"".join(letters) for letters in product("bcdfghjkl", repeat=4)}
    model = train_toxicity_model(
        spark,
        generate_shuffled_texts(insults, 5),
        [generate_text(10, n) for n in range(50)],
    )
    assert len(insults) > 5_000 and model.terms.keys() == {*insults, *STARTER_TERMS}


def test_retains_all_benign_lookalikes(spark):
    # Generate every two-letter substitution of a synthetic insult.
    insult = "grobnikastrumpelwatz"
    lookalikes = {
        f"{insult[:i]}{first}{insult[i + 1 : j]}{second}{insult[j + 1 :]}"
        for i, j in combinations(range(len(insult)), 2)
        for first, second in product(ascii_lowercase, repeat=2)
    } - {insult}
    clean = generate_shuffled_texts(lookalikes, 3) + [
        generate_text(10, n) for n in range(50)
    ]
    model = train_toxicity_model(
        spark, [f"{generate_text(10, n)} {insult}" for n in range(8)], clean
    )
    assert len(model.innocent & lookalikes) == len(lookalikes) > 100_000


@pytest.mark.parametrize("bound", ["max_terms", "max_innocent"])
def test_raises_when_model_exceeds_size_limit(spark, bound):
    toxic = [f"{generate_text(10, n)} grobnik snarvel" for n in range(8)]
    clean = [f"grobnak snarval {generate_text(10, n)}" for n in range(50)]
    with pytest.raises(ValueError, match=bound):
        train_toxicity_model(spark, toxic, clean, **{bound: 1})


def test_handles_edge_case_rows_and_empty_labels(spark):
    model = learn_toxicity(
        documents(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "idiot"),
        (3, "idiot"),
        (None, f"{generate_text(150_000, 1)} idiot"),
    ]
    result_df = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    assert_conflicting_columns_preserved(result_df, replaced=["hits", "score"])
    actual = sorted(result_df.collect(), key=lambda row: str(row.doc_id))
    assert [row.score > 0.5 for row in actual] == [False, False, True, True, True]
    assert (
        0 < actual[0].score == actual[1].score
        and actual[4].hits[-1].position == 150_000
    )
    assert score_toxicity(documents(spark, [])).collect() == []


def test_query_predicts_held_out_labels(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    scored_df = queries.fuzzy_toxicity(spark, dataset_dir).filter("held_out")
    rows = scored_df.join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows) > 0
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
