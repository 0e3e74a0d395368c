"""Test line rules, document filtering and base quality metrics. Sample lines are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from cabtrail.llm import queries
from cabtrail.llm.line_cleaning import (
    QualityRules,
    assess_quality,
    first_violated_rule,
    filter_by_quality,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    tokenize,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def assert_metrics(result_df, texts):
    actual = {
        doc_id: [row[name] for name in METRIC_COLUMNS]
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }


def test_first_violated_rule_classifies_each_line(spark):
    expected = {
        "A plain sentence.": None,
        "He said “enough.”": None,
        "Really?!": None,
        "The steps are:": None,
        "これは文です。": None,
        "One sentence ends. The next was cut off in the": None,
        "  \t": None,
        f"{generate_text(40, 1)} Its privacy policy was discussed at length.": None,
        f"{generate_text(20, 2)} Use the | sign to join commands.": None,
        "Home | News | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "[ Back to top ]": "navigation",
        "All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win### big$$$ today.": "punctuation",
    }
    classified_df = documents(spark, expected).select(
        "text", first_violated_rule(F.col("text"))
    )
    assert dict(map(tuple, classified_df.collect())) == expected


def test_drops_document_only_when_removed_share_exceeds_threshold(spark):
    body = " ".join(f"w{number:03d}." for number in range(60))
    texts = [
        f"Home | Shop\n{body}\n\nAll rights reserved.",
        *(f"{body}\n{'x' * n}" for n in (200, 201)),
    ]
    rows = collect_by_id(assess_quality(documents(spark, texts)))
    assert rows[0].clean_text == f"{body}\n"
    assert (
        rows[0].navigation_lines,
        rows[0].boilerplate_lines,
        rows[0].punctuation_lines,
    ) == (1, 1, 0)
    assert rows[1].removed_share == QualityRules().max_removed_share
    assert [rows[doc_id].kept for doc_id in range(3)] == [True, True, False]
    filtered_df = filter_by_quality(documents(spark, texts))
    assert sorted(map(tuple, filtered_df.collect())) == [(0, f"{body}\n"), (1, body)]


def test_metrics_match_reference_for_edge_cases(spark):
    half_repeated = "a b c " * 10 + " ".join(map(str, range(30)))
    texts = [
        None,
        "",
        " \n\r\x0b\x0c\t",
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\ny\nx\n \n \nx\r\n",
        "no\xa0break 😀 <b>#</b>\x1c\x85",
        generate_text(49, 1),
        generate_text(50, 1),
        half_repeated,
        f"{half_repeated} a b c",
        "la " * 150_000,
    ]
    assert_metrics(assess_quality(documents(spark, texts)), dict(enumerate(texts)))


def test_query_matches_reference_metrics_and_quality_labels(
    spark, data_dir, stored_texts
):
    result_df = queries.line_first_cleaning(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert_metrics(result_df, stored_texts)
    labelled_df = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = (
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(map(tuple, pass_rates.collect()))
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    text = generate_text(60, 1)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text), (1, text), (1, text), (2, None)])
    )
    assert_conflicting_columns_preserved(assess_quality(docs_df), replaced=["kept"])
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 3
    assert assess_quality(documents(spark, [])).collect() == []
