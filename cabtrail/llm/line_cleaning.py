"""Line-level quality filtering: remove non-prose lines, then filter on the fraction removed.

All logic uses row-level built-in expressions, so it needs no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    wrap_input_columns,
    let,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.plans.frames import prevent_filter_pushdown

RULE_NAMES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched only when they make up the whole line.
_MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "skip to main content",
)
# Phrases common in legal footers, consent banners and calls to action.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "lorem ipsum",
    "©",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
_MENU_SEPARATOR_PATTERN = r"\|+| [>›→•·/] "
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]|:\s*$"""
_SYMBOL_RUN_PATTERN = r"[!?#*$%&|<>~^=@]{2,}"
# Allow a single "?!" as emphasis, even on a very short line.
_MAX_TOLERATED_SYMBOLS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules and the document-level filter."""

    max_menu_item_chars: int = 30
    max_boilerplate_chars: int = 160
    max_mark_run_share: float = 0.1
    max_removed_share: float = 0.4
    min_words: int = 50
    max_repeated_percent: int = 50


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def first_violated_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in ``RULE_NAMES`` that a line violates, or null. Blank lines pass.

    * navigation: short items between separators such as ``|``, or a standalone link label.
    * boilerplate: a short line containing a boilerplate phrase. Longer paragraphs are exempt.
    * punctuation: no sentence-ending punctuation, or too many symbol runs such as ``!!``.
    """
    line_length = F.length(line)
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)).cast("long")
    is_menu = (n_separators > 0) & (
        line_length <= (n_separators + 1) * rules.max_menu_item_chars
    )
    is_label = line.rlike(
        rf"(?i)^[\s\p{{Punct}}]*+(?:{'|'.join(_MENU_LABELS)})[\s\p{{Punct}}]*$"
    )
    has_boilerplate = F.lower(line).rlike("|".join(_BOILERPLATE_PHRASES))
    max_symbols = F.greatest(
        line_length * rules.max_mark_run_share, F.lit(_MAX_TOLERATED_SYMBOLS)
    )
    is_noisy = line_length - _length_without(line, _SYMBOL_RUN_PATTERN) > max_symbols
    return (
        F.when(~line.rlike(r"\S"), F.lit(None))
        .when(is_menu | is_label, "navigation")
        .when(
            (line_length <= rules.max_boilerplate_chars) & has_boilerplate,
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements with a duplicate key. Sorting makes duplicates adjacent."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + step)) for step in (-1, 1)
            )
            return key(value).isin(prev_key, next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), select_duplicates)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as integers, with a hash in the high bits and the position in the low bits.
    Only those with matching hashes are compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda x: x["words"]
    )
    positions = F.flatten(
        F.transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _compute_word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("all"),
        F.length(F.concat_ws("", words)).alias("chars"),
        _count_words_in_repeated_windows(words).alias("repeated"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_violated_rule(line, rules).alias("rule")
        )

    def count_violations(rule: str) -> Column:
        return F.size(F.filter("lines", lambda line: line["rule"] == rule)).cast("long")

    text = F.col("text")
    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())["text"]
    non_blank_lines = F.filter(F.col("lines.text"), lambda line: line.rlike(r"\S"))
    removed_chars = F.aggregate(
        F.filter("lines", lambda line: line["rule"].isNotNull()),
        F.lit(0).cast("long"),
        lambda total, line: total + _length_without(line["text"], r"\s+"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    return (
        wrap_input_columns(docs, null_to_empty("text"))
        .withColumn("lines", F.transform(F.split(text, "\n"), classify_line))
        .withColumn(
            "words",
            let(F.regexp_extract_all(text, F.lit(r"\S+"), 0), _compute_word_stats),
        )
        .withColumns(
            {
                "n_words": F.col("words.all").cast("long"),
                "word_chars": F.col("words.chars").cast("long"),
                "n_symbols": F.length(text) - _length_without(text, "[#*$%&|<>]+"),
                "n_dup_lines": let(non_blank_lines, _count_duplicates).cast("long"),
                "n_repeat_words": F.col("words.repeated").cast("long"),
                "clean_text": F.concat_ws("\n", valid_lines),
                **{f"{rule}_lines": count_violations(rule) for rule in RULE_NAMES},
            }
        )
        .withColumn("removed_share", removed_chars / F.greatest("word_chars", F.lit(1)))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("removed_share") <= rules.max_removed_share),
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    Words are delimited by spaces, tabs and ASCII line breaks. These metrics use the original text:

    * ``n_words``, ``word_chars`` and ``n_symbols`` (the number of ``#*$%&|<>`` characters);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by trigrams that occur more than once;
    * ``base_failed``: whether there are too few words or too many repeated words.

    ``clean_text`` excludes the lines flagged by :func:`first_violated_rule`, which are counted in
    ``<rule>_lines``. ``removed_share`` is their fraction of ``word_chars``. A document is kept if
    it passes the base check and ``removed_share`` is at most ``max_removed_share``.

    Null text is treated as empty: all metrics are 0 and it is not kept. Text is never truncated.
    Rows are evaluated independently, so ids may be null or duplicated. Empty input returns an empty
    result. Other columns pass through unless an output column of the same name overwrites them.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_cols = [
        *(f"{rule}_lines" for rule in RULE_NAMES),
        "removed_share",
        "clean_text",
    ]
    return restore_input_columns(
        _compute_quality_metrics(docs, rules),
        *metric_cols,
        "base_failed",
        "kept",
        *cleaning_cols,
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, with ``text`` cleaned."""
    assessed = prevent_filter_pushdown(
        _compute_quality_metrics(docs, rules).select("row", "kept", "clean_text")
    )
    return restore_input_columns(assessed.filter("kept"), text=F.col("clean_text"))
