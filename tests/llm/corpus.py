"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from cabtrail.plans.frames import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc_key text_hash lines words kept node first spans leaks hits score kind value mention"
    " replacements role block topic start shard host verdict component content count"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_words(count, seed):
    """Generate random words with a low chance of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(word_count, seed):
    """Generate a single line of ten-word sentences."""
    words = generate_words(word_count, seed)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, word_count, 10)
    )


def tokenize(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase(text):
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return tokenize(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def documents(spark, rows):
    """Build a DataFrame from (ID, text) pairs, or from plain texts with IDs assigned from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return literal_table(spark, pairs, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' column names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )


def assert_conflicting_columns_preserved(result, replaced=()):
    """Assert that names are unique and conflicting columns not in ``replaced`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_cols = [
        f"`{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"] if name not in replaced
    ]
    assert {
        value for row in result.select(*preserved_cols).collect() for value in row
    } == {"mine"}


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
