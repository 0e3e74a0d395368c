"""Pseudonymize PII with keyed, format-preserving surrogates.

Each entity maps to one surrogate across the corpus, regardless of formatting, and distinct entities
map to distinct surrogates. Only built-in expressions, joins and aggregations are used, so no Python
runs on the executors. Surrogate assignment shuffles only the mentions.
"""

import hashlib
import hmac
import itertools
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    IDENTITY_COLUMNS,
    wrap_input_columns,
    build_identity_columns,
    let,
    restore_input_columns,
)
from cabtrail.llm.entities import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    classify_mention,
    mention_pattern,
    extract_mention_prefix,
    normalize_mention_value,
)
from cabtrail.plans.joins import USE_COUNT, join_counted, stage_lookup_table
from cabtrail.plans.scratch import stage, stage_with_metrics

_CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
_GREEK = "αβγδεζηθικλμνξοπρστυφχψω"
# Consonants, vowels and masculine suffixes used to generate family names, by script.
_FAMILY_PARTS = {
    "Latin": (
        "bcdfghklmnprstvw",
        "aeiou",
        ("den", "ley", "man", "rd", "rt", "son", "ton"),
    ),
    "Cyrillic": (
        "бвгдзклмнпрстфш",
        "аеиоу",
        ("ков", "лев", "мин", "нов", "ров", "тин"),
    ),
    "Greek": ("βγδζκλμνπρστφχ", "αειο", ("δάκης", "λίδης", "νάκης", "τίδης")),
}
# After this many collisions, treat the format as exhausted and generate longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def _seeded_int(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(upper_bound)).cast("int")


def _seeded_choice(
    choices: Sequence[str], seed: Column, position: Column | int
) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _seeded_int(seed, position, len(choices))
    ]


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _randomize_chars(
    value: Column, seed: Column, letters: str = string.ascii_lowercase
) -> Column:
    """Randomize every digit and letter, preserving case, script and punctuation."""

    def randomize_char(char: Column, position: Column) -> Column:
        return (
            F.when(char.rlike(r"\p{N}"), _seeded_choice(string.digits, seed, position))
            .when(~char.rlike(r"\p{L}"), char)
            .when(
                char.rlike(r"\p{IsCyrillic}"), _seeded_choice(_CYRILLIC, seed, position)
            )
            .when(char.rlike(r"\p{IsGreek}"), _seeded_choice(_GREEK, seed, position))
            .when(
                char.rlike(r"\p{Lu}"), _seeded_choice(letters.upper(), seed, position)
            )
            .otherwise(_seeded_choice(letters, seed, position))
        )

    return F.concat_ws("", F.transform(_split_chars(value), randomize_char))


def _append_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(F.reverse(_split_chars(digits)), apply_luhn_weight)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_ip_address(value: Column, seed: Column, in_format: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        width_index = F.length(original) - 1
        low = F.lit([0, 10, 100])[width_index]
        count = F.lit([10, 90, 156])[width_index]
        octet = (
            low + _seeded_int(seed, position, count)
            if in_format
            else _seeded_int(seed, position, 256)
        )
        return octet.cast("string")

    return F.concat_ws(".", F.transform(F.split(value, r"\."), generate_octet))


def _generate_family_name(value: Column, seed: Column, num_syllables: int) -> Column:
    def generate_name(script: str) -> Column:
        consonants, vowels, suffixes = _FAMILY_PARTS[script]
        syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
        stem = [
            _seeded_choice(syllables, seed, position)
            for position in range(num_syllables)
        ]
        return F.initcap(F.concat(*stem, _seeded_choice(suffixes, seed, num_syllables)))

    return (
        F.when(value.rlike(r"^\p{IsCyrillic}"), generate_name("Cyrillic"))
        .when(value.rlike(r"^\p{IsGreek}"), generate_name("Greek"))
        .otherwise(generate_name("Latin"))
    )


def _generate_given_name(value: Column, key: str) -> Column:
    """Map a given name to the next in a keyed cycle of names with the same script and gender.

    The mapping is one-to-one, and no name maps to itself.
    """
    originals, surrogates = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        originals, surrogates = originals + cycle, surrogates + cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        *(
            F.split(F.lit(" ".join(name_list)), " ")
            for name_list in (originals, surrogates)
        )
    )[value]


def _add_candidate_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate``, which depends only on the key, the entity and the attempt."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    attempt_key = F.lit(hashlib.sha256(f"{attempt} {key}".encode()).hexdigest())
    inner_hash = F.sha2(F.concat_ws(" ", attempt_key, kind, value), 256)
    pad_length = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    template = F.concat(F.lit("0" * pad_length), value)
    randomized = F.col("plain")
    card_payload = F.concat(
        F.substring(value, 1, 1), F.substring(randomized, 3, F.length(randomized))
    )
    tld = F.substring_index(value, ".", -1)
    is_hex_secret = (kind == "secret") & value.rlike(r"^[\p{XDigit}-]+$")
    surrogate = (
        F.when(kind == "given", _generate_given_name(value, key))
        .when(kind == "family", _generate_family_name(value, seed, 2 + attempt // 2))
        .when(
            kind == "ipv4", _generate_ip_address(value, seed, in_format=not pad_length)
        )
        .when(kind == "card", let(card_payload, _append_luhn_digit))
        .when(kind == "email", F.concat(F.regexp_extract(randomized, r"^.*\.", 0), tld))
        .when(is_hex_secret, _randomize_chars(template, seed, "abcdef"))
        .otherwise(randomized)
    )
    return (
        entities.withColumn("seed", F.sha2(F.concat(attempt_key, inner_hash), 256))
        .withColumn("plain", _randomize_chars(template, seed))
        .select(*entities.columns, surrogate.alias("surrogate"))
    )


def _assign_unique_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a unique surrogate that does not collide with a real value.

    Collisions are retried. When entities share a candidate, the one with the lowest value keeps it.
    """
    join_keys = ["kind", "surrogate"]
    reserved = entities.filter("kind <> 'given'").select(
        "kind", F.col("value").alias("surrogate")
    )
    is_first = F.row_number().over(Window.partitionBy(*join_keys).orderBy("value")) == 1
    pending, assigned = entities, []
    for attempt in itertools.count():
        candidates = _add_candidate_surrogates(pending, key, attempt).join(
            reserved.withColumn("taken", F.lit(True)), join_keys, "left"
        )
        candidates, metrics = stage_with_metrics(
            candidates.withColumn("free", is_first & F.isnull("taken")),
            collided="count_if(NOT free)",
        )
        assigned.append(candidates.filter("free").drop("taken", "free"))
        if not metrics["collided"]:
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select(*join_keys))
        pending = candidates.filter("NOT free").select(*entities.columns)


def _match_mention_format(
    body: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate to match the mention's separators, case and grammatical gender."""

    def count_digits(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\d"))

    def replace_digit(char: Column, position: Column) -> Column:
        digit = F.substring(
            surrogate, count_digits(F.substring(body, 1, position + 1)), 1
        )
        return F.when(char.rlike(r"\d"), digit).otherwise(char)

    def match_case(char: Column, position: Column) -> Column:
        return F.when(
            F.substring(body, position + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    extra_digits = F.substring(surrogate, count_digits(body) + 1, F.length(surrogate))
    formatted_number = F.concat_ws(
        "", F.transform(_split_chars(body), replace_digit), extra_digits
    )
    feminine_form = F.regexp_replace(
        F.regexp_replace(surrogate, "([вн])$", "$1а"), "ς$", ""
    )
    return (
        F.when(kind.isin(*NUMBER_KINDS), formatted_number)
        .when(
            kind == "email",
            F.concat_ws("", F.transform(_split_chars(surrogate), match_case)),
        )
        .when((kind == "family") & (body != value), feminine_form)
        .otherwise(surrogate)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    mention = F.col("mention")
    kind = F.col("kind")
    matches = F.regexp_extract_all(text, mention_pattern(text), 0)
    return (
        docs.select(*build_identity_columns(), "text")
        .select(*IDENTITY_COLUMNS, F.posexplode(matches).alias("place", "mention"))
        .withColumn("kind", classify_mention(mention))
        .withColumn("prefix", extract_mention_prefix(mention, kind))
        .withColumn(
            "body", F.substring(mention, F.length("prefix") + 1, F.length(mention))
        )
        .withColumn("value", normalize_mention_value(F.col("body"), kind))
        .drop("mention")
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the mention count as ``n_replaced``.

    Email addresses, secrets, card, social security and phone numbers and IPv4 addresses keep their
    length, separators, case and script. Cards keep their first digit and pass the Luhn check. Names
    keep their script and gender. Except for given names, which are permuted, no surrogate equals a
    real value found anywhere in the corpus. If a format runs out of unused values, the surrogate
    is lengthened to preserve uniqueness.

    The result is deterministic for a given ``key`` and corpus. Keep the key secret, since it can be
    used to verify guesses of the original values. The scratch directory contains the original
    values and must also be secured.

    Null and empty texts, and texts without mentions, are returned unchanged. Texts are scanned in
    full regardless of length. IDs may be null or duplicated, duplicate rows get the same result,
    and empty input produces empty output. Other columns pass through, but output columns overwrite
    input columns of the same name.
    """
    mentions = stage(_extract_mentions(docs))
    entities = stage(
        mentions.groupBy("kind", "value").agg(F.count("*").alias(USE_COUNT))
    )
    formatted_surrogate = _match_mention_format(
        *map(F.col, ["body", "kind", "value", "surrogate"])
    )
    replacement = F.struct(
        "place", F.concat("prefix", formatted_surrogate).alias("text")
    )
    replacements = (
        join_counted(
            mentions,
            _assign_unique_surrogates(entities, key),
            ["kind", "value"],
            [*IDENTITY_COLUMNS, "place"],
        )
        .select(*IDENTITY_COLUMNS, replacement.alias("replacement"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set("replacement"))["text"].alias("replacements"))
    )
    text = F.col("row.text")
    count = F.array_size("replacements")
    rewritten_segments = F.zip_with(
        F.split(text, mention_pattern(text)),
        "replacements",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    return restore_input_columns(
        wrap_input_columns(docs, *build_identity_columns()).join(
            stage_lookup_table(replacements, count), IDENTITY_COLUMNS, "left"
        ),
        text=F.when(count > 0, F.concat_ws("", rewritten_segments)).otherwise(text),
        n_replaced=F.coalesce(count, F.lit(0)).cast("long"),
    )
