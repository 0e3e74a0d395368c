"""Test PII detection and surrogate replacement. All names, numbers and credentials are fake."""

import re

from cabtrail.llm import queries
from cabtrail.llm.entities import GIVEN_NAMES
from cabtrail.llm.surrogates import replace_personal_data
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

KEY = "made-up key"


def apply_surrogates(spark, texts, key=KEY):
    rows = collect_by_id(replace_personal_data(documents(spark, texts), key))
    return [rows[doc_id].text for doc_id in range(len(texts))]


def shape(text):
    for pattern, placeholder in (
        ("[0-9]", "0"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(sum(divmod(product, 10)) for product in weighted_digits) % 10 == 0


def test_surrogates_preserve_format_and_coreference_and_depend_on_key(spark):
    # Each case is (prefix to preserve, value to replace).
    cases = [
        ("", "Jo.Doe7@mail.example.com"),
        ("", "JO.DOE7@MAIL.EXAMPLE.COM"),
        ("+1 ", "(415) 555-0134"),
        ("", "415.555.0134"),
        ("", "4111 1111 1111 1111"),
        ("", "4111111111111111"),
        ("", "203.0.113.57"),
        ("", "078-05-1120"),
        ("+49 ", "30 5550 1234"),
        ("", "иван@example.org"),
        ('token = "', '00ff00ff00ff00ff00ff"'),
        ("AKIA", "MADEUPMADEUP1234"),
        ("password: ", "madeUp4tests"),
    ]
    texts = [prefix + secret for prefix, secret in cases]
    masked = apply_surrogates(spark, texts)
    for (prefix, secret), original, text in zip(cases, texts, masked):
        assert (
            text.startswith(prefix)
            and secret not in text
            and shape(text) == shape(original)
        )
    assert masked[0].upper() == masked[1] and masked[0].endswith(".com")
    assert extract_digits(masked[2])[1:] == extract_digits(masked[3])
    assert (
        extract_digits(masked[4]) == masked[5]
        and masked[5][0] == "4"
        and passes_luhn(masked[5])
    )
    assert all(int(octet) < 256 for octet in masked[6].split("."))
    assert re.fullmatch('token = "[0-9a-f]+"', masked[10])
    assert apply_surrogates(spark, texts[::-1]) == masked[::-1]
    assert not set(apply_surrogates(spark, texts, "another made-up key")) & set(masked)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Mr. Quill and John O'Hare. Later Mary thanked O'Hare. Quillon stayed.",
        "Dr. Quill",
        "Иван Петров и Анна Петрова",
        "Νίκος Παππάς",
    ]
    english, titled_name, russian, greek = apply_surrogates(spark, texts)
    female_name, surname, _, male_name, other_surname = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\2) and (\w+) (\w+)\. Later \1 thanked \5\. Quillon stayed\.",
        english,
    ).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert (
        titled_name == f"Dr. {surname}" and len({surname, other_surname, "Quill"}) == 3
    )
    male_name, surname, female_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+) и (\w+) \2а", russian
    ).groups()
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"]
        and female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert surname != "Петров"
    assert greek.split()[0] in GIVEN_NAMES["Greek", "male"] and greek.endswith("ης")


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(
    spark, no_broadcasts
):
    originals = [".".join(f"{number:04d}") for number in range(0, 10_000, 4)]
    masked = apply_surrogates(spark, originals + originals[:1] * 300)
    assert len(set(masked)) == len(originals) and not set(masked) & set(originals)
    assert set(masked[len(originals) :]) == {masked[0]}
    assert sum(shape(text) == "0.0.0.0" for text in masked) > 0.95 * len(masked)


def test_preserves_non_pii_text_and_handles_edge_case_rows(spark):
    non_pii_text = "In 2023-10-16 at 12:30, version 1.2.3.4.5 cost 1,299.00."
    non_pii_text += " The token: something. Mary left."
    long_text = generate_text(100_000, 1)
    email = "a@example.com"
    rows = [
        (1, None),
        (2, ""),
        (3, non_pii_text),
        (4, email),
        (4, email),
        (5, f"{long_text} {email}"),
    ]
    result_df = replace_personal_data(
        with_conflicting_columns(documents(spark, [*rows, (None, email)])), KEY
    )
    assert_conflicting_columns_preserved(result_df)
    actual = sorted(
        ((row.doc_id, row.text, row.n_replaced) for row in result_df.collect()), key=str
    )
    surrogate = actual[3][1]
    assert surrogate != email and actual[:3] == [(*row, 0) for row in rows[:3]]
    assert actual[3:] == [
        (4, surrogate, 1),
        (4, surrogate, 1),
        (5, f"{long_text} {surrogate}", 1),
        (None, surrogate, 1),
    ]
    assert replace_personal_data(documents(spark, []), KEY).collect() == []


def test_query_replaces_all_pii_and_preserves_other_text(spark, data_dir, stored_texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{16,}|AKIA\w+"
    )
    rows = collect_by_id(queries.personal_data_surrogates(spark, data_dir))
    input_values = {
        value for text in stored_texts.values() for value in pii_pattern.findall(text)
    }
    output_values = {
        value for row in rows.values() for value in pii_pattern.findall(row.text)
    }
    assert (
        len(input_values) > 20
        and len(output_values) == len(input_values)
        and not input_values & output_values
    )
    assert all(
        pii_pattern.sub("", rows[doc_id].text) == pii_pattern.sub("", text)
        for doc_id, text in stored_texts.items()
    )
