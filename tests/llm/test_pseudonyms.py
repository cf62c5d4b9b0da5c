"""Test that pseudonyms are valid, consistent and reversible. All values and keys are synthetic."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_records
from tillwatch.llm.feistel import Feistel
from tillwatch.llm.pseudonyms import (
    audit_pseudonymization,
    pseudonymize,
    pseudonymize_text,
)

KEY = b"made-up key"

PII_VALUES = [
    ("email", "Jo.doe+7@mail.example.com"),
    ("email", "éloïse.иван@example.org"),
    ("phone", "+1 (974) 555-3436"),
    ("phone", "974-555-3436"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("account", "0111111111111111"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "078-05-1120"),
    ("ip", "192.0.2.17"),
    ("ip", "2001:db8::8a2e:370:7334"),
    ("date", "2024-02-29"),
    ("date", "12/31/1999"),
    ("date", "1.3.1985"),
    ("secret", 'token = "0123456789abcdef0123456789abcdef"'),
    ("secret", "DB_PASSWORD=NotARealOne42"),
    ("secret", "sk-madeupmadeupmadeup00"),
]

NON_PII_TEXTS = [
    "Licensed under version 2.0, section 3.",
    "The secret: patience. A password is needed at 12:30:45.",
    "2023-02-29 and 31.04.2020 are no dates, 1.2.3.4.5 and 300.1.1.1 no addresses",
    "000-12-3456, GB83WEST12345698765432, 1700000000000, 3.1415926535897932, a@b",
]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1_000])
def test_feistel_is_invertible_permutation_for_any_domain_size(size):
    cipher = Feistel(KEY, "tweak", size)
    permuted = [cipher.forward(number) for number in range(size)]
    assert (
        sorted(permuted)
        == [cipher.backward(number) for number in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_pseudonym_is_distinct_valid_and_format_preserving(kind, value):
    pseudonym, kinds = pseudonymize_text(f"See ({value}).", KEY)
    assert kinds == [kind] and value not in pseudonym
    assert shape(pseudonym) == shape(f"See ({value}).")
    assert pseudonymize_text(pseudonym, KEY, undo=True) == (f"See ({value}).", [kind])
    assert pseudonymize_text(value, KEY)[0] in pseudonym
    assert pseudonymize_text(value, b"another key")[0] not in pseudonym


@pytest.mark.parametrize("length", [512, 513, 2_000])
@pytest.mark.parametrize(
    ("lead", "unit", "end"),
    [
        ("token=", "0a1F", "0"),
        ("token=", "Up+/7", "z"),
        ("token=", "0a", "z"),
        ("sk-", "x", "y"),
    ],
)
def test_long_secrets_are_fully_replaced(lead, unit, end, length):
    # These secrets are synthetic test data.
    text = lead + (unit * length)[: length - 1] + end
    pseudonym, kinds = pseudonymize_text(text, KEY)
    assert kinds == ["secret"] and shape(pseudonym) == shape(text)
    assert all(text[i : i + 24] != pseudonym[i : i + 24] for i in range(len(text) - 23))
    assert pseudonymize_text(pseudonym, KEY, undo=True) == (text, ["secret"])


def test_adjacent_values_are_pseudonymized_independently():
    pseudonyms = {value: pseudonymize_text(value, KEY)[0] for _, value in PII_VALUES}
    for left in pseudonyms:
        for right in pseudonyms:
            assert (
                pseudonymize_text(f"{left} {right}", KEY)[0]
                == f"{pseudonyms[left]} {pseudonyms[right]}"
            )


def test_dates_map_to_distinct_valid_dates():
    dates = [date(2000, 1, 1) + timedelta(days=n) for n in range(1_000)]
    mapped_dates = [
        date.fromisoformat(pseudonymize_text(f"{day}T10:00", KEY)[0][:10])
        for day in dates
    ]
    assert len(set(mapped_dates)) == len(dates) and all(
        map(date.__ne__, dates, mapped_dates)
    )
    for date_text in ("5 March 1990", "Sep 30, 2001", "May 1 2010"):
        pseudonym, kinds = pseudonymize_text(date_text, KEY)
        assert pseudonym != date_text and kinds == ["date"]
        assert pseudonymize_text(pseudonym, KEY, undo=True)[0] == date_text


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_is_unchanged(text):
    assert pseudonymize_text(text, KEY) == (text, [])


def test_pseudonyms_are_consistent_across_documents_and_edge_case_rows_are_unchanged(
    spark,
):
    email = "jo@example.com"
    rows = [(20, f"From {email}\r\n", "a"), (21, f"{'a.b-1 ' * 50_000}{email}", "a")]
    corpus_df = documents(spark, EDGE_CASE_ROWS + rows).repartition(3)
    pii_rows = [
        row
        for row in collect_records(audit_pseudonymization(corpus_df, KEY))
        if row["kinds"]
    ]
    [pseudonym] = {re.search(r"(?<!\S)\S+@\S+", row["text"])[0] for row in pii_rows}
    assert len(pii_rows) == 2 and pseudonym != email

    pseudonymized_df = pseudonymize(corpus_df, KEY)
    columns = ["doc_id", "text", "source"]
    assert pseudonymized_df.columns == corpus_df.columns
    expected = [
        (doc_id, text.replace(email, pseudonym), source)
        for doc_id, text, source in rows
    ]
    assert_rows_equal(pseudonymized_df.select(columns), EDGE_CASE_ROWS + expected)
    assert_rows_equal(
        pseudonymize(pseudonymized_df, KEY, undo=True).select(columns),
        EDGE_CASE_ROWS + rows,
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
