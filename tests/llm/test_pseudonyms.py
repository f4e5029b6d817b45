"""Tests that pseudonyms are format-preserving, valid, consistent and exactly reversible."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from girolake.llm.pseudonyms import pseudonymise, depseudonymise
from girolake.llm.queries import pseudonymised_texts, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_by_key, get_physical_plan, records

# The key and all sample values are synthetic test data.
KEY = "it's a key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+49 30 1234567": "phone",
    "667-45-6789": "ssn",
    "203.0.113.25": "ipv4",
    "zoé.doe+7@mail.example.com": "email",
    'token = "0123456789abcdef0123"': "secret",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
}
NON_PII_TEXT = (
    "4111111111111112, DE88370400440532013000, 666-45-6789, 203.0.113.256, 1.2.3.4.5,"
    " 1985-02-29, 13/13/1999, 0.4111111111111111, version 4.0, 1234567, a token = short"
)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    docs = documents(
        spark,
        [(n, f"<{value}>. Twice: {value}") for n, value in enumerate(PII_SAMPLES)],
    )
    rows = rows_by_key(pseudonymise(docs, KEY), "doc_id")
    for n, kind in enumerate(PII_SAMPLES.values()):
        assert (rows[n]["n_replaced"], rows[n]["replaced_kinds"]) == (2, [kind])
    repeat_pattern = re.compile(r"<(.*)>\. Twice: \1")
    return {
        value: repeat_pattern.fullmatch(rows[n]["text"])[1]
        for n, value in enumerate(PII_SAMPLES)
    }


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_replaces_values_and_preserves_format(pseudonyms):
    def get_format_mask(text: str) -> list:
        return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert get_format_mask(pseudonym) == get_format_mask(value) or value.startswith(
            "February"
        )


def test_pseudonyms_are_valid(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if PII_SAMPLES[value] == "card":
            luhn_products = (
                int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits(pseudonym)))
            )
            assert sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
        if PII_SAMPLES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert IPv4Address(pseudonyms["203.0.113.25"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == digits(pseudonyms["4111 1111 1111 1111"])
    assert digits(pseudonyms["+1 (212) 555-0142"]) == "1" + digits(
        pseudonyms["212-555-0142"]
    )
    day = datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert pseudonyms["29.02.1984"] == f"{day:%d.%m.%Y}"
    assert pseudonyms["February 29, 1984"] == f"{day:%B} {day.day}, {day.year}"


def test_edge_case_rows_round_trip_and_pseudonyms_depend_on_key(spark):
    dense_pii_text = " ".join(
        f"{date(1900, 1, 1) + timedelta(73 * n)} {n % 899 + 1:03d}-01-0001 {n % 256}.1.10.100"
        for n in range(1000)
    )
    texts = [
        " ".join(PII_SAMPLES),
        dense_pii_text,
        NON_PII_TEXT,
        None,
        "",
        "x" * 300_000,
        "1" * 300_000,
    ]
    rows = [
        *((n, text, text) for n, text in enumerate(texts)),
        *[(None, texts[0], texts[0])] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "original"
    )

    pseudonymised = records(pseudonymise(docs, KEY))
    assert_conflicting_columns_unchanged(pseudonymised)
    assert [row["text"] == row["original"] for row in pseudonymised] == [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
    ]
    assert [row["n_replaced"] for row in pseudonymised[2:7]] == [0] * 5
    assert (
        pseudonymised[0]["text"] == pseudonymised[7]["text"] == pseudonymised[8]["text"]
    )

    restored = records(depseudonymise(pseudonymise(docs, KEY), KEY))
    assert all(row["text"] == row["original"] for row in restored)
    assert (
        records(pseudonymise(docs.limit(1), "other"))[0]["text"]
        != pseudonymised[0]["text"]
    )
    assert pseudonymise(documents(spark, []), KEY).count() == 0


def test_replaces_corpus_pii_and_preserves_plain_text(spark, regular):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|(?i:[0-9a-f]{40})"
    )
    result = pseudonymised_texts(spark, regular)
    assert not any(
        operator in get_physical_plan(result) for operator in ("Exchange", "Python")
    )
    pseudonymised = rows_by_key(result, "doc_id")
    for row in records(read_table(spark, regular)):
        text = pseudonymised[row["doc_id"]]["text"]
        assert not any(value in text for value in pii_pattern.findall(row["text"]))
        assert text == row["text"] or re.search(r"\d", row["text"])
