"""Tests for consistent, format-preserving pseudonymisation. All PII and credentials are fake."""

import re
from datetime import datetime

import pytest

from driftdock.llm import queries
from driftdock.llm.corpus import PSEUDONYM_KEY_SETTING
from driftdock.llm.feistel import FeistelCycle, FormatCipher
from driftdock.llm.personal_formats import is_iban, passes_luhn
from driftdock.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sample_documents,
)
from tests.support import rows_of, session_settings

KEY = b"made up for the tests"

PII_VALUES = [
    ("card", "", "4111111111111111"),
    ("card", "", "5500-0000-0000-0004"),
    ("card", "", "3782 822463 10005"),
    ("iban", "", "GB82WEST12345698765432"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "", "078-05-1120"),
    ("phone", "", "+1 (988) 555-2485"),
    ("phone", "", "212.555.0123"),
    ("phone", "", "+49 30 901820"),
    ("ip", "", "192.0.2.47"),
    ("date", "", "1984-02-29"),
    ("email", "", "Zoë.b42@mail8.example.com"),
    ("secret", "AKIA", "MADEUP0KEY0FOR00"),
    ("secret", "password=", "b7db7aa4a5fcc78305"),
    ("secret", 'token = "', "made-up-Token"),
]

NON_PII_VALUES = [
    *("4111111111111112", "0.4111111111111111", "id4111111111111111", "1743336000000"),
    *("GB83WEST12345698765432", "000-12-3456", "256.1.1.1", "1.2.3.4.5", "2023-02-29"),
    *(
        "Version 2.0.",
        "from 1999 to 2004",
        "the secret: patience",
        "me @ home",
        "1 + 2 = 3",
    ),
]


def rewritten(text, key=KEY):
    return pseudonymise_text(text, FormatCipher(key))[0]


def shape(text):
    return [
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    ]


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 256])
def test_feistel_cycle_visits_every_value_once(size):
    cycle, visited = FeistelCycle(KEY, "", size), [0]
    for _ in range(size):
        visited.append(cycle.after(visited[-1]))
    assert sorted(visited[1:]) == list(range(size)) and visited[-1] == 0
    assert size < 10 or visited[:-1] != list(range(size))


@pytest.mark.parametrize(("kind", "lead", "value"), PII_VALUES)
def test_pseudonymisation_preserves_format(kind, lead, value):
    text = f"é\nsee ({lead}{value}), then"
    start = 7 + len(lead)
    text = text.replace("),", '" ,') if kind == "secret" else text
    result, spans = pseudonymise_text(text, FormatCipher(KEY))
    end = start + len(value)
    assert (
        spans == [(kind, start, end)]
        and value not in result
        and shape(result) == shape(text)
    )
    assert result[:start] + result[end:] == text[:start] + text[end:]
    assert pseudonymise_text(result, FormatCipher(KEY))[1] == spans
    assert rewritten(text, b"another made-up key") != result


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_values_failing_validation_are_unchanged(text):
    assert pseudonymise_text(text, FormatCipher(KEY)) == (text, [])


def test_pseudonyms_are_unique_and_have_valid_check_digits():
    cards = [card for n in range(400) if passes_luhn(card := f"4000000000000{n:03}")]
    pseudonyms = {rewritten(card) for card in cards}
    assert len(pseudonyms) == len(cards) == 40 and all(map(passes_luhn, pseudonyms))
    account = rewritten("BE68 5390 0754 7034 ASAP")
    assert is_iban(account[:19].replace(" ", "")) and re.fullmatch(
        "BE(?!68 5390).* ASAP", account
    )


def test_pseudonyms_are_consistent_across_formats():
    assert digits(rewritten("4111 1111 1111 1111")) == rewritten("4111111111111111")
    assert digits(rewritten("+1 (988) 555-2485")) == "1" + digits(
        rewritten("988-555-2485")
    )
    assert rewritten("Ann@Example.org").lower() == rewritten("ann@example.org")
    date_formats = (
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %b %Y",
    )
    birth_date = datetime(1990, 3, 25)
    (pseudonym,) = {
        datetime.strptime(rewritten(birth_date.strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert pseudonym != birth_date


def test_adjacent_values_are_replaced_independently():
    values = [prefix + value for _, prefix, value in PII_VALUES]
    for ordered in (values, values[::-1], [values[6], values[0], values[9]]):
        assert rewritten(" ".join(ordered)) == " ".join(map(rewritten, ordered))


def test_handles_edge_case_inputs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 100_000)} {'9' * 50_000} {'a.' * 20_000} 192.0.2.47",
    ]
    rows = [*enumerate(texts), *[(None, "192.0.2.47 a@example.org")] * 2]
    result_df = pseudonymise(create_documents_df(spark, rows), KEY, kinds=["ip"])
    ip_pseudonym = rewritten("192.0.2.47")
    assert rows_of(result_df.selectExpr("text", "size(replaced)", "score")) == [
        (
            text and text.replace("192.0.2.47", ip_pseudonym),
            (text or "").count("192.0"),
            "extra",
        )
        for _, text in rows
    ]
    assert rows_of(pseudonymise(create_documents_df(spark, []), KEY)) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(result_df, b"short")


def test_query_replaces_only_pii(spark, sample):
    pii_pattern = r"\S+@\S+|\d{16}|555-\d{4}|(?:\d+[.]){3}\d+|AKIA\w+|[0-9a-f]{18,}"
    with session_settings(spark, {PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result_df = queries.pseudonymised_texts(spark, sample.folder)
    actual = dict(rows_of(result_df.select("doc_id", "text")))
    for doc_id, text, _ in sample_documents(sample.folder):
        invalid_cards = [
            card for card in re.findall(r"\b\d{16}\b", text) if not passes_luhn(card)
        ]
        pii_values = set(re.findall(pii_pattern, text)) - set(invalid_cards)
        assert all(number in actual[doc_id] for number in invalid_cards)
        assert actual[doc_id] == (rewritten(text) if pii_values else text)
        assert not any(value in actual[doc_id] for value in pii_values)
