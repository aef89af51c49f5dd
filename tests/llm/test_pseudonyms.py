"""Tests that pseudonymization is format-preserving, consistent across documents and reversible.

All addresses, numbers and keys in this module are synthetic.
"""

from __future__ import annotations

import datetime
import ipaddress
import random
import re

import pytest

from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.pseudonyms import rewrite_text
from tallyhouse.llm.queries import pseudonymized_documents

KEY = b"a key for the test"
FORWARD = FeistelPermutation(KEY)
BACKWARD = FeistelPermutation(KEY, inverse=True)

PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "5500 0000 0000 0004"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.2.17"),
    ("ip", "2001:db8::8a2e:370:7334"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Jo.Doe+7@mail.example.com"),
    ("email", "zoé.9@example.org"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("date", "25/12/2001"),
]


def pseudonym(text, permutation=FORWARD):
    return rewrite_text(text, permutation)[0]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256])
def test_permutation_is_bijective_with_no_fixed_points(size):
    outputs = [FORWARD.number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [BACKWARD.number(output, size, "test") for output in outputs] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonym_preserves_format_and_round_trips(kind, value):
    for _ in range(30):
        text, spans = rewrite_text(f"See ({value}).", FORWARD)
        assert spans == [(kind, 5, 5 + len(value))]
        assert text[5:-2] != value and re.sub(r"\w", "x", text[5:-2]) == re.sub(
            r"\w", "x", value
        )
        assert pseudonym(text, BACKWARD) == f"See ({value})."
        value = text[5:-2]


def test_pseudonyms_pass_independent_validation():
    card_digits = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (
        sum(card_digits[1::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonym("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonym("203.0.113.255")).version == 4
    assert ipaddress.ip_address(pseudonym("2001:db8::1")).version == 6


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonym("4111 1111 1111 1111")) == pseudonym(
        "4111111111111111"
    )
    assert extract_digits(pseudonym("+1 (202) 555-0143")) == "1" + extract_digits(
        pseudonym("202.555.0143")
    )
    assert extract_digits(pseudonym("+1 (202) 555-0143")) == extract_digits(
        pseudonym("+12025550143")
    )
    assert pseudonym("JO@EXAMPLE.COM").lower() == pseudonym("jo@example.com")
    day = datetime.date.fromisoformat(pseudonym("2021-03-15T10:00")[:10])
    assert pseudonym("15.03.2021") == f"{day:%d.%m.%Y}"
    assert pseudonym("March 15, 2021") == f"{day:%B} {day.day}, {day.year}"
    assert pseudonym("15 Mar 2021") == f"{day.day} {day:%b %Y}"


def test_different_key_produces_different_pseudonyms():
    other_permutation = FeistelPermutation(b"another key")
    assert all(
        pseudonym(value) != pseudonym(value, other_permutation)
        for _, value in PII_SAMPLES
    )


def test_adjacent_values_are_replaced_independently():
    values = [value for _, value in PII_SAMPLES]
    for left in values:
        for right in values:
            assert (
                pseudonym(f"{left} {right}") == f"{pseudonym(left)} {pseudonym(right)}"
            )


def test_span_offsets_account_for_date_length_changes():
    text, spans = rewrite_text("1 May 2020, 2 September 2020\nand 192.0.2.17", FORWARD)
    values = ["1 May 2020", "2 September 2020", "192.0.2.17"]
    assert [text[start:end] for _, start, end in spans] == [
        pseudonym(value) for value in values
    ]


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-12-3456 and 123-00-4567",
        "256.1.1.1 or 1.2.3.4.5",
        "2023-02-29, 31.04.2020, 13/13/2020 and 1492-10-12",
        "Version 2.0. costs 1,234.56 at 12:30:45 on pages 100-200 1999",
        "a4111111111111111 std::vector me@home",
    ],
)
def test_invalid_values_are_left_unchanged(text):
    assert rewrite_text(text, FORWARD) == (text, [])


def test_fuzzed_input_does_not_raise():
    rng = random.Random(1)
    for _ in range(3000):
        rewrite_text(
            "".join(rng.choices("0123456789" * 2 + " .-/:+()@aDEİ٣", k=40)), FORWARD
        )
