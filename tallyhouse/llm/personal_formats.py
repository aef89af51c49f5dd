"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each pseudonymizer takes a regex match and returns its pseudonym, or None if the match fails
validation. A pseudonym passes the same validation, and depends on the value but not its formatting.
"""

from __future__ import annotations

import datetime
import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

from tallyhouse.llm.feistel import FeistelPermutation

# Character classes. A character is only replaced by one from the same class.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")

# Valid area, group and serial numbers of a US Social Security number.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))

# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Supported date range, as ordinals.
_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)

_MONTHS = "January February March April May June July August September October November December".split()

# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)


class PiiFormat(NamedTuple):
    """The pattern and pseudonymizer for one format of one kind of PII."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelPermutation], str | None]


def _pseudonymize_email(match: re.Match, permutation: FeistelPermutation) -> str:
    """Permute the mailbox and domain separately, so addresses that share a domain still do."""
    mailbox = _permute_within_char_classes(match["mailbox"], permutation, "mailbox")
    return f"{mailbox}@{_permute_within_char_classes(match['domain'], permutation, 'domain')}{match['top']}"


def _pseudonymize_iban(match: re.Match, permutation: FeistelPermutation) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_char_classes(account, permutation, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_card(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    digits = re.sub(r"\D", "", match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_within_char_classes(
        digits[1:-1], permutation, f"card {digits[0]}"
    )
    return _replace_matches(match[0], r"\d", payload + _luhn_check_digit(payload))


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymize_ssn(match: re.Match, permutation: FeistelPermutation) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return _replace_matches(
        match[0], r"\d+", permutation.symbols(parts, _SSN_PARTS, "ssn")
    )


def _pseudonymize_ipv4(match: re.Match, permutation: FeistelPermutation) -> str | None:
    octets = [int(octet) for octet in match[0].split(".")]
    if max(octets) > 255:
        return None
    alphabets = [_OCTETS[len(str(octet))] for octet in octets]
    return _replace_matches(
        match[0], r"\d+", permutation.symbols(octets, alphabets, "ipv4")
    )


def _pseudonymize_ipv6(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group (address type) and zero groups."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    prefix, suffix = match[0][:4], match[0][4:]
    nonzero_pattern = r"(?i)[1-9a-f][0-9a-f]*"
    groups = re.findall(nonzero_pattern, suffix)
    alphabets = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    permuted = permutation.symbols(
        [int(group, 16) for group in groups], alphabets, "ipv6"
    )
    hex_format = "X" if match[0].isupper() else "x"
    return prefix + _replace_matches(
        suffix, nonzero_pattern, (format(value, hex_format) for value in permuted)
    )


def _pseudonymize_phone(match: re.Match, permutation: FeistelPermutation) -> str:
    """Pseudonymize a phone number, preserving the country code."""
    return match["country"] + _permute_within_char_classes(
        match["national"], permutation, "phone"
    )


def _pseudonymize_date(
    match: re.Match, permutation: FeistelPermutation, first_day: int = 1
) -> str | None:
    """Permute a date among the supported dates whose day of month is at least ``first_day``."""
    try:
        date = datetime.date(
            int(match["year"]), _parse_month(match["month"]), int(match["day"])
        )
    except ValueError:
        return None
    if date.toordinal() not in _DATE_ORDINALS or date.day < first_day:
        return None
    while True:
        (ordinal,) = permutation.symbols([date.toordinal()], [_DATE_ORDINALS], "date")
        date = datetime.date.fromordinal(ordinal)
        if date.day >= first_day:
            return _format_date_like(match, date)


def _pseudonymize_day_first_date(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    """Map an unambiguously day-first date to another unambiguously day-first date."""
    return _pseudonymize_date(match, permutation, first_day=13)


def _parse_month(month: str) -> int:
    return (
        int(month)
        if month.isdigit()
        else [name[:3] for name in _MONTHS].index(month[:3]) + 1
    )


def _format_date_like(match: re.Match, date: datetime.date) -> str:
    month, day = match["month"], match["day"]
    if month.isdigit():
        width = min(len(month), len(day))
        fields = {"month": f"{date.month:0{width}}", "day": f"{date.day:0{width}}"}
    else:
        name = _MONTHS[date.month - 1]
        fields = {
            "month": name if month in _MONTHS else name[:3],
            "day": f"{date.day:02}" if day.startswith("0") else date.day,
        }
    fields["year"] = date.year
    ordered_values = [fields[name] for name in sorted(fields, key=match.start)]
    return re.sub(r"\w+", "{}", match[0]).format(*ordered_values)


def _permute_within_char_classes(
    text: str, permutation: FeistelPermutation, tweak: str
) -> str:
    """Permute digits and letters within their classes, preserving case and other characters."""
    alphabets = {
        index: alphabet
        for index, char in enumerate(text)
        for alphabet in _ALPHABETS
        if char.lower() in alphabet
    }
    symbols = [text[index].lower() for index in alphabets]
    chars = list(text)
    for index, char in zip(
        alphabets, permutation.symbols(symbols, [*alphabets.values()], tweak)
    ):
        chars[index] = char.upper() if text[index].isupper() else char
    return "".join(chars)


def _replace_matches(text: str, pattern: str, values: Iterable[object]) -> str:
    """Replace each match of the pattern with the next value, zero-padded to the match's width."""
    replacements = iter(values)
    return re.sub(
        pattern, lambda match: str(next(replacements)).zfill(len(match[0])), text
    )


def _compile_with_boundaries(pattern: str, separator: str = r"[.]") -> re.Pattern:
    """Compile a pattern that won't match inside a word or a longer number using ``separator``."""
    return re.compile(
        rf"(?<!\w)(?<!\d{separator})(?:{pattern})(?!\w|{separator}\d)", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(f'{name}|{name[:3]}' for name in _MONTHS)})"

# In priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?P<mailbox>[\w.%+-]{1,64})@(?P<domain>(?:[\w-]{1,63}\.){1,8})(?P<top>[A-Za-z]{2,24})"
        ),
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(
            r"(?i:[23f][\da-f]{3}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})", ":"
        ),
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}", "-"), _pseudonymize_ssn
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?P<country>\+1[ .-]?|1[.-]|)"
            r"(?P<national>\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})",
            "[.-]",
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "date",
        re.compile(
            rf"(?<!\w)(?<!\d[-/]){_YEAR}([-/]){_MONTH}\2{_DAY}(?![^\WT]|[-/]\d)",
            re.ASCII,
        ),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}([-/]){_DAY}\2{_YEAR}", "[-/]"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([-/]){_MONTH}\2{_YEAR}", "[-/]"),
        _pseudonymize_day_first_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN}\.? {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN}\.?,? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"(?<!\+)[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            rf"(?P<country>\+{_COUNTRY_CODE_PATTERN})(?P<national>(?:\)?[ .-]?\(?\d){{6,12}})"
        ),
        _pseudonymize_phone,
    ),
)
