"""PII formats: detection patterns, validation and format-preserving encryption."""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

from driftdock.llm.feistel import FormatCipher

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_NUMBERS = {
    form: n for n, name in enumerate(_MONTHS, 1) for form in (name, name[:3])
}

# The range of recognised dates, which is also the domain for encrypting them.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Well-known access key prefixes, and variable names that typically hold credentials.
_KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|xox[abp]-|[sr]k_live_"
_SECRET_NAMES = "(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)"

# Cheap prefilter to skip most text. Must match every format and be valid in both Python and RE2.
PII_PREFILTER_PATTERN = (
    rf"[0-9][-0-9A-Z ()./]{{3}}|@|{_KEY_PREFIXES}|{_SECRET_NAMES}[\"']? ?[:=]"
)


class PiiFormat(NamedTuple):
    """A PII pattern and the function that pseudonymises its matches.

    ``pseudonym`` returns the replacement for a match's ``value`` group, or None if it is invalid.
    """

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[FormatCipher, re.Match], str | None]


@cache
def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block, e.g. a-z."""
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(other for other in block if unicodedata.category(other) == category)


def _extract_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _replace_alphanumerics(text: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``text`` with ``symbols`` in order, keeping other characters."""
    replacements = iter(symbols)
    return "".join(
        next(replacements) if character.isalnum() else character for character in text
    )


def _encrypt_preserving_format(
    cipher: FormatCipher,
    tweak: str,
    text: str,
    keep: int = 0,
    is_valid: Callable[[str], object] = lambda symbols: True,
) -> str | None:
    """Encrypt all but the first ``keep`` alphanumerics so that the result passes ``is_valid``.

    Return None if the input itself is invalid.
    """
    symbols = _extract_alphanumerics(text)
    if not is_valid(symbols):
        return None
    prefix, plaintext = symbols[:keep], symbols[keep:]
    alphabets = [_get_alphabet(symbol) for symbol in plaintext]
    ciphertext = cipher.substitute(
        tweak + prefix, plaintext, alphabets, lambda s: is_valid(prefix + "".join(s))
    )
    return _replace_alphanumerics(text, [*prefix, *ciphertext])


def passes_luhn(digits: Sequence[str]) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def is_iban(symbols: str) -> bool:
    """Return whether an IBAN has a valid length and check digits (ISO 13616)."""
    as_digits = "".join(str(int(symbol, 36)) for symbol in symbols[4:] + symbols[:4])
    return 15 <= len(symbols) <= 34 and int(as_digits) % 97 == 1


def _pseudonymise_card(cipher: FormatCipher, match: re.Match) -> str | None:
    return _encrypt_preserving_format(
        cipher, "card", match["value"], keep=1, is_valid=passes_luhn
    )


def _pseudonymise_iban(cipher: FormatCipher, match: re.Match) -> str | None:
    """Encrypt the longest prefix that is a valid IBAN, as trailing groups may be ordinary words."""
    groups = match["value"].split(" ")
    for end in range(len(groups), 0, -1):
        if encrypted := _encrypt_preserving_format(
            cipher, "iban", " ".join(groups[:end]), keep=2, is_valid=is_iban
        ):
            return " ".join([encrypted, *groups[end:]])
    return None


def _pseudonymise_ssn(cipher: FormatCipher, match: re.Match) -> str | None:
    is_valid_ssn = re.compile("(?!000|666|9)...(?!00)..(?!0000)").match
    return _encrypt_preserving_format(
        cipher, "ssn", match["value"], is_valid=is_valid_ssn
    )


def _pseudonymise_phone(cipher: FormatCipher, match: re.Match) -> str | None:
    """Encrypt a phone number, preserving the leading digits of the country code.

    North American numbers encrypt to the same digits with or without the country code.
    """
    text = match["value"]
    digits = _extract_alphanumerics(match["value"])
    if text.startswith("+") and not (digits[0] == "1" and len(digits) == 11):
        return _encrypt_preserving_format(
            cipher, "phone", text, keep=2, is_valid=lambda s: 8 <= len(s) <= 15
        )
    alphabets = [string.digits] * 10
    for index in (0, 3):
        alphabets[index] = "01" if digits[index - 10] in "01" else "23456789"
    national_number = cipher.substitute("phone", digits[-10:], alphabets)
    return _replace_alphanumerics(text, [*digits[:-10], *national_number])


def _pseudonymise_ip_address(cipher: FormatCipher, match: re.Match) -> str | None:
    parts = match["value"].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, cipher.substitute(f"ip {list(map(len, parts))}", octets, alphabets))
    )


def _pseudonymise_email(cipher: FormatCipher, match: re.Match) -> str:
    """Encrypt the local part and host separately, so addresses that share a host still do."""
    local_part, _, domain = match["value"].partition("@")
    host, _, tld = domain.rpartition(".")
    new_local_part = _encrypt_preserving_format(
        cipher, f"mailbox at {domain.lower()}", local_part
    )
    return f"{new_local_part}@{_encrypt_preserving_format(cipher, 'host', host)}.{tld}"


def _pseudonymise_secret(cipher: FormatCipher, match: re.Match) -> str | None:
    """Encrypt a secret. The output is hexadecimal if and only if the input is."""
    text = match["value"]
    symbols = _extract_alphanumerics(match["value"])
    is_hexadecimal = re.compile("[0-9a-fA-F]*").fullmatch
    if len(symbols) < 6:
        return None
    if not is_hexadecimal(symbols):
        return _encrypt_preserving_format(
            cipher, "secret", text, is_valid=lambda s: not is_hexadecimal(s)
        )
    alphabets = [
        string.digits if s.isdigit() else _get_alphabet(s)[:6] for s in symbols
    ]
    return _replace_alphanumerics(
        text, cipher.substitute("hexadecimal", symbols, alphabets)
    )


def _pseudonymise_date(cipher: FormatCipher, match: re.Match) -> str | None:
    """Encrypt a date by its ordinal, so it maps to the same day in every date format."""
    month, day = "month", "day"
    # Slash-separated dates ending in the year are month-first, unless the first field exceeds 12.
    if re.fullmatch("..?/..?/....", match["value"]) and int(match[month]) > 12:
        month, day = day, month
    try:
        month_number = _MONTH_NUMBERS.get(match[month]) or int(match[month])
        old_date = date(int(match["year"]), month_number, int(match[day]))
    except ValueError:
        return None
    new_date = date.fromordinal(
        *cipher.substitute("date", [old_date.toordinal()], [_DATE_ORDINALS])
    )

    if match[month].isdigit():
        width = min(len(match[month]), len(match[day]))
        new_month = f"{new_date.month:0{width}}"
    else:
        width = 2 if match[day].startswith("0") else 1
        new_month = _MONTHS[new_date.month - 1][
            : None if match[month] in _MONTHS else 3
        ]
    fields = {
        "year": str(new_date.year),
        month: new_month,
        day: f"{new_date.day:0{width}}",
    }
    text = match["value"]
    offset = match.start("value")
    for name in sorted(fields, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - offset]
            + fields[name]
            + text[match.end(name) - offset :]
        )
    return text


def _compile_number_pattern(value: str, after: str = r"(?!\w)(?![.]\d)") -> re.Pattern:
    """Compile a pattern that matches ``value`` except inside a word or a longer dotted number."""
    return re.compile(rf"(?<!\w)(?<!\d[.])(?P<value>{value}){after}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTH_NUMBERS)})"
_DATE_PATTERNS = (
    rf"{_YEAR}(?P<gap>[-/.]){_MONTH}(?P=gap){_DAY}",
    rf"{_DAY}(?P<gap>[-.]){_MONTH}(?P=gap){_YEAR}",
    rf"{_MONTH}/{_DAY}/{_YEAR}",
    rf"{_MONTH_NAME} {_DAY},? {_YEAR}",
    rf"{_DAY}[.]? {_MONTH_NAME},? {_YEAR}",
)

_EMAIL = r"(?<![\w%+-])(?P<value>[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}[.]){1,8}[^\W\d_]{2,24})"
_ACCESS_KEY = rf"(?<!\w)(?:{_KEY_PREFIXES})(?P<value>[0-9A-Za-z][0-9A-Za-z-]{{15,255}})"
# After a colon, require a quote or a digit to avoid matching prose such as "the secret: patience".
_ASSIGNED_SECRET = (
    rf"""{_SECRET_NAMES}["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{{0,64}}[0-9]))"""
    r"""(?P<value>[^\s"',;&]{6,4096})"""
)
_CARD_GROUPS = r"(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5})"
# Lengths other than 16 must start with an issuer digit (2-6), to exclude e.g. epoch timestamps.
_CARD = rf"\d{{16}}|[2-6]\d{{3}}(?:\d{{9,15}}|{_CARD_GROUPS})"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_PHONE = (
    r"(?:[+]?1[ .-]?)?(?:[(]\d{3}[)] ?\d{3}[ .-]|\d{3}(?P<gap>[.-])\d{3}(?P=gap))\d{4}"
    r"|[+]1(?:[ .-]?\d){10}"
    r"|[+][2-9](?:[ .-]?[(]?\d[)]?){7,14}(?<=\d)"
)

# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL), _pseudonymise_email),
    PiiFormat("secret", re.compile(_ACCESS_KEY), _pseudonymise_secret),
    PiiFormat("secret", re.compile(_ASSIGNED_SECRET), _pseudonymise_secret),
    PiiFormat("iban", _compile_number_pattern(_IBAN), _pseudonymise_iban),
    PiiFormat("card", _compile_number_pattern(_CARD), _pseudonymise_card),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiFormat(
        "ip",
        _compile_number_pattern(r"\d{1,3}(?:[.]\d{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    *(
        PiiFormat(
            "date",
            _compile_number_pattern(pattern, after=r"(?:(?!\w)|(?=T\d))(?![.]\d)"),
            _pseudonymise_date,
        )
        for pattern in _DATE_PATTERNS
    ),
    PiiFormat("phone", _compile_number_pattern(_PHONE), _pseudonymise_phone),
)

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)
