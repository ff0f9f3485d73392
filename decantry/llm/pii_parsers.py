"""Deterministic parsers that expand an anchor in a text to the surrounding PII span.

Each parser takes the text, the anchor's start and end offsets (``at`` and ``after``), and ``floor``,
the offset up to which its PII type has already consumed the text. It returns the consumed span
with a validity flag, or None. Invalid matches are also consumed, so they are never rescanned and
parsing runs in linear time.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
_UPPERCASE_AND_DIGITS = DIGITS | frozenset(string.ascii_uppercase)
_ALPHANUMERIC = DIGITS | frozenset(string.ascii_letters)
_MAILBOX = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL = _ALPHANUMERIC | frozenset("-")
_PHONE = DIGITS | frozenset(" ().-")
_IPV6 = frozenset(string.hexdigits + ":")
_USER_INFO = _ALPHANUMERIC | frozenset("-._~%!$&'*+,;=:")
_URL = _USER_INFO | frozenset("@/?#")
_IDENTIFIER = _UPPERCASE_AND_DIGITS | frozenset("-")
_SECRET = _ALPHANUMERIC | frozenset("!#$%&*+-./=?@^_~")
_BLANKS = frozenset(" \t")
_QUOTES_AND_BLANKS = frozenset(" \t\"'")
_KEYWORD_SEPARATORS = frozenset(" \t:#.=")
_SENTENCE_PUNCTUATION = frozenset(".,;:!?'")


class Match(NamedTuple):
    start: int
    end: int
    valid: bool


def parse_email(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an email address around an ``@``, requiring a local part and at least two host labels."""
    start = _skip_left(text, at, _MAILBOX, floor)
    end, num_labels = _scan_dotted_segments(text, after, _HOST_LABEL, len(text))
    return Match(start, end, True) if start < at and num_labels >= 2 else None


def parse_ip(text: str, at: int, after: int, floor: int) -> Match:
    """Parse an IPv4 address starting at a digit; valid if it has four octets of at most 255."""
    end, num_octets = _scan_dotted_segments(text, at, DIGITS, 4)
    if num_octets < 4:
        return Match(at, _skip(text, at, DIGITS), False)
    octets = (octet.lstrip("0") for octet in text[at:end].split("."))
    return Match(
        at, end, all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    )


def parse_card(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a card number starting at a digit, allowing single spaces or dashes as separators.

    The match is valid if it has 13 to 19 digits and passes the Luhn check.
    """
    end = _skip(text, at, DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in DIGITS:
        end = _skip(text, end + 1, DIGITS)
    digits = [int(char) for char in text[at:end] if char in DIGITS]
    return Match(at, end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def parse_phone(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse a phone number from a ``+`` and a digit to its last digit; valid with 9 to 15 digits."""
    end = _skip_left(text, _skip(text, after, _PHONE), _PHONE - DIGITS, after)
    if end < after + 2:
        return None
    return Match(at, end, 9 <= _count_digits(text[at:end]) <= 15)


def parse_ipv6(text: str, at: int, after: int, floor: int) -> Match:
    """Parse an IPv6 address around a colon, requiring at least three groups and word boundaries."""
    start = _skip_left(text, at, _IPV6, floor)
    end = _skip(text, at, _IPV6)
    address = text[start:end]
    groups = [group for group in address.split(":") if group]
    if (
        len(groups) < 3
        or not _count_digits(address)
        or not _has_word_boundaries(text, start, end)
    ):
        return Match(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Match(start, end, False)
    return Match(start, end, True)


def parse_login_url(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse the full URL around a ``://`` if it contains user info."""
    start = _skip_left(text, at, _ALPHANUMERIC, floor)
    user_end = _skip(text, after, _USER_INFO)
    if start == at or user_end == after or not text.startswith("@", user_end):
        return None
    return Match(
        start,
        _skip_left(text, _skip(text, user_end, _URL), _SENTENCE_PUNCTUATION, after),
        True,
    )


def parse_iban(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an IBAN after its keyword.

    Matches the longest sequence of groups that has 15 to 34 characters and passes the mod-97 check.
    """
    start = pos = _skip(text, after, _KEYWORD_SEPARATORS)
    iban, longest_match = "", None
    while (end := _skip(text, pos, _UPPERCASE_AND_DIGITS, pos + 35)) > pos:
        iban += text[pos:end]
        if len(iban) > 34:
            break
        if len(iban) >= 15 and iban[:2].isalpha() and iban[2:4].isdigit():
            rearranged = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
            longest_match = (
                Match(start, end, True) if int(rearranged) % 97 == 1 else longest_match
            )
        pos = end + text.startswith(" ", end)
    return longest_match


def parse_identifier(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an identifier after a keyword such as "account no".

    It may contain uppercase letters, digits and dashes, and must have 6 to 20 digits.
    """
    if not _has_word_boundaries(text, at, after):
        return None
    start = _skip(text, after, _KEYWORD_SEPARATORS)
    end = _skip(text, start, _IDENTIFIER, start + 40)
    is_valid = 6 <= _count_digits(text[start:end]) <= 20 and _has_word_boundaries(
        text, start, end
    )
    return Match(start, end, True) if is_valid else None


def parse_secret(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse the value assigned to a key such as "password".

    The match is valid if it has at least 8 characters, including a digit.
    """
    operator_pos = _skip(text, after, _QUOTES_AND_BLANKS)
    if text[operator_pos : operator_pos + 1] not in (":", "="):
        return None
    start = _skip(text, operator_pos + 1, _QUOTES_AND_BLANKS)
    end = _skip_left(text, _skip(text, start, _SECRET), frozenset("."), start)
    return Match(start, end, end - start >= 8 and _count_digits(text[start:end]) > 0)


def parse_access_key(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a cloud access key from its prefix; valid if it totals 20 uppercase letters and digits."""
    end = _skip(text, at, _UPPERCASE_AND_DIGITS)
    return Match(at, end, end - at == 20 and _has_word_boundaries(text, at, end))


def parse_street_address(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse a street address backwards from a suffix such as "Street".

    The suffix must follow a house number and one to three capitalised words.
    """
    if not text[at].isupper() or not _has_word_boundaries(text, at, after):
        return None
    start = at
    for num_words in range(4):
        end = _skip_left(text, start, _BLANKS, floor)
        start = _skip_left(text, end, _ALPHANUMERIC, floor)
        word = text[start:end]
        if num_words and word.isdigit() and len(word) <= 5:
            return Match(start, after, True)
        if not word.istitle():
            break
    return None


def _skip(text: str, pos: int, allowed: frozenset[str], stop: int | None = None) -> int:
    stop = len(text) if stop is None else min(stop, len(text))
    while pos < stop and text[pos] in allowed:
        pos += 1
    return pos


def _skip_left(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_dotted_segments(
    text: str, start: int, allowed: frozenset[str], max_segments: int
) -> tuple[int, int]:
    """Scan up to ``max_segments`` dot-separated segments and return the end offset and count."""
    end = _skip(text, start, allowed)
    count = int(end > start)
    while (
        0 < count < max_segments
        and text.startswith(".", end)
        and text[end + 1 : end + 2] in allowed
    ):
        end = _skip(text, end + 1, allowed)
        count = count + 1
    return end, count


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (start and text[start - 1].isalnum() or text[end : end + 1].isalnum())


def _count_digits(text: str) -> int:
    return sum(char in DIGITS for char in text)


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
