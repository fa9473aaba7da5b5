"""The personal data that fixed patterns find: e-mail and IP addresses, cards and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_sum(digits: str, shifted: bool = False) -> int:
    """Return the Luhn sum of ``digits``. Set ``shifted`` if an odd number of digits follows."""
    values = (
        int(digit) << (i + shifted) % 2 for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values)


def extract_digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def _is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


# Matches start only at the beginning of a character run or the end of the previous match. This is
# equivalent to trying every position, but takes linear rather than quadratic time on long words.
_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is dropped without trying other matches within it.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
