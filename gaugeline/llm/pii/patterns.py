"""Regex detection of PII that can be identified by format alone."""

from __future__ import annotations

import re

from gaugeline.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")

# EMAIL and IP are written to avoid quadratic rescanning of long runs of letters or digits:
# EMAIL also consumes runs with no domain after them, and IP only matches from the start of a number.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped and not rescanned."""
    matches_by_kind = {
        "email": (
            (match for match in EMAIL.finditer(text) if match[1]) if "@" in text else ()
        ),
        "ip": (
            match
            for match in IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span(), True)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def luhn_remainder(digits: list[int]) -> int:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _is_card(digits: list[int]) -> bool:
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]
