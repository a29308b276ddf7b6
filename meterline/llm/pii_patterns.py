"""Detect PII in standard formats using regex patterns and check digits."""

import re

from meterline.llm.tagger import Span

BASE_KINDS = ("email", "ip", "card", "phone")

# The optional group and the lookbehind keep matching linear on long runs of letters or digits.
_WORD_OR_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in match.split("."))
    )


def _is_card(match: str) -> bool:
    digits = _DIGIT.findall(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and position.

    Spans of different kinds may overlap. A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _WORD_OR_EMAIL.finditer(text)
            if match[1]
        ]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans
