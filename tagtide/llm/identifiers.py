"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Patterns for the four kinds. A search must start at the beginning of a run of the first character
# class, or it would take quadratic time on a long run.
_MAILBOX = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_MAILBOX}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every IP address, card number and phone number lies within a match of this pattern.
_NUMERIC = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in ``text``, sorted by start offset and then by ``KINDS`` order.

    Each kind uses its leftmost non-overlapping matches, but spans of different kinds may overlap.
    IP octets must be at most 255, cards must have 14 to 19 digits and pass the Luhn check, and
    phone numbers must have 10 to 15 digits. Invalid matches are dropped without trying substrings.
    """
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for candidate in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *candidate.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def canonicalise(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` key for the entity at ``span``."""
    raw_value = text[span.start : span.end]
    value = (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone")
        else raw_value.lower()
    )
    return f"{span.kind}:{value}"


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while (at_sign_pos := text.find("@", pos)) >= 0:
        start = max(pos, text.rfind(" ", pos, at_sign_pos))
        match = _EMAIL.match(text, start) or _EMAIL_AT_BOUNDARY.search(text, start)
        if not match:
            return
        yield match
        pos = match.end()


def _extract_digits(written: str) -> str:
    return _NOT_DIGIT.sub("", written)


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") for octet in written.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15
