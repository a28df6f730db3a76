"""Rule-based detection of PII that is identifiable by format alone. These base spans are always reported."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address")

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IPV4_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
DIGIT_SEQUENCE = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int

    @property
    def reading_order(self) -> tuple[int, int]:
        return self.start, KINDS.index(self.kind)


def find_base_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and drop those that fail validation. Runs in linear time."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", IPV4_ADDRESS, _has_valid_octets),
        (
            "card",
            DIGIT_SEQUENCE,
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            INTERNATIONAL_PHONE,
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    return NON_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN. Accepts letters, digits and spaces."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan backwards. Matching the local part first is quadratic on long runs of letters."""
    cursor = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _has_valid_octets(quad: str) -> bool:
    octets = [octet.lstrip("0") for octet in quad.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
