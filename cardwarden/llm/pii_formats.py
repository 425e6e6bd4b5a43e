"""Format-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is scanned independently for leftmost, non-overlapping matches. A match that fails validation is dropped
without a retry. All scans run in linear time, even on long runs of digits or letters.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CARD_DIGIT_COUNTS = range(14, 20)
PHONE_DIGIT_COUNTS = range(10, 16)


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_formatted_spans(text: str) -> list[Span]:
    """Return all known-format spans in ``text``, sorted by start and then in ``PII_KINDS`` order."""
    spans = list(_find_emails(text))
    numeric_formats = (
        ("ip", IP_ADDRESS_PATTERN, _is_ip),
        ("card", CARD_NUMBER_PATTERN, _is_card),
        ("phone", PHONE_NUMBER_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in numeric_formats:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part without crossing into the previous address."""
    lower_bound = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            lower_bound = domain.end()
            yield Span("email", start, lower_bound)


def _is_ip(address: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def _is_card(number: str) -> bool:
    """Return whether ``number`` has a valid digit count and passes the Luhn checksum."""
    reversed_digits = [int(char) for char in reversed(number) if char in digits]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return len(reversed_digits) in CARD_DIGIT_COUNTS and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return sum(char in digits for char in number) in PHONE_DIGIT_COUNTS
