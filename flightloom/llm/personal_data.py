"""Detect and mask plain or obfuscated PII: e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on the deobfuscated text. Matches in the deobfuscated text are mapped
back to character offsets in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from pyspark.sql import DataFrame

from flightloom.llm.disguises import DEOBFUSCATION_STEPS
from flightloom.llm.spans import (
    Span,
    drop_contained_spans,
    with_masked_text,
    with_spans,
)
from flightloom.llm.transducers import RewrittenText

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A number without a country code is treated as a phone number only if it was obfuscated.
_NATIONAL_PHONE = re.compile(
    r"(?<![0-9])(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4,5}(?![0-9])"
)

# Texts that do not match this pattern can be skipped: no detector or deobfuscation step applies to them.
PII_PREFILTER = "|".join(
    [
        r"@[\w-]+\.",
        r"\d(?:\.\d+){3}",
        r"(?:\d[ -]?){13}",
        r"\+\d",
        *(step.cue for step in DEOBFUSCATION_STEPS),
    ]
)


def scan_text(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by position."""
    plain_spans = list(_detect_pii(text))
    deobfuscated = RewrittenText(text, DEOBFUSCATION_STEPS)
    if deobfuscated.text == text:
        return sorted(plain_spans)

    national_phone_spans = [
        Span(*match.span(), "phone")
        for match in _NATIONAL_PHONE.finditer(deobfuscated.text)
    ]
    obfuscated_spans = []
    for span in [*_detect_pii(deobfuscated.text), *national_phone_spans]:
        start, end = deobfuscated.source_span(span.start, span.end)
        if text[start:end] != deobfuscated.text[span.start : span.end]:
            obfuscated_spans.append(Span(start, end, span.kind, plain=False))
    return sorted(plain_spans + drop_contained_spans(obfuscated_spans, plain_spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII `spans` to every row, without a shuffle. A null or empty text has no spans.

    - `email`: a local part, an at sign and a domain with a dot.
    - `ip`: four dot-separated octets, each at most 255.
    - `card`: 13 to 19 digits, optionally grouped by spaces or hyphens, that pass the Luhn check.
    - `phone`: a plus sign and 9 to 15 digits.

    `plain` is false for spans obfuscated with homoglyphs, invisible characters, web escapes, spelled-out digits, or
    words for "@" and ".". Spans may overlap.
    """
    return with_spans(docs, scan_text, PII_PREFILTER)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the PII that `find_personal_data` detects in `text` with placeholders such as `[EMAIL]`.

    Keeps all rows and columns. Any `n_chars` column is updated for masked rows. Other rows, including those with null
    text, are unchanged.
    """
    return with_masked_text(docs, scan_text, PII_PREFILTER)


def _detect_pii(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find e-mails by scanning left from each domain. Matching the local part first is quadratic in word length."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(candidate: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in candidate.split(".")
    )


def _is_card(candidate: str) -> bool:
    number = candidate.replace(" ", "").replace("-", "")
    if not 13 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15
