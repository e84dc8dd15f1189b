"""Detect credentials using fixed patterns and the tokenizer compression ratio (characters per token).

A vocabulary trained on natural language encodes words and names as tokens of several characters, but splits a random
string into tokens of one or two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from flightloom.llm.spans import (
    SpanScanner,
    Span,
    drop_contained_spans,
    with_masked_text,
    with_spans,
)
from flightloom.llm.vocabularies import RankVocabulary

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

MIN_ASSIGNED_CHARS = 12
MAX_CHARS_PER_TOKEN = 2.0

# Below this length, too many ordinary words have as few characters per token as a random key.
MIN_RANDOM_CHARS = 16

# BPE merging is quadratic in the length of an unbroken string, so long strings are tokenised in slices.
SLICE_CHARS = 256

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SECRET_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_CHARS},}}={{0,2}}")

# Allowlist of strings that look random but are not secrets: hex digests from MD5 to SHA-512, UUIDs, subresource
# integrity hashes, IPFS content ids and ULIDs.
_PUBLIC_IDS = re.compile(
    r"""(?<![A-Za-z0-9])(?:
          (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}=*
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
        | 0[0-9A-HJKMNP-TV-Z]{25}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)

# Segments between the separators of an identifier or path: a number or timestamp, or a word, acronym or camel-case
# name with optional digits.
_SEPARATORS = re.compile(r"[+/_=-]+")
_NUMBER = re.compile(r"[0-9]*+(?:T[0-9]++Z?|[a-z]{1,2})?")
_NAME = re.compile(
    r"""(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]*+
      | [a-z]*+(?:[0-9]{0,4}+[A-Z]{1,6}+[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2}))++[A-Z]{0,5}+[0-9]*+""",
    re.VERBOSE,
)


def scan_text(
    text: str,
    vocabulary: RankVocabulary,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> list[Span]:
    """Return the spans of secrets in a text, sorted by position."""
    pattern_spans = [
        Span(*match.span(), "assign")
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_CHARS
    ]
    pattern_spans += [
        Span(*match.span(), kind)
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    return sorted(
        pattern_spans
        + drop_contained_spans(
            _find_random_strings(text, vocabulary, max_chars_per_token), pattern_spans
        )
    )


def find_secrets(
    docs: DataFrame,
    vocabulary: RankVocabulary,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a `spans` column of detected secrets, without a shuffle. Null or empty texts have no spans.

    - `assign`: a password, secret, token or API key assigned a value of 12 or more characters, including its name.
    - `access`: an access key id that starts with AKIA.
    - `hex`: 16 or more lowercase hexadecimal digits.
    - `random`: any other string of 16 or more base64 or base64url characters that averages under
      `max_chars_per_token` characters per token and does not consist of known digests, ids, words and numbers. An
      unbroken segment of that length is checked separately, even if it looks like a word.

    Spans of different kinds may overlap.
    """
    return with_spans(
        docs, _make_broadcast_scanner(docs, vocabulary, max_chars_per_token)
    )


def mask_secrets(
    docs: DataFrame,
    vocabulary: RankVocabulary,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace `find_secrets` matches in `text` with placeholders such as `[ACCESS]`, keeping all rows and columns."""
    return with_masked_text(
        docs, _make_broadcast_scanner(docs, vocabulary, max_chars_per_token)
    )


def _make_broadcast_scanner(
    docs: DataFrame, vocabulary: RankVocabulary, max_chars_per_token: float
) -> SpanScanner:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return lambda text: scan_text(text, broadcast_vocabulary.value, max_chars_per_token)


def _find_random_strings(
    text: str, vocabulary: RankVocabulary, max_chars_per_token: float
) -> Iterator[Span]:
    def has_low_compression_ratio(string: str) -> bool:
        slices = (
            string[start : start + SLICE_CHARS]
            for start in range(0, len(string), SLICE_CHARS)
        )
        return len(string) < max_chars_per_token * sum(
            map(vocabulary.count_tokens, slices)
        )

    for candidate in _CANDIDATE.finditer(text):
        remainder = _PUBLIC_IDS.sub("", candidate[0])
        parts = [
            part for part in _SEPARATORS.split(remainder) if not _NUMBER.fullmatch(part)
        ]
        strings_to_check = {part for part in parts if len(part) >= MIN_RANDOM_CHARS}
        if not all(map(_NAME.fullmatch, parts)):
            strings_to_check.add(remainder)
        if any(map(has_low_compression_ratio, strings_to_check)):
            yield Span(*candidate.span(), "random", plain=False)
