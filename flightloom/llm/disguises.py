"""Transducers that deobfuscate addresses and numbers before pattern matching."""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from flightloom.llm.transducers import Transducer

# Maps Cyrillic and Greek letters, and full stops from other scripts, to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХЅІЈаеорсухѕіј", "ABEKMHOPCTXSIJaeopcyxsij", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορ", "ABEZHIKMNOPTYXaikvop", strict=True)),
    **dict.fromkeys("·。", "."),
}

# The digits from 0 to 9 in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# On their own, these are far more often articles than digits.
_ARTICLES = {"un", "uno"}

_DIGIT_BY_SPELLING = {
    form: digit
    for name, digit in _DIGIT_BY_NAME.items()
    for form in (name, name.title(), name.upper())
}
_DIGIT_NAME = rf"(?:{'|'.join(_DIGIT_BY_SPELLING)})\b"
_DIGIT_SEPARATOR = "(?:-|,? )"
_UNAMBIGUOUS_DIGIT_NAME = rf"(?:{'|'.join(form for form in _DIGIT_BY_SPELLING if form.lower() not in _ARTICLES)})\b"
_SPELLED_DIGITS_PREFILTER = (
    rf"\b(?:{_UNAMBIGUOUS_DIGIT_NAME}|{_DIGIT_NAME}{_DIGIT_SEPARATOR}{_DIGIT_NAME})"
)

_INVISIBLE = "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{BYTE ORDER MARK}]+"

# HTML entities and URL-encoded characters.
_ESCAPED = r"&(?:#[0-9]{2,3}|#[xX][0-9A-Fa-f]{2}|commat|period|plus);|%40"

# Latin letters that resemble 0 and 1, and a pattern for tokens made up of those letters and digits.
_LETTER_DIGITS = str.maketrans("OoIl", "0011")
_NUMBER_LIKE = r"[0-9OoIl](?<!\w.)[0-9OoIl]++\b"

# Anything but ASCII and accented Latin letters may be a homoglyph.
_HOMOGLYPH_CANDIDATES = r"[^\x00-\x7fÀ-ž]+"


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?i:{words}) ?[\])}}>] ?"


# Python matches the dotted and dotless i as case variants of "i"; RE2 needs them listed explicitly.
_DOT = (
    rf"(?:{_bracketed_pattern('dot|punkt|punto|po[iıİ]nt|[.]')}| (?i:dot) |_(?i:dot)_)"
)
_DOMAIN_LABEL = r"[A-Za-z0-9-]{1,63}+"
_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{1,8}}[A-Za-z]{{2,24}}+(?![\w@])"
_HANDLE = re.compile(rf"[A-Za-z](?:[0-9]+|(?:[._]|{_DOT})[A-Za-z0-9]+)\Z")
_MAX_HANDLE_CHARS = 64


@cache
def _normalise_homoglyph(character: str) -> str:
    """Return the character's ASCII lookalike, or the character itself if there is none."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    normalised = unicodedata.normalize("NFKC", character)
    normalised = HOMOGLYPHS.get(normalised, normalised)
    return normalised if len(normalised) == 1 and normalised.isascii() else character


def _replace_bare_at(match: re.Match[str]) -> str:
    """An unbracketed "at" is prose, as in "look at example.com", unless something else hints at an address."""
    is_likely_email = (
        match[0] != " at "
        or re.search(_DOT, match["domain"])
        or _HANDLE.search(
            match.string, max(match.start() - _MAX_HANDLE_CHARS, 0), match.start()
        )
    )
    return "@" if is_likely_email else match[0]


def _replace_spelled_digits(match: re.Match[str]) -> str:
    if match[0].lower() in _ARTICLES:
        return match[0]
    return "".join(_DIGIT_BY_SPELLING[name] for name in re.findall(r"\w+", match[0]))


def _replace_digit_homoglyphs(match: re.Match[str]) -> str:
    """Replace lookalike letters with digits, leaving all-letter tokens such as "lol" unchanged."""
    return match[0] if match[0].isalpha() else match[0].translate(_LETTER_DIGITS)


def _make_transducer(
    pattern: str, replacement: Callable[[re.Match[str]], str], cue: str | None = None
) -> Transducer:
    """Build a transducer whose RE2 prefilter, `cue`, defaults to `pattern`.

    Pass `cue` if the pattern uses lookaround or possessive quantifiers, which RE2 does not support.
    """
    return Transducer(re.compile(pattern), replacement, cue or pattern)


DEOBFUSCATION_STEPS = (
    _make_transducer(_ESCAPED, lambda match: html.unescape(unquote(match[0]))),
    _make_transducer(_INVISIBLE, lambda match: ""),
    _make_transducer(
        _HOMOGLYPH_CANDIDATES,
        lambda match: "".join(map(_normalise_homoglyph, match[0])),
    ),
    _make_transducer(_bracketed_pattern("at|arroba|@"), lambda match: "@"),
    _make_transducer(
        rf" (?:at|AT|@) (?=(?P<domain>{_DOMAIN}))",
        _replace_bare_at,
        cue=rf" (?:at|AT|@) [\w-]+(?:\.|{_DOT})[\w-]",
    ),
    _make_transducer(
        rf"_(?i:at)_(?={_DOMAIN_LABEL}_(?i:dot)_)", lambda match: "@", cue="_(?i:at)_"
    ),
    _make_transducer(_DOT, lambda match: "."),
    _make_transducer(
        _NUMBER_LIKE, _replace_digit_homoglyphs, cue="[0-9][OoIl]|[OoIl][0-9]"
    ),
    _make_transducer(
        rf"\b{_DIGIT_NAME}(?:{_DIGIT_SEPARATOR}{_DIGIT_NAME})*+",
        _replace_spelled_digits,
        cue=_SPELLED_DIGITS_PREFILTER,
    ),
    _make_transducer(
        r"(?:plus|Plus|PLUS)(?<!\w....) ?(?=[0-9])",
        lambda match: "+",
        cue="(?i:plus) ?[0-9]",
    ),
)
