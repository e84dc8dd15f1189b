"""Tests for secret and PII detection. All credentials, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
import uuid

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import personal_data, queries, secret_scan
from flightloom.llm.disguises import DIGIT_NAMES, DEOBFUSCATION_STEPS
from flightloom.llm.spans import Span, mask_spans
from flightloom.llm.transducers import RewrittenText, Transducer
from flightloom.llm.vocabularies import RankVocabulary, get_vocabulary_path
from tests.support import rows


def extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text, rules):
    """Return the spans of regex matches that pass validation, in rule order."""
    active_rules = {
        kind: rule for kind, rule in rules.items() if kind != "email" or "@" in text
    }
    matches = {
        kind: filter(is_valid, re.finditer(pattern, text))
        for kind, (pattern, is_valid) in active_rules.items()
    }
    return [Span(*match.span(), kind) for kind in matches for match in matches[kind]]


def make_text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return RankVocabulary(get_vocabulary_path(queries.SECRET_VOCABULARY).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=make_text_strategy(
        "token",
        "ſecret",
        "API_KEY",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "0123456",
        "abcdef",
        "XYZ",
        "é",
    )
)
def test_plain_secret_spans_match_reference_patterns(vocabulary, text):
    spans = secret_scan.scan_text(text, vocabulary)
    assert [span for span in spans if span.plain] == sorted(
        find_pattern_spans(text, SECRET_PATTERNS)
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    make_text_strategy(
        "a",
        "b.c",
        "@",
        ".",
        "_",
        "-",
        "+",
        " ",
        "(",
        "1",
        "0",
        "25.",
        "256",
        "4111",
        "1111",
        "٣",
        " dot ",
    )
)
def test_plain_pii_spans_match_reference_patterns(text):
    spans = personal_data.scan_text(text)
    assert [span for span in spans if span.plain] == sorted(
        find_pattern_spans(text, PII_PATTERNS)
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "extra", [string.ascii_uppercase, string.ascii_uppercase + "+/", ""]
)
def test_detects_random_strings(vocabulary, extra):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_lowercase + string.digits + extra, k=36))
        for _ in range(300)
    ]
    detected = [
        secret_scan.scan_text(f"use {key}.", vocabulary)
        == [Span(4, 40, "random", False)]
        for key in keys
    ]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_lowercase, 32),
        (string.ascii_uppercase, 32),
        (string.ascii_letters, 20),
        (string.ascii_letters + string.digits, 16),
    ],
)
def test_detects_short_and_alphabetic_keys(vocabulary, alphabet, length):
    # The keys are synthetic.
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    detected = [
        secret_scan.scan_text(f"use {key}.", vocabulary)
        == [Span(4, 4 + length, "random", False)]
        for key in keys
    ]
    assert sum(detected) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")),
        f"jobs/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.net')}/logs",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "AbstractXMLHttpRequestFactoryV",
        "getElementsByTagNameInUtf8Mode",
        "MAX_RETRY_COUNT_PER_HOST_V2",
        "usr/lib/x86_64-linux-gnu/libz",
        "backup_20240131T235959Z_0042",
        "Donaudampfschifffahrtskapitaen",
    ],
)
def test_ignores_digests_and_identifiers(vocabulary, harmless):
    assert secret_scan.scan_text(f"see {harmless} here", vocabulary) == []


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)example(.)org"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim77 at example.org"),
        ("email", "kim＠ex\N{CYRILLIC SMALL LETTER A}mple．org"),
        ("email", "k\N{ZERO WIDTH SPACE}im@example.org"),
        ("ip", "one nine two dot zero dot two dot 7"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 1111 111 One"),
        ("card", "４１１１ 𝟏𝟏𝟏𝟏–1111 ١١١١"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "+49 drei null 555 null eins neun neun"),
        ("phone", "five-five-five 010 0199"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    prefix = "😀 one, two [dot] a\N{SOFT HYPHEN}b; see "
    text = f"{prefix}{disguised} today"
    spans = personal_data.scan_text(text)
    assert Span(len(prefix), len(prefix) + len(disguised), kind, plain=False) in spans
    assert mask_spans(text, spans) == f"{prefix}[{kind.upper()}] today"


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet at five. Then go",
        "one, two dot com",
        "Привет, мир",
        "one order 5550100199",
    ],
)
def test_ignores_ordinary_prose(text):
    assert personal_data.scan_text(text) == []


@settings(max_examples=300, deadline=None, database=None)
@given(make_text_strategy("a", "b", "x", "-"), make_text_strategy("a", "b", "x", "-"))
def test_tracks_offsets_through_shrinking_expanding_and_deleting_steps(prefix, suffix):
    replacements = {"-+": "", "a": "bbb", "bb": "c"}
    steps = [
        Transducer(re.compile(pattern), lambda match: replacements[match.re.pattern])
        for pattern in replacements
    ]
    rewritten = RewrittenText(f"{prefix}<a-b>{suffix}", steps)
    start = rewritten.text.index("<")
    end = rewritten.text.index(">") + 1
    assert rewritten.source_span(start, end) == (len(prefix), len(prefix) + 5)


# All addresses and numbers are synthetic.
@pytest.mark.parametrize(
    ("hidden", "kind"),
    [
        ("&#107;im&#64;example&#x2E;org", "email"),
        ("kim&commat;example&period;org", "email"),
        ("kim%40example.org", "email"),
        ("kim_AT_example_DOT_org", "email"),
        ("4lll 1I11 1111 111l", "card"),
        ("+1 2O2 555 O1OO", "phone"),
        ("2o3.0.ll3.7", "ip"),
    ],
)
def test_escapes_and_digit_homoglyphs_map_to_source_offsets(hidden, kind):
    assert personal_data.scan_text(f"Use {hidden} today") == [
        (4, 4 + len(hidden), kind, False)
    ]


@pytest.mark.parametrize(
    "text",
    ["row.created_at_utc.year", "lol lol lool", "5l of oil, 10%40 &#33;", "a_dot_b"],
)
def test_ignores_identifiers_and_words_resembling_obfuscated_pii(text):
    assert not personal_data.scan_text(text)


def generate_obfuscated_texts(num_texts):
    """Generate short random texts from fragments of obfuscation patterns and PII."""
    rng = random.Random(0)
    symbols = [
        *" .-+@_,[]()",
        " ",
        "a",
        "bc",
        "é",
        "о",
        "٣",
        "\N{SOFT HYPHEN}",
        "%40",
        "&#64;",
        "&period;",
    ]
    words = [
        "at",
        " at ",
        " AT ",
        "_at_",
        "dot",
        " dot ",
        "_DOT_",
        "Punkt",
        "plus",
        "un",
        "Uno",
        "b.org",
        "b-c.de",
    ]
    numbers = [
        *"01OolI",
        "1.2.",
        "3.4",
        "4111 1111 ",
        "1111-1111",
        "4222222222222",
        "+1555",
        "0100199",
    ]
    fragment_pools = [symbols, symbols, words, numbers, " ".join(DIGIT_NAMES).split()]
    return [
        "".join(map(rng.choice, rng.choices(fragment_pools, k=rng.randrange(7))))
        for _ in range(num_texts)
    ]


def test_deobfuscation_steps_only_change_text_matching_their_prefilter():
    texts = [*generate_obfuscated_texts(100_000), "[POİNT]", "[poınt]"]
    for step in DEOBFUSCATION_STEPS:
        changed = [text for text in texts if step.apply(text)[0] != text]
        assert changed and all(pc.match_substring_regex(changed, step.cue).to_pylist())
