"""Apply a sequence of text rewrites while tracking character offsets back to the source."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Edit(NamedTuple):
    """A length-changing replacement: an output span and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of a pattern. Same-length replacements are aligned with the match character by character.

    Every text it changes must match `cue`, an RE2 prefilter pattern used to skip other texts in bulk.
    """

    pattern: re.Pattern[str]
    output: Callable[[re.Match[str]], str]
    cue: str = ""

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shift its offsets."""
        edits: list[Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class RewrittenText:
    """The `text` produced by applying a chain of transducers to a source string."""

    def __init__(self, source: str, transducers: Iterable[Transducer]) -> None:
        self.text = source
        self._steps: list[list[Edit]] = []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to the shortest source span that produced it."""
        for edits in reversed(self._steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Map a character position in one step's output to the input span that produced it."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
