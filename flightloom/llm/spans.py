"""Utilities for annotating and masking the text spans detected by a scanner."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.text import sanitised_text, with_struct_fields
from flightloom.llm.workers import map_values


class Span(NamedTuple):
    """A range of code points [`start`, `end`). A `plain` span matches a fixed pattern in the unmodified text."""

    start: int
    end: int
    kind: str
    plain: bool = True


SpanScanner = Callable[[str], list[Span]]

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, plain: boolean>>"


def with_spans(docs: DataFrame, scanner: SpanScanner, prefilter: str = "") -> DataFrame:
    """Add the `spans` that `scanner` finds in each text. Any text with spans must match the RE2 pattern `prefilter`."""
    return with_struct_fields(
        docs,
        F.struct(
            F.coalesce(
                map_values(sanitised_text(), scanner, _SPANS_SCHEMA, prefilter),
                F.array(),
            ).alias("spans")
        ),
    )


def with_masked_text(
    docs: DataFrame, scanner: SpanScanner, prefilter: str = ""
) -> DataFrame:
    """Mask the spans that `scanner` finds in `text` and update `n_chars` if present. Other rows are unchanged."""

    def mask_text(text: str) -> str | None:
        return mask_spans(text, spans) if (spans := scanner(text)) else None

    masked_text = map_values(sanitised_text(), mask_text, "string", prefilter)
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    return docs.withColumns(
        {
            name: F.coalesce(updates[name].cast(dtype), name)
            for name, dtype in docs.dtypes
            if name in updates
        }
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    """
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def drop_contained_spans(
    candidates: Iterable[Span], known_spans: Iterable[Span]
) -> list[Span]:
    """Return the candidates that are not contained in a known span or in another candidate."""
    tagged_spans = [(span, False) for span in known_spans] + [
        (span, True) for span in candidates
    ]
    retained_spans, max_end = [], 0
    for span, is_candidate in sorted(
        tagged_spans, key=lambda item: (item[0].start, -item[0].end, item[1])
    ):
        if is_candidate and span.end > max_end:
            retained_spans.append(span)
        max_end = max(max_end, span.end)
    return retained_spans
