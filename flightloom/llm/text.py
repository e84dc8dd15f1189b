"""Native Spark column expressions for text and arrays, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitised_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, in order. The default pattern matches words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the zero-based start index of each sliding window of `width` items. A shorter array is one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(items) - width, F.lit(0)))


def map_windows(
    items: Column, width: int, function: Callable[[Column], Column]
) -> Column:
    """Apply `function` to each sliding window of `width` items, in order. A shorter array is one window."""
    return let(
        items,
        lambda bound_items: F.transform(
            window_starts(bound_items, width),
            lambda start: function(F.slice(bound_items, start + 1, width)),
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside an array function, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns in a `select`, evaluating it once per row regardless of later filters or explodes."""
    return F.inline_outer(F.array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names."""
    return df.drop(*df.select(expand_struct(struct)).columns).select(
        "*", expand_struct(struct)
    )
