"""Detect benchmark contamination in documents using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles. A document contains the window only if it has all of them,
so with shingles ordered by ascending frequency, the prefix filter needs only the rarest one. Documents are joined on
those prefixes, candidates are pruned by length and position, and the remaining matches are verified
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import column_map, aliased_columns
from flightloom.llm.bloom import flag_possible_matches
from flightloom.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    key_columns,
    exclude_documents,
)
from flightloom.llm.text import (
    sanitised_text,
    expand_struct,
    lower_ascii,
    map_windows,
    extract_matches,
    window_starts,
)
from flightloom.operators.joins import join_group_summary
from flightloom.storage.scratch import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes ASCII letters are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Check each row of `docs_df` for overlap with a benchmark of any size that has `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or the whole item if shorter. Returns each row's key and:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a matching window;
    - `hits`, the `start` and `end` word positions of each match, and the sorted `item_ids` that matched;
    - `contaminated`, true if `n_hit` is positive and at least `min_hit_percent` percent of `n_words`.

    Null and empty texts have no words in either input. Item ids are deduplicated, and items with a null id count towards
    hits but are not listed. The corpus is scanned once, and only the context around benchmark shingles is shuffled.
    """
    shingle_words = min(SHINGLE_WORDS, window_words)
    shingles_df = materialize(
        _window_shingles(benchmark_df, window_words, shingle_words)
    )
    scanned_df = materialize(_scan(docs_df, shingles_df, window_words, shingle_words))
    candidates_df = scanned_df.filter("possible")
    matches_by_document = _find_window_matches(
        candidates_df, _select_rarest_shingles(shingles_df, candidates_df)
    ).groupBy(*DOCUMENT_KEY)
    hits_df = matches_by_document.agg(
        *aliased_columns(
            hits="sort_array(collect_set(struct(start, end)))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    return (
        join_on_document_key(
            scanned_df.filter("opens_row").select(*DOCUMENT_KEY, "n_words"), hits_df
        )
        .withColumns(
            column_map(
                hits="coalesce(hits, array())", item_ids="coalesce(item_ids, array())"
            )
        )
        .withColumn("n_hit", _count_covered(F.col("hits")))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all input columns."""
    return exclude_documents(
        docs_df, find_contamination(docs_df, benchmark_df).filter("contaminated")
    )


def _extract_words() -> Column:
    return extract_matches(lower_ascii(sanitised_text()), WORD_PATTERN)


def _window_shingles(
    benchmark_df: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the hashed `shingle` at each `offset` of each distinct `window` per benchmark item."""
    windows_df = benchmark_df.select(
        "item_id",
        F.explode(map_windows(_extract_words(), window_words, lambda w: w)).alias(
            "window"
        ),
    )
    shingles = F.posexplode(
        map_windows(F.col("window"), shingle_words, F.xxhash64)
    ).alias("offset", "shingle")
    return windows_df.filter("size(window) > 0").distinct().select("*", shingles)


def _scan(
    docs_df: DataFrame, shingles_df: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the shingle positions that the Bloom filter flags as `possible`, with enough context to verify a window.

    One position per input row, marked `opens_row`, is always kept so that rows without matches need no second scan.
    """
    short_widths_df = (
        shingles_df.select(F.size("window").alias("width"))
        .filter(f"width < {shingle_words}")
        .distinct()
    )
    widths = [shingle_words, *(row.width for row in short_widths_df.collect())]
    positions_df = (
        docs_df.select(
            expand_struct(F.struct(*key_columns(), _extract_words().alias("words")))
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "position", F.explode(window_starts(F.col("words"), F.col("width")))
        )
        .withColumn("shingle", F.expr("xxhash64(slice(words, position + 1, width))"))
        .withColumn("opens_row", F.expr(f"position = 0 AND width = {shingle_words}"))
    )
    context_radius = f"if(width = {shingle_words}, {window_words - shingle_words}, 0)"
    context_columns = aliased_columns(
        n_words="bigint(size(words))",
        context_start=f"greatest(position - {context_radius}, 0)",
        context=f"if(possible, slice(words, greatest(position - {context_radius}, 0) + 1, width + 2 * {context_radius}), NULL)",
    )
    filtered_df = flag_possible_matches(positions_df, "shingle", shingles_df).filter(
        "possible OR opens_row"
    )
    return filtered_df.select(
        *DOCUMENT_KEY, "position", "shingle", "possible", "opens_row", *context_columns
    )


def _select_rarest_shingles(
    shingles_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle in the corpus. Windows with an unseen shingle cannot match and are dropped."""
    frequencies_df = join_group_summary(
        shingles_df, candidates_df.groupBy("shingle").count(), ["shingle"]
    )
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    ).alias("rarest")
    prefixes_df = (
        frequencies_df.groupBy("item_id", "window")
        .agg(rarest)
        .filter("rarest.count > 0")
    )
    return prefixes_df.select("item_id", "window", "rarest.shingle", "rarest.offset")


def _find_window_matches(candidates_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    return (
        candidates_df.join(prefixes_df, "shingle")
        .filter("n_words >= size(window)")
        .withColumns(
            column_map(
                start="position - offset", end="position - offset + size(window)"
            )
        )
        .filter("start >= context_start AND end <= n_words")
        .filter(
            "slice(context, greatest(start - context_start, 0) + 1, size(window)) = window"
        )
    )


def _count_covered(hits: Column) -> Column:
    """Return the total length of the union of sorted intervals."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_interval(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc["reach"], hit["end"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], hit["start"]), max_end
        )

    return F.aggregate(hits, make_state(F.lit(0), F.lit(0)), merge_interval)[
        "covered"
    ].cast("long")
