"""Document quality: text statistics, two fixed rules, and a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import column_map
from flightloom.llm.bloom import flag_possible_matches
from flightloom.llm.decision_lists import DecisionList, learn_decision_list
from flightloom.llm.documents import prepare_join_side, key_columns
from flightloom.llm.text import (
    WORD_PATTERN,
    sanitised_text,
    let,
    extract_matches,
    window_starts,
    with_struct_fields,
)
from flightloom.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WIDTH = 3

# Character classes to count. They must not include a-z or whitespace, which are stripped before counting.
CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{N}",
    "n_punctuation": r"\p{P}",
}

RATIOS = {
    "mean_word_length": "try_divide(word_chars, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "punctuation_share": "try_divide(n_punctuation, word_chars)",
}
FEATURES = ("n_words", *RATIOS)

BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics to every row, without a shuffle. All counts are 0 for a null or empty text.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_lines` and `n_dup_lines`: lines that contain a word, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a three-word window that occurs more than once in the text.
    - One count per entry in `CHARACTER_COUNTS`.
    """
    return with_struct_fields(docs, let(sanitised_text(), _compute_text_statistics))


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rejection rules from all labelled documents that pass the fixed rules.

    `labels` has `doc_id` and `quality`, which is 0 for a bad document. Null ids and labels are ignored, and
    conflicting labels resolve to the lowest quality. Without labels, no rules are learned.
    """
    doc_labels = prepare_join_side(
        labels.groupBy("doc_id").agg((F.min("quality").cast("int") == 0).alias("bad"))
    )
    passing = (
        statistics.filter(f"NOT ({BASE_FAILED})")
        .withColumns(column_map(**RATIOS))
        .select("doc_id", *FEATURES)
    )
    # Assign folds by feature hash, so that duplicate texts cannot leak between training and validation.
    return learn_decision_list(
        passing.join(doc_labels, "doc_id"),
        FEATURES,
        F.col("bad"),
        F.xxhash64(*FEATURES),
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `RATIOS`, `base_failed`, `rejected_by` (the learned rule that rejected the document) and `kept`."""
    return (
        statistics.withColumns(column_map(**RATIOS, base_failed=BASE_FAILED))
        .withColumn("rejected_by", F.when(~F.col("base_failed"), F.expr(rules.sql())))
        .withColumn("kept", F.expr("NOT base_failed AND rejected_by IS NULL"))
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the key, statistics and quality verdict of every row, using rules learned from the labelled rows.

    The texts are read once. Null and empty texts fail the fixed rules, and duplicate rows get the same verdict.
    """
    statistics = materialize(
        with_text_statistics(docs.select(*key_columns(), "text")).drop("text")
    )
    return apply_quality_rules(statistics, learn_quality_rules(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns. Text is never shuffled.

    One scan computes statistics for the rows that may have a label, and a second filters by the learned rules.
    """
    hashed_id = F.xxhash64(F.col("doc_id").cast("string")).alias("hashed_id")
    flagged = flag_possible_matches(
        docs.select("doc_id", "text", hashed_id), "hashed_id", labels.select(hashed_id)
    )
    rules = learn_quality_rules(
        with_text_statistics(flagged.filter("possible")), labels
    )
    statistics = with_text_statistics(docs.select("text", F.struct("*").alias("row")))
    return apply_quality_rules(statistics, rules).filter("kept").select("row.*")


def _compute_text_statistics(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: F.regexp_count(parts["unusual"], F.lit(pattern))
                for name, pattern in CHARACTER_COUNTS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = F.struct(
        extract_matches(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
    )
    return let(parts, compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting to find duplicates in O(n log n).

    Each window is first sorted as a long, with its hash in the high 32 bits and its start index in the low 32 bits.
    The few that share a hash are sorted again by their words, so hash collisions do not affect the count.
    """

    def encode_window(start: Column) -> Column:
        window_hash = F.hash(
            *(F.get(words, start + offset) for offset in range(REPEAT_WIDTH))
        )
        return F.shiftleft(window_hash.cast("long"), 32) + start

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WIDTH)).alias("words"),
            start.alias("start"),
        )

    candidates = _filter_repeated(
        F.transform(window_starts(words, REPEAT_WIDTH), encode_window),
        lambda n: F.shiftright(n, 32),
    )
    repeats = _filter_repeated(
        F.transform(candidates, decode_window), lambda window: window["words"]
    )
    word_indices = F.transform(
        repeats,
        lambda window: F.array(*(window["start"] + n for n in range(REPEAT_WIDTH))),
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. `key` must be the items' leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), keep_duplicates)
