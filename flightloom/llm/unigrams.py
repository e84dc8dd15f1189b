"""A word-level unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import literal, aliased_columns
from flightloom.llm.documents import DOCUMENT_KEY, MAX_BROADCAST_ROWS, key_columns
from flightloom.llm.ngrams import filter_most_frequent
from flightloom.llm.text import (
    sanitised_text,
    expand_struct,
    lower_ascii,
    extract_matches,
)
from flightloom.storage.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

MAX_BROADCAST_TOKEN_BYTES = 40


@dataclass(frozen=True)
class UnigramModel:
    """Training token frequencies (`token`, `count`), with the total and distinct token counts."""

    counts: DataFrame
    total: int
    distinct: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Fit the model by counting ASCII-lowercased words across all rows, plus one end token per text."""
    counts = materialize(_explode_tokens(docs).groupBy("token").count())
    total, distinct = counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    return UnigramModel(counts, total, distinct)


def compute_unigram_scores(
    docs: DataFrame, model: UnigramModel, max_broadcast_tokens: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the key, `n_tokens`, `n_known` and `log10_probability` of each distinct document.

    Token probability is (count + 1) / (total + distinct + 1). A null or empty text contains only the end token. Up to
    `max_broadcast_tokens` frequent tokens are broadcast, which keeps hot keys out of the shuffle join for the rest.
    """
    short_token_counts = model.counts.filter(
        F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES
    )
    partial_sums = (
        _explode_tokens(docs)
        .join(
            F.broadcast(filter_most_frequent(short_token_counts, max_broadcast_tokens)),
            "token",
            "left",
        )
        .groupBy(*DOCUMENT_KEY, F.when(F.isnull("count"), F.col("token")).alias("rare"))
        .agg(
            *aliased_columns(
                n="count(*)",
                ends=f"count_if(token = {literal(END_TOKEN)})",
                common="sum(log10(count + 1))",
            )
        )
    )
    # Rows already resolved by the broadcast join get a salted join key that avoids skew and matches no token.
    salted_key = F.coalesce("rare", F.concat_ws(" ", F.lit(""), *DOCUMENT_KEY))
    sum_exprs = aliased_columns(
        copies="sum(ends)",
        tokens="sum(n)",
        known="sum(if(rare IS NULL OR count IS NOT NULL, n, 0))",
        logarithms="sum(coalesce(common, n * log10(count + 1), 0))",
    )
    per_document = (
        partial_sums.join(model.counts, salted_key == F.col("token"), "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(*sum_exprs)
    )
    log_denominator = literal(math.log10(model.total + model.distinct + 1))
    score_exprs = aliased_columns(
        n_tokens="tokens div copies",
        n_known="known div copies",
        log10_probability=f"(logarithms - tokens * {log_denominator}) / copies",
    )
    return per_document.select(*DOCUMENT_KEY, *score_exprs)


def _explode_tokens(docs: DataFrame) -> DataFrame:
    tokens = F.array_append(
        extract_matches(lower_ascii(sanitised_text())), END_TOKEN
    ).alias("tokens")
    tokenized_docs = docs.select(expand_struct(F.struct(*key_columns(), tokens)))
    return tokenized_docs.select(
        *DOCUMENT_KEY, F.explode_outer("tokens").alias("token")
    )
