"""Language identification for documents that may mix languages.

A text is modelled as a sequence of short segments, each drawn from one language's byte n-gram model.
Expectation-maximisation estimates the mixture weights, and a language is added to the document's mixture only if it
improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.ngrams import byte_ngrams, count_ngrams
from flightloom.llm.text import sanitised_text, with_struct_fields
from flightloom.llm.workers import map_values
from flightloom.storage.scratch import materialize

UNDETERMINED = "und"

NGRAM_BYTES = 4
NGRAMS_PER_SEGMENT = 32
SMOOTHING = 0.05

# N-grams are hashed into a prime number of buckets, so a model takes about 0.5 MB per language for any corpus size.
NUM_BUCKETS = 130_003
MAX_LANGUAGES = 256

# Cap each segment's likelihood ratio at 10,000:1, so that a single foreign name cannot add a language to the mixture.
MAX_SEGMENT_EVIDENCE = math.log(10_000)
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

_RESULT_SCHEMA = "struct<lang_pred: string, score: double, languages: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a buckets-by-languages matrix of n-gram log probabilities."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train a byte n-gram model for each `lang`. Rows with a null language or no letters are ignored.

    Raises ValueError if there are more than `MAX_LANGUAGES` distinct languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter())
    ngram_counts = count_ngrams(
        labelled, _normalise_text(), NGRAM_BYTES, F.col("lang").cast("string")
    )
    by_bucket = ngram_counts.groupBy(
        "label", (F.col("gram") % NUM_BUCKETS).alias("bucket")
    )
    bucket_counts = materialize(by_bucket.agg(F.sum("count").alias("n")))
    languages = sorted(
        row.label
        for row in bucket_counts.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("label")) - 1
    )
    entries = bucket_counts.select(
        F.col("bucket").cast("int"),
        language_index.cast("short"),
        F.col("n").cast("float"),
    )
    buckets, language_indices, counts = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    matrix = np.zeros((NUM_BUCKETS, len(languages)), np.float32)
    matrix[buckets, language_indices] = counts
    # Smooth with a uniform distribution, so unseen n-grams get the same probability however much text a language has.
    matrix *= (1 - SMOOTHING) / matrix.sum(axis=0, dtype=np.float64)
    matrix += SMOOTHING / NUM_BUCKETS
    return LanguageProfiles(tuple(languages), np.log(matrix, out=matrix))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Add each text's `languages` in descending order of share, its primary language `lang_pred`, and a `score`.

    The score is the primary language's share times the probability that this portion is in that language.
    Each additional language must improve the log likelihood by more than `penalty` times the log of the text length.
    Ties go to the language that sorts first. A text that is null or has no letters gets `und` with score 0, as does
    every text if `profiles` has no languages. Reads only `text` and does not shuffle.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(
        text_bytes: bytes | None,
    ) -> tuple[str, float, list[tuple[str, float]]]:
        languages = broadcast_profiles.value.languages
        if text_bytes is None or not languages:
            return UNDETERMINED, 0.0, []
        log_likelihoods = _segment_log_likelihoods(
            text_bytes, broadcast_profiles.value.log_probabilities
        )
        weights, confidence = _select_mixture(
            log_likelihoods, penalty * math.log(len(text_bytes))
        )
        mixture = [
            (languages[i], float(weights[i]))
            for i in np.argsort(-weights, kind="stable")
            if weights[i]
        ]
        return mixture[0][0], min(mixture[0][1] * confidence, 1.0), mixture

    return with_struct_fields(
        docs,
        map_values(F.when(_has_letter(), _normalise_text()), identify, _RESULT_SCHEMA),
    )


def fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights to a segments-by-languages matrix by EM. Return the weights and their log likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_ITERATIONS):
        previous = weights
        weights = (
            weights * ((1 / (likelihoods @ weights)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(weights - previous).max() < TOLERANCE:
            break
    return weights, float(np.log(likelihoods @ weights).sum())


def _has_letter() -> Column:
    return sanitised_text().rlike(r"\p{L}")


def _normalise_text() -> Column:
    """Lower-case the text, strip digits and punctuation, and pad it so that a single letter yields an n-gram."""
    words = F.regexp_replace(
        F.lower(sanitised_text()), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "
    )
    return F.concat(F.lit(" "), words, F.lit("  ")).cast("binary")


def _segment_log_likelihoods(
    text_bytes: bytes, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each segment's log likelihood per language, relative to its most likely language and clipped."""
    blocks = [
        np.add.reduceat(
            log_probabilities.take(ngrams % NUM_BUCKETS, axis=0),
            np.arange(0, len(ngrams), NGRAMS_PER_SEGMENT),
        )
        for ngrams in byte_ngrams(text_bytes, NGRAM_BYTES)
    ]
    # Rescale because overlapping n-grams count each byte several times.
    log_likelihoods = np.concatenate(blocks, dtype=np.float64) / NGRAM_BYTES
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True),
        -MAX_SEGMENT_EVIDENCE,
    )


def _select_mixture(
    log_likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Select languages greedily. Return their weights (0 if unselected) and the confidence in the primary language."""
    likelihoods = np.exp(log_likelihoods)
    monolingual_scores = log_likelihoods.sum(axis=0)
    selected = [monolingual_scores.argmax()]
    best_score = monolingual_scores.max()
    weights = np.zeros(len(monolingual_scores))
    weights[selected] = 1
    for language in np.argsort(-fit_mixture_weights(likelihoods)[0], kind="stable"):
        if language not in selected:
            candidate_weights, candidate_score = fit_mixture_weights(
                likelihoods[:, [*selected, language]]
            )
            if candidate_score - best_score <= penalty:
                break
            selected = [*selected, language]
            best_score = candidate_score
            weights[selected] = candidate_weights

    primary = weights.argmax()
    weighted_scores = (
        likelihoods[:, primary] * weights[primary] / (likelihoods @ weights)
    ) @ log_likelihoods
    return weights, math.exp(
        weighted_scores[primary] - np.logaddexp.reduce(weighted_scores)
    )
