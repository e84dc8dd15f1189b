"""Grade document toxicity using ordinal regression on words and word stems."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import literal, is_in
from flightloom.llm.ordinal import TrainingExamples, fit_cumulative_link
from flightloom.llm.text import (
    sanitised_text,
    let,
    map_windows,
    extract_matches,
    with_struct_fields,
)
from flightloom.storage.scratch import materialize

# Longer words are split at the maximum term length, so that model size is bounded by the number of terms.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]{1,40}"
STEM_CHARS = 5

# A text's distinct words and stems. Stems let the model generalise to unseen forms of a word.
_TERMS_EXPR = f"""transform(
    array(regexp_extract_all(lower(coalesce(text, '')), {literal(TERM_PATTERN)}, 0)),
    words -> array_union(words, transform(words, word -> substring(word, 1, {STEM_CHARS})))
)[0]"""

DEDUP_SHINGLE_WORDS = 5

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000
MAX_GRADES = 20

# A term qualifies as a feature only if it at least doubles the odds of a high grade.
MIN_ODDS_RATIO = 2

# This G statistic corresponds to a p-value of about 1e-4. Below it, the term's prior is shrunk by a steep power law;
# otherwise the many spuriously correlated terms would together outweigh the predictive ones.
G_TEST_THRESHOLD = 15
SHRINKAGE_EXPONENT = 4

# Every term contributes to the score, but only those that change the odds by about 10% or more are listed as evidence.
EVIDENCE_WEIGHT = 0.1


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: ascending grades, thresholds between adjacent grades, and weights shared by all thresholds."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Fit a model to `labels`, which has `doc_id` and a numeric column with at most `MAX_GRADES` ordered grades.

    At most `max_examples` labels are sampled by id hash. Spark selects the `max_terms` most predictive terms, and the
    solver receives only their presence in each example. Exact duplicates and most near-duplicates count once;
    otherwise every word of a frequently duplicated insult would look toxic. Null ids and grades are ignored, and
    conflicting labels resolve to the highest. With fewer than two grades, the model predicts the only grade, or 0.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade_column).cast("double").alias("grade")
    ).dropna()
    sample = _sample_by_hash(
        materialize(valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))),
        max_examples,
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    min_hash = F.array_min(
        map_windows(extract_matches(sanitised_text()), DEDUP_SHINGLE_WORDS, F.xxhash64)
    )
    deduplicated = (
        texts.withColumn("min_hash", min_hash)
        .groupBy("grade", "min_hash")
        .agg(F.max("text").alias("text"))
    )
    examples = materialize(deduplicated.selectExpr("grade", f"{_TERMS_EXPR} AS terms"))
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"{grade_column} has more than {MAX_GRADES} different values")
    if len(grade_counts) < 2:
        return SeverityModel(tuple(grade_counts) or (0.0,), (), {})

    strengths = _select_predictive_terms(examples, grade_counts, max_terms)
    example_counts = examples.groupBy(
        "grade", _filter_known_terms("terms", list(strengths)).alias("terms")
    ).count()
    table = (
        example_counts.orderBy(F.xxhash64("grade", "terms"))
        .limit(max_examples)
        .toArrow()
    )
    terms = table["terms"].combine_chunks()
    sparse_examples = TrainingExamples(
        grades=np.searchsorted(list(grade_counts), table["grade"].to_numpy()),
        counts=table["count"].to_numpy(),
        rows=pc.list_parent_indices(terms).to_numpy(),
        features=pc.index_in(
            terms.flatten(), pa.array(list(strengths), pa.string())
        ).to_numpy(),
    )
    # Scale each term's prior by its association strength, so that weakly supported terms are regularised more.
    weights, thresholds = fit_cumulative_link(
        sparse_examples, np.array(list(strengths.values()))
    )
    return SeverityModel(
        tuple(grade_counts),
        tuple(thresholds.tolist()),
        dict(zip(strengths, weights.tolist())),
    )


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `grade_probabilities`, `expected_severity`, the median `grade`, and a `toxic` flag for grades above the lowest.

    `toxic_probability` is the probability of any grade above the lowest, and `evidence` lists the text's terms with an
    absolute weight of at least `EVIDENCE_WEIGHT`. Null or empty texts have no evidence and get the baseline prediction.
    Ties go to the lower grade. The model is applied as a column expression, without a shuffle.
    """
    weights = F.from_json(F.lit(json.dumps(model.weights)), "map<string, double>")

    def predict(evidence: Column, score: Column) -> Column:
        exceedance_probs = [
            1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds
        ]
        grade_probs = [
            prob_at_least - prob_above
            for prob_at_least, prob_above in pairwise(
                [F.lit(1.0), *exceedance_probs, F.lit(0.0)]
            )
        ]
        grade_index = sum(
            ((score > threshold).cast("int") for threshold in model.thresholds),
            F.lit(0),
        )
        return F.struct(
            F.array(*grade_probs).alias("grade_probabilities"),
            sum(prob * grade for prob, grade in zip(grade_probs, model.grades)).alias(
                "expected_severity"
            ),
            F.lit(list(model.grades))[grade_index].alias("grade"),
            (grade_index > 0).alias("toxic"),
            (1 - grade_probs[0]).alias("toxic_probability"),
            evidence.alias("evidence"),
        )

    def predict_from_terms(terms: Column) -> Column:
        score = F.aggregate(
            terms, F.lit(0.0), lambda total, term: total + weights[term]
        )
        evidence = F.filter(terms, lambda term: F.abs(weights[term]) >= EVIDENCE_WEIGHT)
        return let(score, lambda bound_score: predict(evidence, bound_score))

    return with_struct_fields(
        docs,
        let(_filter_known_terms(_TERMS_EXPR, list(model.weights)), predict_from_terms),
    )


def _filter_known_terms(terms_expr: str, vocabulary: list[str]) -> Column:
    return F.expr(
        f"sort_array(filter({terms_expr}, term -> {is_in('term', vocabulary or [None])}))"
    )


def _sample_by_hash(labels: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest id hashes. A conservative prefilter keeps the final sort small."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    return (
        labels.filter(hash_fraction <= (2 * limit + 100) / max(labels.count(), 1))
        .orderBy(hash_fraction, "doc_id")
        .limit(limit)
    )


def _select_predictive_terms(
    examples: DataFrame, grade_counts: dict[float, int], limit: int
) -> dict[str, float]:
    """Return the `limit` terms most significantly associated with high grades, each with its strength at its best cutoff.

    The strength is the log odds ratio, shrunk if the association is not significant. Non-significant terms must occur
    in more than one high-grade example, since a single example cannot distinguish an insult from its other words.
    """
    total = sum(grade_counts.values())

    def score_association(cutoff: float) -> Column:
        total_high = sum(
            count for grade, count in grade_counts.items() if grade > cutoff
        )
        high = F.count_if(F.col("grade") > cutoff)
        low = F.count_if(F.col("grade") <= cutoff)
        other_high = total_high - high
        other_low = total - total_high - low
        g_statistic = 2 * (
            _binomial_log_likelihood(high, low)
            + _binomial_log_likelihood(other_high, other_low)
            - _binomial_log_likelihood(F.lit(total_high), F.lit(total - total_high))
        )
        odds_ratio = (
            (high + 0.5) * (other_low + 0.5) / ((low + 0.5) * (other_high + 0.5))
        )
        is_predictive = (odds_ratio >= MIN_ODDS_RATIO) & (
            (high > 1) | (g_statistic >= G_TEST_THRESHOLD)
        )
        strength = (
            F.log(odds_ratio)
            * F.least(g_statistic / G_TEST_THRESHOLD, F.lit(1.0)) ** SHRINKAGE_EXPONENT
        )
        return F.when(
            is_predictive, F.struct(g_statistic.alias("g"), strength.alias("strength"))
        )

    best_association = F.array_max(
        F.array(*map(score_association, list(grade_counts)[:-1]))
    ).alias("best")
    scored_terms = (
        examples.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(best_association)
        .dropna()
    )
    return dict(
        scored_terms.orderBy(F.desc("best.g"), "term")
        .select("term", "best.strength")
        .take(limit)
    )


def _binomial_log_likelihood(high: Column, low: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(count, high + low))).otherwise(0)
        for count in (high, low)
    )
