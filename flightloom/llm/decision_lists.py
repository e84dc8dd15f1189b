"""Decision lists learned by sequential covering.

Each rule is a conjunction of threshold conditions. It is grown on two thirds of the examples by information gain and
pruned on the other third. The examples it covers are then removed, and the next rule is learned from the rest. Every
step is one Spark aggregation over the remaining examples; only histograms are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightloom.functions.expressions import case_when, literal, aliased_columns
from flightloom.storage.scratch import materialize

# Candidate thresholds lie between bins that are about 2% wide, regardless of feature scale.
BINS_PER_OCTAVE = 32


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature with a threshold. Null values never match."""

    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each of which predicts the positive class."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Build a CASE expression that returns the description of the first matching rule, or null if none matches."""
        branches = {
            " and ".join(map(str, rule)): _rule_to_sql(rule) for rule in self.rules
        }
        return case_when(branches) if branches else "CAST(NULL AS STRING)"


def learn_decision_list(
    examples_df: DataFrame,
    features: Sequence[str],
    target: Column,
    fold: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules that predict when the boolean `target` is true. Rows with a null target are ignored.

    `features` names finite numeric columns, and the integer `fold` assigns rows to the growing or pruning set.
    Training stops at the first rule with precision below `min_precision`. Ties between thresholds are broken by
    the widest relative gap. The list is empty unless both classes are present.
    """
    feature_columns = [F.col(feature).cast("double") for feature in features]
    labelled_df = examples_df.select(
        *feature_columns,
        target.alias("_target"),
        (F.pmod(fold, F.lit(3)) == 0).alias("_pruning"),
    )
    remaining_df = materialize(labelled_df.filter("_target IS NOT NULL"))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            remaining_df.filter("NOT _pruning"), features, max_conditions
        )
        rule = unpruned_rule and _prune_rule(remaining_df, unpruned_rule, min_precision)
        if not rule:
            break
        rules.append(rule)
        remaining_df = remaining_df.filter(f"({_rule_to_sql(rule)}) IS NOT TRUE")
    return DecisionList(tuple(rules))


def _rule_to_sql(rule: Rule) -> str:
    return (
        " AND ".join(
            f"`{condition.feature}` {condition.operator} {literal(condition.threshold)}"
            for condition in rule
        )
        or "true"
    )


def _grow_rule(
    examples_df: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add up to `max_conditions` conditions, stopping when no negatives are covered or no split has any gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        histograms = _build_histograms(examples_df.filter(_rule_to_sql(rule)), features)
        splits = [
            split
            for feature in features
            for split in _candidate_splits(feature, histograms[feature])
        ]
        best_split = max(
            splits, key=lambda split: (split.gain, split.gap), default=None
        )
        if best_split is None:
            break
        rule += (best_split.condition,)
        if not best_split.wrong:
            break
    return rule


def _build_histograms(
    examples_df: DataFrame, features: Sequence[str]
) -> dict[str, list[Row]]:
    """Return the value range and class counts of each feature's logarithmic bins. Nulls get a separate bin."""
    bins = (
        examples_df.unpivot("_target", list(features), "feature", "value")
        .groupBy(
            "feature",
            F.signum("value"),
            F.floor(F.log2(F.abs("value")) * BINS_PER_OCTAVE),
        )
        .agg(
            *aliased_columns(
                low="min(value)",
                high="max(value)",
                right="count_if(_target)",
                wrong="count_if(NOT _target)",
            )
        )
        .collect()
    )
    return {
        feature: [row for row in bins if row.feature == feature] for feature in features
    }


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    gap: float
    wrong: int


def _candidate_splits(feature: str, bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits on one feature that improve precision and cover at least two positive examples."""
    sorted_bins = sorted(
        (row for row in bins if row.low is not None), key=lambda row: row.low
    )
    total_positives = sum(row.right for row in bins)
    total_rows = sum(row.right + row.wrong for row in bins)
    for operator, scan_bins in (("<=", sorted_bins), (">", sorted_bins[::-1])):
        positives = negatives = 0
        for current_bin, next_bin in pairwise(scan_bins):
            positives = positives + current_bin.right
            negatives = negatives + current_bin.wrong
            if positives >= 2 and positives * total_rows > total_positives * (
                positives + negatives
            ):
                lower = min(current_bin.high, next_bin.high)
                upper = max(current_bin.low, next_bin.low)
                gain = positives * math.log2(
                    positives * total_rows / (total_positives * (positives + negatives))
                )
                gap = (upper - lower) / (abs(upper) + abs(lower))
                yield _Split(
                    Condition(feature, operator, _choose_round_threshold(lower, upper)),
                    gain,
                    gap,
                    negatives,
                )


def _choose_round_threshold(lower: float, upper: float) -> float:
    """Return a threshold with few significant digits in the middle half of the interval, falling back to `lower`."""
    midpoint = (lower + upper) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (upper - lower) / 4 and value < upper
        ),
        lower,
    )


def _prune_rule(
    examples_df: DataFrame, unpruned_rule: Rule, min_precision: float
) -> Rule:
    """Return the rule prefix that scores best on the pruning set, or an empty rule if it is below `min_precision`."""
    prefixes = [unpruned_rule[:length] for length in range(len(unpruned_rule) + 1)]
    coverage_exprs = [F.expr(f"count_if({_rule_to_sql(rule)})") for rule in prefixes]
    counts = {
        (row[0], row[1]): row[2:]
        for row in examples_df.groupBy("_pruning", "_target")
        .agg(*coverage_exprs)
        .collect()
    }

    def count_by_class(length: int, *folds: bool) -> list[int]:
        return [
            sum(
                counts[fold, label][length] for fold in folds if (fold, label) in counts
            )
            for label in (True, False)
        ]

    def score_rule(positives: int, negatives: int) -> float:
        return (positives - negatives) / (positives + negatives + 2)

    best_length = max(
        range(1, len(prefixes)),
        key=lambda n: (
            score_rule(*count_by_class(n, True)),
            score_rule(*count_by_class(n, True, False)),
        ),
    )
    # Rare positives may all fall in the growing set. Only then is that set included in the precision check.
    positives, negatives = (
        count_by_class(best_length, True)
        if count_by_class(0, True)[0]
        else count_by_class(best_length, True, False)
    )
    return (
        prefixes[best_length]
        if positives and positives >= min_precision * (positives + negatives)
        else ()
    )
