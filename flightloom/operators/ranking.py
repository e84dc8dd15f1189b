"""Exact quality metrics of a binary classifier, for several models or data splits at once.

Scored rows have the columns `score` and `label` (boolean). They are first aggregated into a curve, with one row per
group and distinct score, and every metric is an aggregate of that curve. Scores are never binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.functions.numbers import ratio, ratio_or_zero, rounded_fraction
from flightloom.operators.ordered import MAX_GROUP_ROWS, with_running_totals
from flightloom.storage.scratch import materialize

# Lower bound on the base rate, so that lift avoids division by zero when there are no positive rows.
MIN_BASE_RATE = 1e-9


def build_score_curve(
    scored: DataFrame, group_cols: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count `cases` and `positives` per group and score, with running sums by descending score and group totals."""
    histogram = scored.groupBy(*group_cols, "score").agg(
        *aliased_columns(cases="count(*)", positives="count_if(label)")
    )
    return with_running_totals(
        histogram, group_cols, [F.desc("score")], ["cases", "positives"], max_rows
    )


def find_best_f1_threshold(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `threshold` per group that maximizes the F1 of 'score >= threshold', choosing the lowest on ties."""
    f1 = ratio("2 * running_positives", "running_cases + total_positives")
    candidate = (
        f"struct({f1} AS f1, -score AS lowness, score AS threshold, running_positives AS true_positives,"
        " running_cases AS predicted_positives, total_positives AS actual_positives)"
    )
    return (
        curve.groupBy(*group_cols)
        .agg(*aliased_columns(best=f"max({candidate})"))
        .select(*group_cols, "best.*")
        .drop("lowness")
    )


def compute_curve_metrics(
    curve: DataFrame, group_cols: Sequence[str], threshold: str | None = None
) -> DataFrame:
    """Compute row counts, base rate, mean score, ROC AUC, average precision and Brier score per group, unrounded.

    Tied scores count half in the AUC, which is null when a class is missing. Given a `threshold` expression,
    the precision and recall of 'score >= threshold' are added, each 0 when its denominator is 0.
    """
    negatives = "(cases - positives)"
    concordant_pairs = f"sum({negatives} * (running_positives - positives / 2))"
    metrics = {
        "rows": "sum(cases)",
        "positive_rows": "sum(positives)",
        "base_rate": ratio("sum(positives)", "sum(cases)"),
        "mean_score": ratio("sum(score * cases)", "sum(cases)"),
        "auc": ratio(concordant_pairs, f"double(sum(positives)) * sum({negatives})"),
        "avg_precision": ratio(
            "sum(positives * (running_positives / running_cases))", "sum(positives)"
        ),
        "brier": ratio(
            f"sum(positives * pow(1 - score, 2) + {negatives} * pow(score, 2))",
            "sum(cases)",
        ),
    }
    if threshold is not None:
        threshold_filter = f"FILTER (WHERE score >= {threshold})"
        metrics["precision_at_t"] = ratio_or_zero(
            f"sum(positives) {threshold_filter}", f"sum(cases) {threshold_filter}"
        )
        metrics["recall_at_t"] = ratio_or_zero(
            f"sum(positives) {threshold_filter}", "sum(positives)"
        )
    return curve.groupBy(*group_cols).agg(*aliased_columns(**metrics))


def find_recall_thresholds(
    curve: DataFrame, group_cols: Sequence[str], recall_pcts: Sequence[int]
) -> DataFrame:
    """Return the highest threshold per group that reaches each target recall percentage, with its metrics."""
    crosses_target_recall = (
        "100 * (running_positives - positives) < target_recall_pct * total_positives"
        " AND target_recall_pct * total_positives <= 100 * running_positives"
    )
    return (
        curve.filter("positives > 0")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, recall_pcts))})) AS target_recall_pct",
        )
        .filter(crosses_target_recall)
        .selectExpr(
            *group_cols,
            "target_recall_pct",
            "score AS threshold",
            "running_cases / total_cases AS flagged_share",
            "running_positives / running_cases AS precision_at_t",
            "running_positives / total_positives AS recall_at_t",
        )
    )


def compute_top_decile_metrics(
    scored: DataFrame,
    curve: DataFrame,
    group_cols: Sequence[str],
    tiebreaker_col: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute precision and lift for each group's top decile by score, which contains at least one row.

    The curve gives the decile's cutoff score. Only the rows tied at that score are ranked, by the unique column
    `tiebreaker_col`, which avoids sorting the full table.
    """
    cutoffs = materialize(
        curve.selectExpr(
            *group_cols,
            "score",
            "total_cases AS rows",
            "total_positives AS positive_rows",
            "greatest(total_cases div 10, 1) AS top_rows",
            "running_cases AS rows_to_cut",
            "running_cases - cases AS rows_above",
            "running_positives - positives AS positives_above",
        ).filter("rows_above < top_rows AND top_rows <= rows_to_cut")
    )
    tied = scored.select(*group_cols, "score", "label", tiebreaker_col).join(
        cutoffs, [*group_cols, "score"]
    )
    ranked = with_running_totals(
        tied.withColumn("place", F.lit(1)),
        group_cols,
        [tiebreaker_col],
        ["place"],
        max_rows,
    )
    expected_positives = (
        f"top_rows * greatest(double(positive_rows), {MIN_BASE_RATE}D * rows)"
    )
    return (
        ranked.filter("rows_above + running_place <= top_rows")
        .groupBy(*group_cols, "rows", "positive_rows", "top_rows")
        .agg(*aliased_columns(top_positives="max(positives_above) + count_if(label)"))
        .selectExpr(
            *group_cols,
            "rows",
            "top_rows",
            "top_positives",
            f"{rounded_fraction(ratio('top_positives', 'top_rows'))} AS top_precision",
            f"round({ratio('double(top_positives) * rows', expected_positives)}, 2) AS lift",
        )
    )
