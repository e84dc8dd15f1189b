"""Evaluation of departure delay forecasts on the validation and test splits.

A forecast table has one row per `forecast` and flight, with `split_name`, `flight_id`, `label` and `score`. Scores can
come from a trained model or, as a baseline, from the trailing delay rates alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from flightloom.functions.expressions import literal
from flightloom.functions.numbers import rounded_fraction
from flightloom.ml.splits import LABEL, TEST, VAL, only
from flightloom.operators import ranking
from flightloom.storage.scratch import materialize

HISTORY_FORECASTS = {
    "route": "route_delay_rate_30d",
    "carrier": "carrier_delay_rate_30d",
}
GROUP_COLUMNS = ("forecast", "split_name")


def build_forecasts(
    split_df: DataFrame, score_columns: Mapping[str, str] = HISTORY_FORECASTS
) -> DataFrame:
    """Unpivot the validation and test rows into a forecast table, given a score column per forecast name."""
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for name, column in score_columns.items()
    )
    return only(split_df, VAL, TEST).selectExpr(
        "split_name",
        "flight_id",
        f"{LABEL} AS label",
        f"stack({len(score_columns)}, {stack_args}) AS (forecast, score)",
    )


class Evaluation:
    """Metrics derived from a forecast table's score curve. Set `materialize_curve` when computing several of them."""

    def __init__(self, forecasts: DataFrame, materialize_curve: bool = False) -> None:
        curve = ranking.build_score_curve(forecasts, GROUP_COLUMNS)
        self._scored = forecasts
        self._curve = materialize(curve) if materialize_curve else curve

    def thresholds(self) -> DataFrame:
        """Return the threshold that maximizes validation F1 for each forecast, with the underlying counts."""
        best_thresholds = ranking.find_best_f1_threshold(
            only(self._curve, VAL), ["forecast"]
        )
        return best_thresholds.selectExpr(
            "forecast",
            "threshold",
            "f1",
            "true_positives",
            "predicted_positives AS predicted_late",
            "actual_positives AS actual_late",
        )

    @cached_property
    def chosen_thresholds(self) -> dict[str, float]:
        """Cached mapping of forecast name to its threshold from `thresholds`."""
        return dict(self.thresholds().select("forecast", "threshold").collect())

    def ranking_metrics(self) -> DataFrame:
        """Return ROC AUC and average precision per forecast and split."""
        metrics = ranking.compute_curve_metrics(self._curve, GROUP_COLUMNS)
        return metrics.selectExpr(
            *GROUP_COLUMNS,
            "rows AS flights",
            "positive_rows AS late_flights",
            *_round_metric_exprs("auc", "avg_precision"),
        )

    def threshold_metrics(self, *extra_metrics: str) -> DataFrame:
        """Return precision and recall at the validation threshold, Brier score and base rate per forecast and split."""
        map_args = ", ".join(
            literal(value)
            for entry in self.chosen_thresholds.items()
            for value in entry
        )
        threshold_expr = (
            f"try_element_at(CAST(map({map_args}) AS map<string, double>), forecast)"
        )
        curve = self._curve.selectExpr("*", f"{threshold_expr} AS threshold").filter(
            "threshold IS NOT NULL"
        )
        return ranking.compute_curve_metrics(
            curve, [*GROUP_COLUMNS, "threshold"], "threshold"
        ).selectExpr(
            *GROUP_COLUMNS,
            "rows AS flights",
            *_round_metric_exprs(
                "threshold",
                "precision_at_t",
                "recall_at_t",
                "brier",
                "base_rate",
                *extra_metrics,
            ),
        )

    def top_decile_lift(self) -> DataFrame:
        """Return precision and lift in the top score decile per forecast and split. Rescans the forecast table."""
        return ranking.compute_top_decile_metrics(
            self._scored, self._curve, GROUP_COLUMNS, "flight_id"
        ).toDF(
            *GROUP_COLUMNS,
            "flights",
            "top_flights",
            "top_late",
            "top_precision",
            "lift",
        )

    def operating_points(
        self, recall_percents: Sequence[int] = range(10, 101, 10)
    ) -> DataFrame:
        """Return precision-recall curve points per forecast and split, for choosing a threshold to suit a use case."""
        return ranking.find_recall_thresholds(
            self._curve, GROUP_COLUMNS, recall_percents
        )

    def all_metrics(self) -> DataFrame:
        """Return the ranking, threshold and lift metrics per forecast and split."""
        lift = self.top_decile_lift().select(*GROUP_COLUMNS, "top_precision", "lift")
        return self.threshold_metrics("auc", "avg_precision").join(
            lift, list(GROUP_COLUMNS)
        )


def _round_metric_exprs(*columns: str) -> list[str]:
    return [f"{rounded_fraction(column)} AS {column}" for column in columns]
