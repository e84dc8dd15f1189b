"""Features for the delay models, their serving lookups, and history-only forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import column_map, literal
from flightloom.functions.flights import DEPARTED
from flightloom.functions.numbers import rounded_fraction
from flightloom.ml import monitoring, requests, splits
from flightloom.ml.classifiers import ALL_FEATURES
from flightloom.ml.evaluation import HISTORY_FORECASTS, Evaluation, build_forecasts
from flightloom.ml.store import LOOKUPS
from flightloom.models import features
from flightloom.plans.star import dim_airline, stg_flights
from flightloom.session import map_concurrently
from flightloom.sources.tables import read_table
from flightloom.storage.scratch import materialize

HOLDOUT_SPLITS = (splits.VAL, splits.TEST)


def origin_hour_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport, day and scheduled hour."""
    return features.origin_hour_congestion(stg_flights(spark, data_dir))


def rolling_route_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure delay rate over the preceding 30 days, per route and day."""
    return features.rolling_route_history(stg_flights(spark, data_dir))


def rolling_carrier_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure delay rate over the preceding 30 days, per carrier and day."""
    return features.rolling_carrier_history(stg_flights(spark, data_dir))


def flight_features(
    spark: SparkSession,
    data_dir: str,
    feature_groups: Sequence[features.FeatureGroup] = features.ALL_FEATURE_GROUPS,
) -> DataFrame:
    """Build the labeled feature table shared by training and scoring."""
    return features.flight_features(
        _departures(stg_flights(spark, data_dir)),
        dim_airline(spark, data_dir),
        feature_groups,
    )


def split_features(
    spark: SparkSession,
    data_dir: str,
    split_names: Sequence[str] = (splits.TRAIN, *HOLDOUT_SPLITS),
    feature_groups: Sequence[features.FeatureGroup] = features.ALL_FEATURE_GROUPS,
) -> DataFrame:
    """Build feature rows with `split_name` for the given splits, using only their date ranges plus the lookback."""
    date_ranges = {name: splits.DEFAULT_SPLITS[name] for name in split_names}
    flights = _departures(
        features.filter_with_lookback(
            stg_flights(spark, data_dir), date_ranges.values()
        )
    )
    return splits.temporal_split(
        features.flight_features(flights, dim_airline(spark, data_dir), feature_groups),
        date_ranges,
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible flights with their label and split: training, validation or test."""
    split_df = splits.temporal_split(_build_schedule_features(spark, data_dir))
    return split_df.select("flight_id", "flight_date", "split_name", splits.LABEL)


def route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving lookup of each route's latest history features and typical distance."""
    return features.route_lookup(
        flight_features(spark, data_dir, [features.ROUTE_HISTORY])
    )


def carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving lookup of each carrier's type and latest trailing delay rate."""
    return features.carrier_lookup(
        flight_features(spark, data_dir, [features.CARRIER_HISTORY])
    )


def congestion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving lookup of typical congestion per airport and hour."""
    return features.congestion_lookup(
        flight_features(spark, data_dir, [features.CONGESTION])
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delay-risk requests, giving a rejection reason for each invalid one."""
    validated = requests.check_requests(
        read_table(spark, data_dir, "risk_requests"),
        _build_schedule_features(spark, data_dir),
    )
    return validated.selectExpr("request_id", "reason IS NULL AS is_valid", "reason")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's ten features for each valid request, imputing typical values where history is missing."""
    feature_table = flight_features(spark, data_dir)
    lookups = dict(
        map_concurrently(
            spark,
            lambda name: (name, materialize(LOOKUPS[name](feature_table))),
            LOOKUPS,
        )
    )
    enriched = requests.with_features(
        read_table(spark, data_dir, "risk_requests"), lookups
    )
    return enriched.filter("reason IS NULL").select("request_id", *ALL_FEATURES)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the best validation F1 for each history-only forecast."""
    return Evaluation(
        _build_history_forecasts(spark, data_dir, [splits.VAL])
    ).thresholds()


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision of the history-only forecasts."""
    return Evaluation(_build_history_forecasts(spark, data_dir)).ranking_metrics()


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and Brier score of the history-only forecasts at their validation thresholds."""
    return Evaluation(_build_history_forecasts(spark, data_dir)).threshold_metrics()


def top_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and lift in the top risk decile of each history-only forecast."""
    return Evaluation(
        materialize(_build_history_forecasts(spark, data_dir))
    ).top_decile_lift()


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history-only forecast's threshold, precision and flagged share at each target recall."""
    return Evaluation(_build_history_forecasts(spark, data_dir)).operating_points()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift from the training split to the validation and test splits."""
    return monitoring.feature_drift(split_features(spark, data_dir))


def high_risk_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily high-risk alert on the route-history forecast to show which days would have triggered it."""
    score = HISTORY_FORECASTS["route"]
    feature_table = flight_features(spark, data_dir, [features.ROUTE_HISTORY])
    validation = splits.only(splits.temporal_split(feature_table), splits.VAL)
    best_thresholds = Evaluation(
        build_forecasts(validation, {"route": score})
    ).thresholds()
    threshold = f"double({literal(best_thresholds.selectExpr(rounded_fraction('max(threshold)')).first()[0])})"
    flagged = feature_table.withColumns(
        column_map(threshold=threshold, is_high_risk=f"{score} >= {threshold}")
    )
    return monitoring.high_risk_gate(
        flagged.filter("threshold IS NOT NULL"), "flight_date", "threshold"
    )


def _build_schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_labeled_schedule_features(
        stg_flights(spark, data_dir), dim_airline(spark, data_dir)
    )


def _departures(flights: DataFrame) -> DataFrame:
    return materialize(flights.filter(DEPARTED).selectExpr(*features.INPUT_COLUMNS))


def _build_history_forecasts(
    spark: SparkSession, data_dir: str, split_names: Sequence[str] = HOLDOUT_SPLITS
) -> DataFrame:
    return build_forecasts(
        split_features(
            spark,
            data_dir,
            split_names,
            [features.ROUTE_HISTORY, features.CARRIER_HISTORY],
        )
    )
