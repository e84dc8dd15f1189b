"""Delay model training and scoring from the raw tables. Results are empty when training data is insufficient."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import column_map, literal, aliased_columns
from flightloom.jobs import score
from flightloom.jobs.feature_gain import compare_feature_sets
from flightloom.jobs.features import refresh_features
from flightloom.jobs.train import NotEnoughData, fit, train, tune
from flightloom.ml import classifiers, monitoring, splits
from flightloom.ml.store import BOOSTED, LOGISTIC, METRIC_COLUMNS, ModelStore
from flightloom.models import features, weather
from flightloom.plans.features import flight_features, split_features
from flightloom.plans.star import dim_airline, fact_flights, stg_flights
from flightloom.session import map_concurrently, create_report_dataframe
from flightloom.sources.tables import read_table
from flightloom.storage.scratch import materialize, new_scratch_path
from flightloom.storage.warehouse import Warehouse

Query = Callable[..., DataFrame]

PREDICTION_COLUMNS = (
    "flight_id bigint, split_name string, is_delayed_dep boolean, delay_probability double, threshold double,"
    " is_high_risk boolean"
)
IMPORTANCE_COLUMNS = "feature string, splits bigint, gain_share double, rank_no int"
DAILY_SCORE_COLUMNS = (
    "flight_id bigint, flight_date date, carrier_code string, origin_airport string, dest_airport string,"
    " delay_probability double, threshold double, is_high_risk boolean, scored_at timestamp_ntz,"
    " high_risk_share double, is_alert boolean"
)
FEATURE_COLUMNS = (
    "dep_hour int, route_delay_rate_30d double, carrier_delay_rate_30d double, scheduled_departures_hour bigint,"
    " distance_miles double, route_flights_30d bigint, day_of_week int, distance_bucket string, carrier_type string,"
    " is_weekend boolean"
)
RESPONSE_COLUMNS = f"request_id bigint, {FEATURE_COLUMNS}, delay_probability double, threshold double, risk_band string"
DAY_AHEAD_COLUMNS = (
    "flight_id bigint, flight_date date, carrier_code string, origin_airport string, dest_airport string,"
    f" scored_at timestamp_ntz, {FEATURE_COLUMNS}, delay_probability double, threshold double, is_high_risk boolean"
)
GAIN_COLUMNS = (
    "feature_set string, split_name string, flights bigint, observed_flights bigint, logistic_auc double,"
    " logistic_brier double, logistic_lift double, logistic_auc_gain double, boosted_auc double, boosted_brier double,"
    " boosted_lift double, boosted_auc_gain double"
)
GAP_COLUMNS = (
    "scoring string, threshold double, flights bigint, auc double, brier double, precision_at_t double,"
    " recall_at_t double, mean_shift double, changed_flags bigint"
)
OUTCOME_COLUMNS = (
    "flights bigint, late_flights bigint, late_rate double, mean_probability double"
)
DRIFT_COLUMNS = (
    f"flight_date date, split_name string, {OUTCOME_COLUMNS}, brier double, high_risk_flights bigint,"
    " caught_flights bigint"
)


def empty_without_model(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with `schema` when it raises `NotEnoughData`."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except NotEnoughData:
                return create_report_dataframe(spark, [], schema)

        return wrapper

    return decorator


@empty_without_model(PREDICTION_COLUMNS)
def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and store the logistic baseline, and return its validation and test predictions."""
    return train(
        LOGISTIC, _materialize_splits(spark, data_dir), _create_model_store(spark)
    ).predictions.drop("flight_date")


@empty_without_model(PREDICTION_COLUMNS)
def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees, publish the serving bundle, and return the validation and test predictions."""
    return train(
        BOOSTED, _materialize_features(spark, data_dir), _create_model_store(spark)
    ).predictions.drop("flight_date")


@empty_without_model(METRIC_COLUMNS)
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and return their stored validation and test metrics."""
    feature_table = _materialize_features(spark, data_dir)
    store = _create_model_store(spark)
    map_concurrently(
        spark,
        lambda model_name: train(model_name, feature_table, store),
        [BOOSTED, LOGISTIC],
    )
    return store.metrics()


@empty_without_model(IMPORTANCE_COLUMNS)
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's ten features by the number of tree splits that use them."""
    model = fit(BOOSTED, _materialize_splits(spark, data_dir))
    return create_report_dataframe(
        spark, classifiers.feature_importance(model), IMPORTANCE_COLUMNS
    )


@empty_without_model(DAILY_SCORE_COLUMNS)
def daily_scoring_run(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2025, 2, 3, 6, 30)
) -> DataFrame:
    """Score the latest day with the stored boosted model and return the saved predictions with their alert status."""
    warehouse = Warehouse.scratch(spark)
    store = _create_model_store(spark)
    fact = warehouse.table("fact_flights")
    feature_table = warehouse.table("flight_features")
    fact.replace(fact_flights(spark, data_dir))
    refresh_features(
        feature_table,
        fact,
        warehouse.table("dim_airline").replace(dim_airline(spark, data_dir)),
    )
    train(BOOSTED, feature_table.read(), store)

    run = score.run_daily_scoring(warehouse, store, clock)
    alert_cols = column_map(
        high_risk_share=literal(run.high_risk_share), is_alert=literal(run.is_alert)
    )
    return warehouse.read(score.PREDICTIONS_TABLE).withColumns(alert_cols)


@empty_without_model(DAY_AHEAD_COLUMNS)
def day_ahead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay production scoring for every flight after the validation period, as of the previous morning."""
    store = _create_model_store(spark)
    train(BOOSTED, _materialize_features(spark, data_dir), store)
    return _backfill_schedule_scores(spark, data_dir, store)


@empty_without_model(GAP_COLUMNS)
def day_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-ahead and full-history scores on the test split to measure the impact of late-arriving data."""
    store = _create_model_store(spark)
    offline_predictions = train(
        BOOSTED, _materialize_features(spark, data_dir), store
    ).predictions
    return monitoring.serving_gap(
        splits.only(offline_predictions, splits.TEST),
        _backfill_schedule_scores(spark, data_dir, store),
    )


@empty_without_model(GAIN_COLUMNS)
def weather_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models with and without origin weather, using same-day observations as a proxy for forecasts."""
    feature_table = split_features(spark, data_dir)
    with_weather = materialize(
        weather.with_origin_weather(
            feature_table, read_table(spark, data_dir, "raw_weather")
        )
    )
    comparison = compare_feature_sets(
        with_weather.drop("split_name"), {"weather": classifiers.WEATHER_FEATURES}
    )
    coverage = with_weather.groupBy("split_name").agg(
        *aliased_columns(observed_flights="count_if(has_weather)")
    )
    columns = (*comparison.columns[:3], "observed_flights", *comparison.columns[3:])
    return comparison.join(coverage, "split_name").select(*columns)


@empty_without_model(RESPONSE_COLUMNS)
def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's probability, risk band and features, using the stored serving bundle."""
    store = _create_model_store(spark)
    response_table = Warehouse.scratch(spark).table(score.ANSWERS_TABLE)
    train(BOOSTED, _materialize_features(spark, data_dir), store)
    score.score_request_table(
        read_table(spark, data_dir, "risk_requests"), store, response_table
    )
    return response_table.read().filter("reason IS NULL").drop("received_at", "reason")


@empty_without_model(DRIFT_COLUMNS)
def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted model's predicted risk with actual outcomes per day."""
    return monitoring.prediction_drift(_predict_holdout(spark, data_dir, BOOSTED))


@empty_without_model(f"split_name string, band_from double, {OUTCOME_COLUMNS}")
def probability_calibration(
    spark: SparkSession, data_dir: str, model: str = LOGISTIC
) -> DataFrame:
    """Compute the observed departure delay rate of holdout flights per predicted probability bin."""
    return monitoring.calibration(_predict_holdout(spark, data_dir, model))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each month after retraining it on the preceding four months."""
    return monitoring.monthly_backtest(flight_features(spark, data_dir))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(flight_features(spark, data_dir))


def _materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature rows for training and evaluation. This subset is not enough to build serving lookups."""
    return materialize(split_features(spark, data_dir).drop("split_name"))


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "models"))


def _backfill_schedule_scores(
    spark: SparkSession, data_dir: str, store: ModelStore
) -> DataFrame:
    _, validation_end = splits.DEFAULT_SPLITS[splits.VAL]
    flights_to_score = stg_flights(spark, data_dir).filter(
        f"flight_date > {literal(validation_end)}"
    )
    schedule = materialize(flights_to_score.select(*features.SCHEDULE_COLUMNS))
    raw_tables = (
        read_table(spark, data_dir, name) for name in ("raw_flights", "raw_airports")
    )
    return score.score_schedule(
        Warehouse.scratch(spark),
        store,
        schedule,
        *raw_tables,
        dim_airline(spark, data_dir),
    )


def _predict_holdout(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    feature_table = _materialize_splits(spark, data_dir)
    return tune(model_name, fit(model_name, feature_table), feature_table).predictions
