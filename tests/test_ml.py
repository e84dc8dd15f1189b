"""Tests for delay model training against an exact optimum, holdout evaluation, persistence and serving."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from flightloom.ml.splits import LABEL, temporal_split
from flightloom.ml.store import ModelStore
from flightloom.models.features import SCHEDULE_COLUMNS
from flightloom.plans import features, sql, star
from flightloom.sources.tables import read_table
from flightloom.storage.scratch import materialize
from flightloom.storage.warehouse import Warehouse
from tests.support import (
    airports,
    rows,
    table,
    values,
)


def compute_auc(scores: np.ndarray, labels: pd.Series) -> float:
    is_positive = labels.to_numpy(bool)
    return (
        pd.Series(scores).rank().to_numpy()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


@pytest.fixture(scope="module")
def feature_table(spark, sample_dir):
    return materialize(features.flight_features(spark, sample_dir))


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("served")))


@pytest.fixture(scope="module")
def store(spark, served):
    return ModelStore(spark, f"{served.path}/models")


def probabilities(scored_df, key_column="flight_id"):
    return values(scored_df, key_column, "delay_probability")


def test_rejects_overlapping_splits(feature_table):
    with pytest.raises(ValueError, match="overlap"):
        temporal_split(
            feature_table,
            {
                "train": (date(2024, 1, 1), date(2024, 2, 1)),
                "val": (date(2024, 2, 1), date(2024, 3, 1)),
            },
        )
