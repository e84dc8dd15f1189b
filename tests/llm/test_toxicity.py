"""Tests for ordinal regression parameter recovery and severity prediction on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from flightloom.llm import toxicity
from flightloom.llm.documents import read_corpus_table
from flightloom.llm.ordinal import TrainingExamples, fit_cumulative_link
from tests.support import rows

# Synthetic insults, keyed by severity grade.
INSULTS = {0: "", 1: "Grumbo", 3: "snarfle", 4: "WRETCHOID"}


def test_solver_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((40_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        TrainingExamples(grades, np.ones(len(grades)), *features.nonzero()),
        np.full(4, 10.0),
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_false_positive_rate_and_recall_on_holdout_set(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    predictions_df = toxicity.predict_severity(
        docs_df,
        toxicity.train_severity_model(docs_df, labels_df.filter("doc_id % 4 > 0")),
    )
    holdout_rows = predictions_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    ).collect()
    assert np.mean([row.toxic for row in holdout_rows if not row.truth]) <= 0.02
    assert (
        np.mean([row.toxic for row in holdout_rows if row.truth and row.lang == "en"])
        >= 0.6
    )
