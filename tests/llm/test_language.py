"""Tests for language mixture estimation on held-out documents and texts mixed in known proportions."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from flightloom.llm import language, queries
from tests.support import values

SYLLABLES = {
    "aa": "ta ne mi ro su ka",
    "bb": "ök üz ça ğı şe",
    "cc": "thr ing wh ea ou st",
    "dd": "ли ма ко ту не",
}


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.language_mixtures(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(0 < row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** 4
    weights, log_likelihood = language.fit_mixture_weights(likelihoods)
    best_log_likelihood, best_weight = max(
        (np.log(likelihoods @ [weight, 1 - weight]).sum(), weight)
        for weight in np.linspace(0, 1, 1001)
    )
    assert (weights[0], log_likelihood) == pytest.approx(
        (best_weight, best_log_likelihood), abs=2e-3
    )
