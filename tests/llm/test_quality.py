"""Test text statistics against plain Python and decision lists against known synthetic rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightloom.llm import quality, queries
from flightloom.llm.decision_lists import learn_decision_list
from flightloom.llm.documents import read_corpus_table
from tests.support import make_df, values


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    predictions = quality.evaluate_quality(
        docs, labels.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    holdout_rows = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(not row.quality for row in holdout_rows) >= 5
    assert sum(row.kept != bool(row.quality) for row in holdout_rows) <= 0.01 * len(
        holdout_rows
    )


def test_filtering_avoids_shuffle_and_computes_statistics_once(
    spark, sample_dir, capsys
):
    docs = read_corpus_table(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    quality.drop_low_quality(docs, labels).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("Generate") == plan.count("makeValid") == 1
    )


def fit_decision_list(spark, points, partitions=1):
    examples = make_df(
        spark, "x double, y double, z double, bad boolean", points
    ).repartition(partitions)
    return learn_decision_list(
        examples, ["x", "y", "z"], F.col("bad"), F.xxhash64("x", "y", "z")
    )


def test_recovers_known_conjunction_despite_label_noise(spark):
    rng = random.Random(1)
    points = [(rng.random(), rng.uniform(-1, 1), rng.random()) for _ in range(6000)]
    labelled = [
        (x, y, z, (x > 0.6 and y <= -0.3 or z > 0.95) != (rng.random() < 0.03))
        for x, y, z in points
    ]
    model = fit_decision_list(spark, labelled)
    rules = [
        {(cond.feature, cond.operator): cond.threshold for cond in rule}
        for rule in model.rules
    ]
    for expected in ({("x", ">"): 0.6, ("y", "<="): -0.3}, {("z", ">"): 0.95}):
        assert any(
            {key: rule.get(key, 9) for key in expected}
            == pytest.approx(expected, abs=0.03)
            for rule in rules
        )
    assert len(rules) <= 4
    assert fit_decision_list(spark, labelled, partitions=5) == model


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_random_or_constant_labels_produce_no_rules(spark, share):
    rng = random.Random(2)
    points = [
        (rng.random(), None, rng.random(), rng.random() < share) for _ in range(3000)
    ]
    assert fit_decision_list(spark, [*points, (1.0, 1.0, 1.0, None)]).rules == ()
