"""Tests for generic operators against brute-force references, with group size limits low enough to force slicing."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from flightloom.operators import ranking, sampling
from flightloom.operators.chains import find_chain_roots
from flightloom.operators.compare import diff_by_key, count_key_overlap
from flightloom.operators.graph import compute_shortest_path_lengths
from flightloom.operators.latest import first_per_rarely_repeated_key
from flightloom.operators.ordered import (
    MAX_GROUP_ROWS,
    SLICE_COLUMN,
    with_running_totals,
    slice_groups,
    with_previous_row,
)
from tests.support import make_df, rows, values

parametrize_max_rows = pytest.mark.parametrize(
    "max_rows", [MAX_GROUP_ROWS, 20], ids=["whole groups", "sliced groups"]
)

# Two large groups (one with a null key) and one small group.
SKEWED_GROUP_KEYS = ["hot"] * 20 + [None] * 9 + ["cold"]


@parametrize_max_rows
def test_previous_rows(spark, max_rows):
    data = [(group, -n) for n, group in enumerate(SKEWED_GROUP_KEYS * 5)]
    last_by_group = {}
    expected = {}
    for group, position in data:
        expected[position], last_by_group[group] = last_by_group.get(group), position
    result_df = with_previous_row(
        make_df(spark, "g string, place int", data), ["g"], [F.desc("place")], max_rows
    )
    assert rows(result_df, "place", "previous.place") == sorted(expected.items())


@parametrize_max_rows
def test_running_totals(spark, max_rows):
    rng = Random(1)
    data = [
        (rng.choice(SKEWED_GROUP_KEYS), position, rng.randint(-5, 9))
        for position in range(300)
    ]
    expected = []
    for group in set(SKEWED_GROUP_KEYS):
        group_rows = sorted(
            (row for row in data if row[0] == group), key=lambda row: -row[1]
        )
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (position, running, running_totals[-1])
            for (_, position, _), running in zip(group_rows, running_totals)
        ]
    result_df = with_running_totals(
        make_df(spark, "g string, place int, x int", data),
        ["g"],
        [F.desc("place")],
        ["x"],
        max_rows,
    )
    assert rows(result_df, "place", "running_x", "total_x") == sorted(expected)


def test_skewed_group_slices_do_not_exceed_max_rows(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS g", "id * id AS place"
    )
    slice_sizes_df = (
        slice_groups(skewed_df, ["g"], ["place"], max_rows=1000)
        .rows.groupBy("g", SLICE_COLUMN)
        .count()
    )
    max_slice_rows, total_rows = slice_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_slice_rows <= 1000 and total_rows == 30_000


@parametrize_max_rows
@pytest.mark.parametrize("break_rate", [0.0, 0.03, 0.6])
def test_finds_chain_roots_across_slice_boundaries(spark, max_rows, break_rate):
    rng = Random(2)
    data = [
        (
            rng.choice(SKEWED_GROUP_KEYS),
            n,
            rng.choice([0, None]) if rng.random() < break_rate else 1,
        )
        for n in range(300)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        root, depth, previous_propagates = None, 0, None
        for _, position, propagates in group_rows:
            root, depth = (root, depth + 1) if previous_propagates else (position, 0)
            expected.append((position, root, depth))
            previous_propagates = propagates
    input_df = make_df(spark, "g string, place int, passes_on int", data)
    roots_df = find_chain_roots(
        input_df,
        ["g"],
        ["place"],
        "previous.passes_on > 0 AND this.place >= 0",
        max_rows,
    )
    assert rows(roots_df, "place", "root.place", "depth") == sorted(expected)


def _compute_brute_force_metrics(scored_rows):
    positives = [score for _, score, label in scored_rows if label]
    negatives = [score for _, score, label in scored_rows if not label]

    def count_at_threshold(threshold):
        return sum(score >= threshold for score in positives), sum(
            score >= threshold for _, score, _ in scored_rows
        )

    def compute_f1(threshold):
        true_pos, predicted_pos = count_at_threshold(threshold)
        return 2 * true_pos / (predicted_pos + len(positives))

    pair_concordance = [
        (a > b) + (a == b) / 2 for a, b in product(positives, negatives)
    ]
    top_decile = sorted(scored_rows, key=lambda row: (-row[1], row[0]))[
        : max(1, len(scored_rows) // 10)
    ]
    return {
        "auc": (
            sum(pair_concordance) / len(pair_concordance) if pair_concordance else None
        ),
        "avg_precision": (
            sum(
                true_pos / predicted_pos
                for true_pos, predicted_pos in map(count_at_threshold, positives)
            )
            / len(positives)
            if positives
            else None
        ),
        "brier": sum((score - label) ** 2 for _, score, label in scored_rows)
        / len(scored_rows),
        "threshold": max(
            sorted({score for _, score, _ in scored_rows}), key=compute_f1
        ),
        "top_positives": sum(label for _, _, label in top_decile),
    }


@parametrize_max_rows
def test_classifier_metrics(spark, max_rows):
    rng = Random(3)
    scores_by_group = {
        "continuous": [rng.random() for _ in range(150)],
        "tied": [rng.choice([0.0, 0.25, 0.25, 0.25, 0.5]) for _ in range(200)]
        + [0.9] * 3,
        "constant": [0.3] * 60,
        "tiny": [0.1, 0.7, 0.7],
    }
    groups = {
        name: [(-n, score, rng.random() < score) for n, score in enumerate(scores)]
        for name, scores in scores_by_group.items()
    }
    groups |= {
        "none late": [(1, 0.2, False), (2, 0.4, False)],
        "all late": [(1, 0.2, True), (2, 0.4, True)],
    }
    data = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    scored_df = make_df(spark, "g string, id bigint, score double, label boolean", data)

    curve_df = ranking.build_score_curve(scored_df, ["g"], max_rows)
    actual = defaultdict(dict)
    lift_df = ranking.compute_top_decile_metrics(
        scored_df, curve_df, ["g"], "id", max_rows
    )
    for metrics_df in (
        ranking.compute_curve_metrics(curve_df, ["g"]),
        ranking.find_best_f1_threshold(curve_df, ["g"]),
        lift_df,
    ):
        for row in metrics_df.collect():
            actual[row.g].update(row.asDict())
    for name, group_rows in groups.items():
        expected = _compute_brute_force_metrics(group_rows)
        assert {metric: actual[name][metric] for metric in expected} == pytest.approx(
            expected
        ), name
    assert actual["none late"]["lift"] == 0


def test_shortest_paths_with_cycle_self_loop_and_sink(spark):
    edges = [
        ("a", "b"),
        ("a", "b"),
        ("b", "c"),
        ("c", "d"),
        ("d", "a"),
        ("d", "d"),
        ("d", "e"),
        ("x", "y"),
        ("x", None),
    ]
    hops = {(a, b): 1 for a, b in edges if b and a != b}
    for via, a, b in product("abcdexy", repeat=3):
        if a != b and (a, via) in hops and (via, b) in hops:
            hops[a, b] = min(hops.get((a, b), 99), hops[a, via] + hops[via, b])
    assert rows(
        compute_shortest_path_lengths(
            make_df(spark, "s string, t string", edges), "s", "t"
        )
    ) == sorted((*pair, distance) for pair, distance in hops.items())


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    population_df = spark.range(5000).selectExpr(
        "id div 2 AS key", "if(id div 2 % 5 = 0, NULL, 'x') AS note"
    )
    sample = rows(sampling.fixed_size_sample(population_df, 1000, seed=1))
    assert len(sample) == 1000 and not Counter(sample) - Counter(rows(population_df))
    assert (
        rows(sampling.fixed_size_sample(population_df.repartition(7), 1000, seed=1))
        == sample
    )
    assert rows(sampling.fixed_size_sample(population_df, 1000, seed=2)) != sample
    assert sampling.fixed_size_sample(population_df, 5000, seed=1).count() == 5000


def test_duplicate_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 700)
    population_df = spark.range(30_000).selectExpr("if(id < 10000, -1, id) AS key")
    sample = rows(sampling.fixed_size_sample(population_df, 6000, seed=1))
    assert len(sample) == 6000 and sample.count((-1,)) == pytest.approx(2000, abs=150)
    assert rows(sampling.fixed_size_sample(population_df, 29_999, seed=1)).count(
        (-1,)
    ) in (9999, 10_000)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sample_is_unchanged_when_cutoff_is_outside_initial_band(
    spark, monkeypatch, seed
):
    population_df = spark.range(5000)
    expected = rows(sampling.fixed_size_sample(population_df, 400, seed))
    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", 0)
    assert rows(sampling.fixed_size_sample(population_df, 400, seed)) == expected


def _make_timestamp(day, hour=6):
    return datetime(2024, 1, day, hour)


def test_key_overlap_counts_duplicates_and_excludes_null_keys_from_matching(spark):
    left_df = make_df(spark, "k int", [(1,), (1,), (2,), (2,), (None,)])
    right_df = make_df(spark, "k int", [(1,), (3,), (None,)])
    assert count_key_overlap(left_df, right_df, "k").first().asDict() == {
        "left_rows": 5,
        "right_rows": 3,
        "left_keys": 2,
        "matched_rows": 2,
        "left_only_rows": 2,
        "right_only_rows": 1,
    }


def test_diff_by_key_uses_null_safe_equality(spark):
    left_df = make_df(
        spark, "k int, b int, a int", [(1, None, 1), (2, None, 1), (3, None, None)]
    )
    right_df = make_df(
        spark, "k int, b int, a int", [(1, None, 1), (2, 5, 2), (4, 1, 1)]
    )
    assert values(diff_by_key(left_df, right_df, "k"), "k", "changed") == {
        2: ["a", "b"],
        3: [],
        4: [],
    }


@pytest.mark.parametrize("max_keys", [10, 0], ids=["few", "many"])
def test_sparse_deduplication_keeps_latest_version_regardless_of_broadcast_limit(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr("flightloom.operators.joins.MAX_BROADCAST_ROWS", max_keys)
    input_df = make_df(
        spark, "id int, version int", [(1, 1), (2, 1), (2, 3), (2, 2), (3, 1), (3, 1)]
    )
    assert rows(first_per_rarely_repeated_key(input_df, ["id"], ["version DESC"])) == [
        (1, 1),
        (2, 3),
        (3, 1),
    ]


def test_sparse_deduplication_is_exact_with_null_keys_and_bitmap_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr("flightloom.operators.joins.MAX_BROADCAST_ROWS", 2)
    data = [(key, 1) for key in (None, *range(300))] + [
        (key, 2) for key in (None, *range(0, 300, 3))
    ]
    deduplicated_rows = first_per_rarely_repeated_key(
        make_df(spark, "id int, version int", data), ["id"], ["version DESC"]
    ).collect()
    assert len(deduplicated_rows) == 301 and dict(deduplicated_rows) == dict(data)
