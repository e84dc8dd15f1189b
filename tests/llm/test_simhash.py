"""Tests for SimHash fingerprints and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from flightloom.llm import queries, simhash
from flightloom.llm.components import connected_components, contract_links
from tests.support import make_df, rows


def find_component_roots(edges):
    """Map each non-root node to the root of its connected component using union-find."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = simhash.compute_fingerprints(
        make_df(spark, "doc_id bigint, text string", [(0, " Two\tÉ\x1c ")])
    )
    assert fingerprints_df.selectExpr("fingerprint = xxhash64('two É\x1c')").first()[0]


@pytest.mark.parametrize(
    ("distance", "shard_variants"),
    [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 2500)],
)
def test_fingerprint_clusters_match_brute_force(spark, distance, shard_variants):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    distinct_df = make_df(spark, "fingerprint bigint", zip(signed_fingerprints))
    edges = simhash.link_fingerprints(distinct_df, distance, shard_variants).collect()
    assert find_component_roots(edges) == find_component_roots(
        find_pairs_within_hamming_distance(signed_fingerprints, distance)
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, max_broadcast_rows):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((5000, n) for n in range(4000, 4300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    components_df = connected_components(
        make_df(spark, "x bigint, y bigint", edges * 2), max_broadcast_rows
    )
    assert rows(components_df) == sorted(find_component_roots(edges).items())
    assert dict(zip(*contract_links(*np.array(edges).T))) == find_component_roots(edges)
