"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of each. Every fingerprint
therefore emits all such variants, and fingerprints whose variants collide are verified and linked.

Variants are sharded by their low bits. All of a fingerprint's variants for one shard are shuffled as a single row and
expanded afterwards: at distance 4, about 56 rows represent 2,081 variants. Oversized shards are split on additional
bits, so shard size stays bounded regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.llm.components import connected_components, contract_links
from flightloom.llm.documents import (
    DOCUMENT_KEY,
    prepare_join_side,
    key_columns,
    only,
    exclude_documents,
)
from flightloom.llm.text import sanitised_text
from flightloom.llm.workers import map_values, prepare_workers
from flightloom.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# A task sorts one shard's variants at a time, which takes about 100 MB at this size.
MAX_SHARD_VARIANTS = 2_000_000
MIN_SHARD_BITS = 10
SPLIT_BITS = 8

# Hashes are unpacked into bits in batches of this size, which also keeps the per-batch counts within 16 bits.
SHINGLE_BATCH_SIZE = 32_768


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key and SimHash `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, or all words of a shorter text, with ASCII letters lowercased.
    Null texts and texts without words have fingerprint 0.
    """
    fingerprint = map_values(
        sanitised_text().cast("binary"),
        partial(_compute_simhash, shingle_words=shingle_words),
        "bigint",
    )
    return docs.select(*key_columns(), fingerprint.alias("fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_shard_variants: int = MAX_SHARD_VARIANTS,
) -> DataFrame:
    """Return edges that give the same connected components as linking every pair within `max_distance`.

    The input must be a materialized column of distinct fingerprints.
    """
    max_flips = math.ceil(max_distance / 2)

    def link_shard(shard: pa.Table) -> pa.Table:
        fixed_bits = shard["fixed_bits"][0].as_py()
        low_bits = shard["low_bits"][0].as_py()
        variants, source_fingerprints = _enumerate_variants(
            shard["fingerprint"].to_numpy(), fixed_bits, low_bits, max_flips
        )
        left, right = _colliding_pairs(variants, source_fingerprints)
        within_distance = _hamming_distance(left, right) <= max_distance
        return pa.table(
            list(contract_links(left[within_distance], right[within_distance])),
            ["fingerprint", "other"],
        )

    prepare_workers(fingerprints.sparkSession)
    shards = reduce(
        lambda acc, df: acc.unionByName(df),
        _generate_shards(fingerprints, max_flips, max_shard_variants),
    )
    return shards.groupBy("fixed_bits", "low_bits").applyInArrow(
        link_shard, "fingerprint bigint, other bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's key, `fingerprint`, `component_id` and the `root` fingerprint that identifies its component.

    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the smallest `doc_id` in
    the connected component, and is null only if all its ids are null. Texts without words count as duplicates of each
    other. Fingerprints are deduplicated before the search, so exact duplicates add no cost.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(first_id="min(doc_id)", copies="count(*)")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = distinct_fingerprints.join(members, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = prepare_join_side(
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = prepare_join_side(
        duplicates.join(component_ids, "root").select(
            "fingerprint", "root", "component_id"
        )
    )
    component_columns = aliased_columns(
        component_id="coalesce(component_id, doc_id)",
        root="coalesce(root, fingerprint)",
    )
    return doc_fingerprints.join(labels, "fingerprint", "left").select(
        *DOCUMENT_KEY, "fingerprint", *component_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest `doc_id`, with all its columns.

    Null ids sort last, and ties are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    members = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, "root")
        .count()
    )
    members = materialize(
        members.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        )
    )
    duplicate_groups = (
        members.groupBy("root")
        .agg(*aliased_columns(best="min(rank)", size="sum(count)"))
        .filter("size > 1")
    )
    duplicate_keys = materialize(
        members.join(prepare_join_side(duplicate_groups), "root").filter(
            "rank <> best OR count > 1"
        )
    )
    retained_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("rank = best")
    if tied_keys.isEmpty():
        return retained_docs
    tied_docs = only(docs, tied_keys).select(*key_columns(), F.struct("*").alias("row"))
    return retained_docs.union(
        tied_docs.dropDuplicates(list(DOCUMENT_KEY)).select("row.*")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. On bytes, `lower` and `split` handle only ASCII letters and whitespace, as intended."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while hashes := b"".join(
        map(
            xxhash.xxh64_digest, islice(shingles, SHINGLE_BATCH_SIZE), repeat(HASH_SEED)
        )
    ):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        shingle_count = shingle_count + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


@cache
def _flip_masks(from_bit: int, to_bit: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` bits in the range [`from_bit`, `to_bit`)."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(from_bit, to_bit), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _low_mask(bits: int) -> int:
    return -1 if bits == FINGERPRINT_BITS else (1 << bits) - 1


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _generate_shards(
    fingerprints: DataFrame, max_flips: int, max_variants: int
) -> Iterator[DataFrame]:
    """Yield shard assignments. A row represents a fingerprint's variants whose lowest `fixed_bits` bits are `low_bits`."""
    total_variants = max(fingerprints.count(), 1) * len(
        _flip_masks(0, FINGERPRINT_BITS, max_flips)
    )
    # Target an average initial shard size of a quarter of the limit, so that only skewed shards are split.
    step = max(MIN_SHARD_BITS, math.ceil(math.log2(4 * total_variants / max_variants)))
    flip_count = F.expr("bit_count(variant ^ fingerprint)")
    pending, fixed_bits = (
        fingerprints.selectExpr("fingerprint", "fingerprint AS variant"),
        0,
    )
    while True:
        masks, fixed_bits = _flip_masks(
            fixed_bits, min(fixed_bits + step, FINGERPRINT_BITS), max_flips
        ), min(fixed_bits + step, FINGERPRINT_BITS)
        assignments = (
            pending.withColumn(
                "mask",
                F.expr(f"explode(array({', '.join(f'{mask}L' for mask in masks)}))"),
            )
            .selectExpr("fingerprint", "variant ^ mask AS variant")
            .filter(flip_count <= max_flips)
            .selectExpr(
                "*",
                f"{fixed_bits} AS fixed_bits",
                f"variant & {_low_mask(fixed_bits)}L AS low_bits",
            )
        )
        variant_count = F.lit(
            [
                len(_flip_masks(fixed_bits, FINGERPRINT_BITS, max_flips - used_flips))
                for used_flips in range(max_flips + 1)
            ]
        )[flip_count]
        oversized_shards = prepare_join_side(
            assignments.groupBy("low_bits")
            .agg(F.sum(variant_count).alias("load"))
            .filter(f"load > {max_variants}")
        )
        if fixed_bits == FINGERPRINT_BITS or oversized_shards.isEmpty():
            yield assignments.drop("variant")
            return
        yield assignments.join(oversized_shards, "low_bits", "left_anti").drop(
            "variant"
        )
        pending = materialize(
            assignments.join(oversized_shards, "low_bits", "left_semi")
        )
        step = SPLIT_BITS


def _enumerate_variants(
    fingerprints: np.ndarray, fixed_bits: int, low_bits: int, max_flips: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in one shard and the source fingerprint of each."""
    base_variants = fingerprints & ~_low_mask(fixed_bits) | low_bits
    flip_counts = _hamming_distance(base_variants, fingerprints)
    groups = [
        (
            flip_counts == used_flips,
            _flip_masks(fixed_bits, FINGERPRINT_BITS, max_flips - used_flips),
        )
        for used_flips in range(max_flips + 1)
    ]
    variants = np.concatenate(
        [(base_variants[in_group, None] ^ masks).ravel() for in_group, masks in groups]
    )
    return variants, np.concatenate(
        [fingerprints[in_group].repeat(len(masks)) for in_group, masks in groups]
    )


def _colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct fingerprint pairs that share a variant, pairing each only with the one nearest to that variant.

    Two fingerprints within the distance limit share a variant whose distances to them sum to the distance between
    them. The fingerprint nearest to that variant is within the limit of both, so these pairs give the same connected
    components as all pairs would.
    """
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    variants = variants[collision_indices]
    fingerprints = fingerprints[collision_indices]
    order = np.lexsort(
        (fingerprints, _hamming_distance(variants, fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    pairs = np.unique(
        node_indices * len(nodes) + node_indices[np.searchsorted(variants, variants)]
    )
    return nodes[pairs // len(nodes)], nodes[pairs % len(nodes)]
