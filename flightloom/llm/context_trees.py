"""A byte-level language model using context-tree weighting (CTW).

Each byte is encoded as eight binary decisions. Each decision, conditioned on the byte's earlier bits, has a tree whose
nodes are contexts of up to `depth` preceding bytes. A node's weighted probability is half its Krichevsky-Trofimov (KT)
estimate plus half the product of its children's weighted probabilities, which averages over all prunings of the tree.
Texts are scored with the trained model's predictions; scoring does not update the model.

The full trees are never held on one machine. They are partitioned by the two most recent context bytes into subtrees
that tasks process independently. Only the top two levels, which have a fixed size, are collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import literal, aliased_columns
from flightloom.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    prepare_join_side,
    key_columns,
)
from flightloom.llm.ngrams import byte_ngrams, count_ngrams, filter_most_frequent
from flightloom.llm.text import sanitised_text, expand_struct
from flightloom.llm.workers import Columns, map_values, map_groups
from flightloom.storage.scratch import materialize

# This byte is not valid in UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
BOUNDARY = b"\xff"

# A subtree has at most 256 ** (depth - 1) n-grams, regardless of corpus size.
SUBTREE_DEPTH = 2
MAX_DEPTH = 4

# Broadcasting code lengths for this many n-grams takes 16 MB.
MAX_COMMON_NGRAMS = 1_000_000

_PARTIAL_SCORE = "struct<n_bytes: bigint, common_bits: double, rare: array<struct<gram: bigint, n: bigint>>>"


@dataclass(frozen=True)
class ContextTree:
    """A trained model: the `count` of each `gram` (a byte with its context) and the weights of the top tree levels.

    At a depth-1 node, a bit's probability is `shallow[bit, node]` plus `deep_share[node]` times its subtree probability.
    """

    depth: int
    fold_case: bool
    counts: DataFrame
    shallow: np.ndarray
    deep_share: np.ndarray


def train_context_tree(
    docs_df: DataFrame, depth: int = MAX_DEPTH, fold_case: bool = False
) -> ContextTree:
    """Count the byte n-grams in all rows and compute the tree weights. With empty input, every byte costs eight bits.

    With `fold_case`, ASCII letters are lowercased during both training and scoring.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    counts_df = materialize(
        count_ngrams(
            docs_df, _pad_text_bytes(depth), depth + 1, F.lit(""), fold_case
        ).drop("label")
    )

    def compute_root_stats(table: pa.Table) -> Iterator[Columns]:
        for weights in _compute_subtree_weights(table, depth):
            yield weights.parents, *weights.tallies, weights.log_weighted

    schema = "node bigint, zeros double, ones double, log_weighted double"
    stats_by_node = map_groups(
        _with_subtree_key(counts_df, depth), "subtree", compute_root_stats, schema
    ).groupBy("node")
    nodes, *columns = (
        column.to_numpy()
        for column in stats_by_node.sum("zeros", "ones", "log_weighted")
        .toArrow()
        .columns
    )
    first_level = np.zeros((3, 256 * 256))
    first_level[:, nodes] = columns
    return ContextTree(
        depth,
        fold_case,
        counts_df,
        *_compute_top_weights(first_level[:2], first_level[2]),
    )


def compute_code_lengths(model: ContextTree, ngrams_df: DataFrame) -> DataFrame:
    """Return the code length in `bits` of each `gram`'s last byte given its context, including for unseen n-grams."""
    depth = model.depth
    shallow_probs = model.shallow
    deep_share = model.deep_share

    def score_subtree(table: pa.Table) -> Iterator[Columns]:
        is_query = table["count"].to_numpy() == 0
        if is_query.any():
            bits = np.zeros(len(table))
            for weights in _compute_subtree_weights(table, depth):
                node = weights.parents[weights.roots]
                bits -= np.log2(
                    shallow_probs[weights.bits, node]
                    + deep_share[node] * weights.probabilities
                )
            yield table["gram"].to_numpy()[is_query], bits[is_query]

    # Add the query n-grams with a count of zero so that they do not affect the weights.
    combined_df = model.counts.unionByName(ngrams_df.selectExpr("gram", "0L AS count"))
    return map_groups(
        _with_subtree_key(combined_df, depth),
        "subtree",
        score_subtree,
        "gram bigint, bits double",
    )


def score_texts(
    docs_df: DataFrame, model: ContextTree, max_common_ngrams: int = MAX_COMMON_NGRAMS
) -> DataFrame:
    """Return each row's document key, `n_bytes`, code length in `bits`, `bits_per_byte` and `log10_probability`.

    The end-of-text marker is encoded and counted as a byte, so null or empty text has one byte. Code lengths for up to
    `max_common_ngrams` frequent n-grams are broadcast. The rest are joined, so the limit does not affect scores.
    """
    depth, fold_case = model.depth, model.fold_case
    common_lengths = compute_code_lengths(
        model, filter_most_frequent(model.counts, max_common_ngrams)
    ).toArrow()
    broadcast_lookup = docs_df.sparkSession.sparkContext.broadcast(
        (pd.Index(common_lengths["gram"].to_numpy()), common_lengths["bits"].to_numpy())
    )

    def score_common_ngrams(
        padded_text: bytes,
    ) -> tuple[int, float, list[tuple[int, int]]]:
        index, code_lengths = broadcast_lookup.value
        bits, rare_counts = 0.0, Counter()
        for ngrams in byte_ngrams(padded_text, depth + 1, fold_case):
            positions = index.get_indexer(ngrams)
            bits += code_lengths[positions[positions >= 0]].sum()
            rare_counts.update(ngrams[positions < 0].tolist())
        return len(padded_text) - depth, bits, list(rare_counts.items())

    partial_scores_df = materialize(
        docs_df.select(
            *key_columns(),
            expand_struct(
                map_values(_pad_text_bytes(depth), score_common_ngrams, _PARTIAL_SCORE)
            ),
        )
    )
    rare_ngrams_df = partial_scores_df.select(*DOCUMENT_KEY, F.inline("rare"))
    code_lengths_df = prepare_join_side(
        compute_code_lengths(model, rare_ngrams_df.select("gram").distinct())
    )
    rare_bits_df = (
        rare_ngrams_df.distinct()
        .join(code_lengths_df, "gram")
        .groupBy(*DOCUMENT_KEY)
        .agg(*aliased_columns(rare_bits="sum(n * bits)"))
    )
    totals_df = join_on_document_key(partial_scores_df, rare_bits_df).select(
        *DOCUMENT_KEY,
        "n_bytes",
        *aliased_columns(bits="common_bits + coalesce(rare_bits, 0)"),
    )
    return totals_df.select(
        "*",
        *aliased_columns(
            bits_per_byte="bits / n_bytes",
            log10_probability=f"-bits * {literal(math.log10(2))}",
        ),
    )


def _pad_text_bytes(depth: int) -> Column:
    return F.concat(
        F.lit(BOUNDARY * depth), sanitised_text().cast("binary"), F.lit(BOUNDARY)
    )


def _with_subtree_key(ngrams_df: DataFrame, depth: int) -> DataFrame:
    subtree_key = F.shiftright("gram", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        256**SUBTREE_DEPTH - 1
    )
    return ngrams_df.withColumn("subtree", subtree_key)


class _SubtreeWeights(NamedTuple):
    """Subtree weights for one bit position. The first three fields are per root, the others per n-gram."""

    parents: np.ndarray
    tallies: np.ndarray
    log_weighted: np.ndarray
    roots: np.ndarray
    bits: np.ndarray
    probabilities: np.ndarray


def _compute_subtree_weights(table: pa.Table, depth: int) -> Iterator[_SubtreeWeights]:
    """Compute the weights of complete subtrees bottom-up, for each of the eight bit positions.

    A node id packs a leading 1, the byte's earlier bits and the context bytes, most recent first. Dropping the
    least significant byte gives the parent's id.
    """
    ngrams = table["gram"].to_numpy()
    counts = table["count"].to_numpy()
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (256**depth - 1)
    for bit_position in reversed(range(8)):
        bits = symbols >> bit_position & 1
        nodes = (symbols + 256) >> (bit_position + 1) << 8 * depth | contexts
        bit_counts = np.stack([counts * (1 - bits), counts * bits])
        node_indices = np.arange(len(ngrams))
        log_weighted = None
        probabilities = 0.0
        for _ in range(depth - SUBTREE_DEPTH + 1):
            nodes, parents = np.unique(nodes, return_inverse=True)
            bit_counts = np.stack(
                [np.bincount(parents, child_counts) for child_counts in bit_counts]
            )
            if log_weighted is None:
                log_weighted = _kt_log_probability(bit_counts)
                mix_weights = np.ones(len(nodes))
            else:
                log_weighted, mix_weights = _mix_log_probabilities(
                    bit_counts, np.bincount(parents, log_weighted)
                )
            node_indices = parents[node_indices]
            probabilities = (
                mix_weights[node_indices]
                * _kt_next_bit_probabilities(bit_counts)[bits, node_indices]
                + (1 - mix_weights[node_indices]) * probabilities
            )
            nodes >>= 8
        yield _SubtreeWeights(
            nodes, bit_counts, log_weighted, node_indices, bits, probabilities
        )


def _compute_top_weights(
    bit_counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the depth-1 totals, return the probability contributed by depths 0 and 1 and the subtree's mixture weight."""
    log_weighted, mix_weights = _mix_log_probabilities(bit_counts, log_children)
    root_counts = bit_counts.reshape(2, 256, 256).sum(axis=2)
    root_weights = _mix_log_probabilities(
        root_counts, log_weighted.reshape(256, 256).sum(axis=1)
    )[1]
    root_contribution = (root_weights * _kt_next_bit_probabilities(root_counts)).repeat(
        256, axis=1
    )
    child_weights = (1 - root_weights).repeat(256)
    return root_contribution + child_weights * mix_weights * _kt_next_bit_probabilities(
        bit_counts
    ), child_weights * (1 - mix_weights)


def _mix_log_probabilities(
    bit_counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's log weighted probability and the mixture weight of its own KT estimate."""
    log_kt = _kt_log_probability(bit_counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _kt_log_probability(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    gamma_args, inverse = np.unique(
        np.vstack([bit_counts + 0.5, bit_counts.sum(axis=0) + 1]).ravel(),
        return_inverse=True,
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.array(
        [math.lgamma(value) for value in gamma_args.tolist()]
    )[inverse].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - 2 * math.lgamma(0.5)


def _kt_next_bit_probabilities(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being zero and one."""
    return (bit_counts + 0.5) / (bit_counts.sum(axis=0) + 1)
