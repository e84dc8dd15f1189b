"""Tests for sequence packing against a best-fit-decreasing reference, and for exact token ID round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightloom.llm import packing, queries
from flightloom.llm.vocabularies import TextEncoder, pack_ids, get_vocabulary_path
from flightloom.session import changed_settings
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_vocabulary_path(queries.PACKING_VOCABULARY)))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(
        get_vocabulary_path(queries.PACKING_VOCABULARY).read_bytes(), by_word=True
    )


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    return sorted(loads)


def compute_contiguous_loads(slots):
    """Return sorted sequence loads from (sequence, offset, length) slots, asserting that the slots are contiguous."""
    loads = Counter()
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots, ranks = [], defaultdict(list)
    for entry in packing.plan_slots(histogram, 24):
        for n in range(entry.n_sequences * entry.per_sequence):
            sequence, slot_index = divmod(n, entry.per_sequence)
            slots.append(
                (
                    entry.first_sequence + sequence,
                    entry.first_offset + slot_index * entry.length,
                    entry.length,
                )
            )
            ranks[entry.length].append(entry.first_rank + n)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert compute_contiguous_loads(slots) == compute_best_fit_loads(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            packing.plan_slots(
                {length: 10**12 // length + length for length in range(1, 4097)}
            )
        )
        < 8 * 4096
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("aΣ's ^\t\n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}<|>"),
        max_size=3,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, word_encoder, texts):
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_slot_assignment_with_duplicates_is_independent_of_partitioning(spark):
    input_rows = [(None, 3)] * 500 + [(n, 1 + n % 10) for n in range(200)]
    pieces = make_df(spark, "rank bigint, length bigint", input_rows)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(packing.assign_slots(pieces.repartition(7), capacity=10))
    assert actual == rows(packing.assign_slots(pieces, capacity=10))
    assert compute_contiguous_loads(
        (row[2], row[3], row[1]) for row in actual
    ) == compute_best_fit_loads([row[1] for row in input_rows], 10)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.assign_slots(
            make_df(spark, "length bigint", [(5,), (length,)]), capacity=10
        )


def test_rank_index_limits_join_fanout_for_frequent_short_length():
    histogram = {**dict.fromkeys(range(2049, 4096), 1_000_000), 3: 10**11}
    plan = packing.plan_slots(histogram)
    stride, entries = packing.index_by_rank(plan)
    candidate_pair_count = sum(
        min(stride, histogram[length] - block * stride) for block, length, *_ in entries
    )
    assert sum(histogram[entry.length] for entry in plan) > 500 * sum(
        histogram.values()
    )
    assert candidate_pair_count <= 3 * sum(histogram.values()) and len(
        entries
    ) <= 3 * len(plan)
