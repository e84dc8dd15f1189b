"""Pack tokenised documents into fixed-capacity training sequences, using best-fit bin packing on a length histogram.

The plan depends only on the number of chunks of each length, so its size is bounded by the capacity rather than the
corpus size. Chunks are then assigned to the planned slots by their rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.llm.text import sanitised_text
from flightloom.llm.vocabularies import ID_BYTES, TextEncoder, pack_ids
from flightloom.llm.workers import Columns, map_batches
from flightloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_within_limit
from flightloom.storage.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


class SlotAllocation(NamedTuple):
    """Slots for chunks of one length, from `first_rank`: `per_sequence` in each of `n_sequences` adjacent sequences."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int

    @property
    def ranks(self) -> range:
        """The ranks of the chunks assigned to these slots."""
        return range(
            self.first_rank, self.first_rank + self.n_sequences * self.per_sequence
        )


class _SequenceRange(NamedTuple):
    """Adjacent sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    n_sequences: int


def tokenise_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise every row, append `eos_token_id`, and split the result into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, a zero-based index `piece`, the `start` and `length` of its tokens in the document, and
    the token `ids` as little-endian 32-bit integers. A null or empty text yields one chunk with only the EOS token.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def iter_chunks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, int, int, int, bytes]]:
        for row_index, text_ids in enumerate(
            broadcast_encoder.value.encode(batch["text"])
        ):
            ids = text_ids.as_py() + pack_ids([eos_token_id])
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield row_index, chunk_index, start, len(chunk) // ID_BYTES, chunk

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_indices, *columns = map(list, zip(*iter_chunks(batch)))
            yield batch["doc_id"].take(row_indices), *columns
            # Workers are reused across tasks, and Arrow would otherwise hold its peak memory until they exit.
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", sanitised_text().alias("text"))
    return map_batches(
        texts,
        chunk_partition,
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = MAX_SEQUENCE_LENGTH
) -> list[SlotAllocation]:
    """Plan slot allocations by best-fit decreasing over a histogram of chunk lengths.

    The best-fit sequence for a chunk remains the best fit for that length until it runs out of space, so whole ranges
    of sequences are filled at once. Each length adds at most three ranges, and every allocation but a length's last at
    least halves a range's free space, which bounds the plan at about 3 * capacity * log2(capacity) entries.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan: list[SlotAllocation] = []
    open_ranges: list[_SequenceRange] = []
    next_sequence_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(
                open_ranges, length, key=lambda seq_range: seq_range.room
            )
            if best_fit_index < len(open_ranges):
                free_space, first_id, size = open_ranges.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_sequence_id
                size = max((count - rank) // (capacity // length), 1)
                next_sequence_id += size
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(size, (count - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    first_id,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            for seq_range in _SequenceRange(
                free_space - per_sequence * length, first_id, n_filled
            ), _SequenceRange(free_space, first_id + n_filled, size - n_filled):
                if seq_range.room and seq_range.n_sequences:
                    insort(open_ranges, seq_range)
    return plan


def index_by_rank(plan: Sequence[SlotAllocation]) -> tuple[int, list[tuple[int, ...]]]:
    """Return a block size and one `(block, *allocation)` row for each block of ranks that an allocation overlaps.

    A common short length fills gaps in thousands of sequence ranges, so joining on length alone would compare each
    chunk with all those allocations. With about as many blocks as allocations, a chunk matches only a few on average.
    """
    block_size = max(
        sum(len(allocation.ranks) for allocation in plan) // max(len(plan), 1), 1
    )
    return block_size, [
        (block, *allocation)
        for allocation in plan
        for block in range(
            allocation.ranks[0] // block_size, allocation.ranks[-1] // block_size + 1
        )
    ]


def assign_slots(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`; other lengths raise ValueError.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Duplicate rows each get a slot. Rows of equal
    length are ranked by a hash of their content, so the result does not depend on how the input is partitioned.
    """
    content = chunks.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("row")
    )
    ranked, histogram = _rank_within_length(content)
    block_size, entries = index_by_rank(plan_slots(histogram, capacity))
    plan = _create_lookup_df(
        chunks.sparkSession, ("block", *SlotAllocation._fields), entries
    )
    assigned_chunks = (
        ranked.selectExpr("*", f"rank div {block_size} AS block")
        .join(plan, ["length", "block"])
        .filter("rank >= first_rank AND rank < first_rank + n_sequences * per_sequence")
    )
    slot_columns = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) div per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    return assigned_chunks.select("row.*", *slot_columns)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence, with `length`, `ids`, and the chunks' `offsets` and `doc_ids`."""
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        *aliased_columns(
            length="sum(length)",
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    sequence_columns = aliased_columns(
        ids="aggregate(parts.ids, X'', (whole, part) -> concat(whole, part))",
        offsets="parts.offset",
        doc_ids="parts.doc_id",
    )
    return grouped.select("sequence_id", "length", *sequence_columns)


def _rank_within_length(df: DataFrame) -> tuple[DataFrame, Counter[int]]:
    """Add a zero-based `rank` among rows of the same length, and return the result with the length histogram.

    A window function would send all rows of a common length to one task, so rows are range-partitioned and numbered
    per partition instead. Partitions are ordered by length, so the summary has at most (lengths + partitions) rows.
    """
    # The serial number lets identical rows span partitions. Materialising it keeps it stable if an executor is lost.
    materialised = materialize(
        df.select(
            "*",
            *aliased_columns(
                tie="xxhash64(row)", serial="monotonically_increasing_id()"
            ),
        )
    )
    sort_keys = ("length", "tie", "serial")
    ordered = materialised.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_columns = aliased_columns(
        part="spark_partition_id()", place="monotonically_increasing_id()"
    )
    numbered = materialize(ordered.select("length", "row", *position_columns))

    histogram: Counter[int] = Counter()
    rank_offsets = []
    summary = numbered.groupBy("length", "part").agg(
        *aliased_columns(size="count(*)", first_place="min(place)")
    )
    for length, partition_id, n_rows, first_row_id in sorted(
        summary.collect(), key=lambda row: row.part
    ):
        rank_offsets.append((length, partition_id, histogram[length] - first_row_id))
        histogram[length] += n_rows
    with_offsets = numbered.join(
        _create_lookup_df(df.sparkSession, ("length", "part", "shift"), rank_offsets),
        ["length", "part"],
    )
    return with_offsets.selectExpr("length", "row", "place + shift AS rank"), histogram


def _create_lookup_df(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[Sequence[int]]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return broadcast_if_within_limit(
        MAX_BROADCAST_ROWS, spark.createDataFrame(pa.table(columns)), len(rows)
    )
