"""Byte n-gram extraction and corpus-level counting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.workers import Columns, map_batches

# Long texts are processed in fixed-size blocks, and a task flushes partial counts when its n-gram buffer is full.
NGRAMS_PER_BLOCK = 1 << 16
MAX_BUFFERED_NGRAMS = 1 << 22


def byte_ngrams(
    data: bytes, width: int, fold_case: bool = False
) -> Iterator[np.ndarray]:
    """Yield all n-grams of `width` bytes (at most seven) in blocks, encoded as little-endian integers."""
    for start in range(0, len(data) - width + 1, NGRAMS_PER_BLOCK):
        block = data[start : start + NGRAMS_PER_BLOCK + width - 1]
        padded = (block.lower() if fold_case else block) + bytes(8)
        int64_windows = np.ndarray(len(block) - width + 1, "<i8", padded, strides=1)
        yield int64_windows & ((1 << 8 * width) - 1)


def count_ngrams(
    df: DataFrame, data: Column, width: int, label: Column, fold_case: bool = False
) -> DataFrame:
    """Return the `count` of each `gram` in the binary `data` per string `label`, pre-aggregating before the shuffle.

    With `fold_case`, ASCII letters are lower-cased first.
    """

    def flush_counts(buffers: dict[str, list[np.ndarray]]) -> Iterator[Columns]:
        while buffers:
            label_value, blocks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(blocks), return_counts=True)
            yield pa.repeat(label_value, len(ngrams)), ngrams, counts

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffers, n_buffered = defaultdict(list), 0
        for batch in batches:
            for label_value, content in zip(batch["label"].to_pylist(), batch["data"]):
                for ngrams in byte_ngrams(content.as_py(), width, fold_case):
                    buffers[label_value].append(ngrams)
                    n_buffered += len(ngrams)
                    if n_buffered >= MAX_BUFFERED_NGRAMS:
                        yield from flush_counts(buffers)
                        n_buffered = 0
        yield from flush_counts(buffers)

    labelled = df.select(label.alias("label"), data.alias("data"))
    partial_counts = map_batches(
        labelled, count_partition, "label string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` rows with the highest `count`, using a power-of-two threshold to avoid a sort."""
    bit_length = F.length(F.bin("count"))
    cumulative_rows = 0
    for n_bits, n_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(bit_length > n_bits)
    return counts
