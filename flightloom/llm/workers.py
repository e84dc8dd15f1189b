"""Utilities for running the package's Python helpers on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from flightloom.storage import files
from flightloom.storage.scratch import get_scratch_root

# Result columns in schema order.
Columns = Iterable[np.ndarray | pa.Array | list]

# Lower than Spark's 64 MB default because each batch has several off-heap copies: as vectors, in transit and in Python.
BATCH_BYTES = 8 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless already configured, and ship this package to the executors.

    Shipping is skipped if the package was loaded from a `--py-files` archive, which executors already have.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = files.join(
        get_scratch_root(spark), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def map_values(
    column: Column,
    func: Callable[[Any], Any],
    result_type: str,
    prefilter_pattern: str = "",
) -> Column:
    """Apply `func` to each value in a column, converting only one value at a time to a Python object.

    If the RE2 `prefilter_pattern` is set, non-matching texts return null. Arrow scans the whole batch in linear time.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        matches = (
            pc.match_substring_regex(batch, prefilter_pattern).to_pylist()
            if prefilter_pattern
            else repeat(True)
        )
        return pa.array(
            [
                func(value.as_py()) if matched else None
                for value, matched in zip(batch, matches)
            ],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, producing any number of result batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to Arrow tables containing one or more complete groups, sorted by the integer `key`.

    The caller must ensure that group sizes are bounded. Small groups share a call to reduce overhead. Range
    partitioning keeps large groups from landing in the same task, as they could with hash partitioning.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield from func(
                    pa.Table.from_batches([*buffered_batches, batch[:last_group_start]])
                )
                buffered_batches = []
            buffered_batches.append(batch[last_group_start:])
        if buffered_batches:
            yield from func(pa.Table.from_batches(buffered_batches))

    return map_batches(
        df.repartitionByRange(key).sortWithinPartitions(key), process_partition, schema
    )
