"""Materialize and cache intermediate results for reuse, tolerating executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightloom.storage import files

# Default folder for intermediate results outside a `scratch_space`, unique to this process.
_PROCESS_FOLDER = f"flightloom-{uuid.uuid4().hex}"

# Spark local property naming a thread's innermost `scratch_space`. The thread's concurrent actions inherit it.
_SPACE = "flightloom.scratch.space"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    scratch_folder = spark.sparkContext.getLocalProperty(_SPACE) or _PROCESS_FOLDER
    return files.join(
        get_scratch_root(spark), scratch_folder, f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a dedicated scratch folder that is deleted on exit.

    DataFrames created inside the context may read from that folder, so write or collect them before exiting.
    """
    sc = spark.sparkContext
    scratch_folder = f"flightloom-{uuid.uuid4().hex}"
    previous_folder = sc.getLocalProperty(_SPACE)
    fs, hadoop_path = files.resolve_path(
        spark, files.join(get_scratch_root(spark), scratch_folder)
    )
    sc.setLocalProperty(_SPACE, scratch_folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SPACE, previous_folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch folder as Parquet and read it back.

    This truncates the lineage like a checkpoint, but still allows downstream column pruning and gives Spark
    accurate size statistics for broadcast decisions.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    (df.hint("rebalance", partition_by) if partition_by else df).write.parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed.

    If `eager`, populate the cache immediately so Spark has accurate size statistics when planning the first join.
    """
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()
