"""Read corpus tables and join per-document results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.text import sanitised_text
from flightloom.operators.joins import broadcast_if_within_limit, join_null_safe
from flightloom.storage import files
from flightloom.storage.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# With a few numbers or a short string per row, this is a hash table of about 40 MB.
MAX_BROADCAST_ROWS = 400_000


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def key_columns() -> list[Column]:
    """Return the column expressions that compute `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64(sanitised_text()).alias("text_hash")]


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, broadcasting it if small. Otherwise joins shuffle and split skewed keys."""
    materialized_df = materialize(df)
    return broadcast_if_within_limit(
        MAX_BROADCAST_ROWS, materialized_df, materialized_df.count()
    )


def join_on_document_key(df: DataFrame, per_document_df: DataFrame) -> DataFrame:
    """Left-join on `DOCUMENT_KEY`, rebalancing so that Spark can handle skew from heavily duplicated documents."""
    return join_null_safe(df, per_document_df.hint("rebalance"), DOCUMENT_KEY, "left")


def only(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose `DOCUMENT_KEY` is in `keys_df`."""
    return _join_document_keys(docs_df, keys_df, "left_semi")


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose `DOCUMENT_KEY` is not in `keys_df`."""
    return _join_document_keys(docs_df, keys_df, "left_anti")


def _join_document_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys_df = prepare_join_side(keys_df.select(*DOCUMENT_KEY).distinct())
    return docs_df.join(
        distinct_keys_df,
        docs_df["doc_id"].eqNullSafe(distinct_keys_df["doc_id"])
        & (F.xxhash64(sanitised_text()) == distinct_keys_df["text_hash"]),
        how,
    )
