"""Utilities for small files (reports, markers and commit files) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in file listings."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded URI."""
    return resolve_path(spark, path)[1].toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden and marker files, or an empty list if it is missing."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a UTF-8 file of any size, stripping any BOM. Return None if the file is empty."""
    fs, hadoop_path = resolve_path(spark, path)
    # The local file system's checksum layer cannot open file names that contain a colon.
    if fs.getClass().getSimpleName() in ("LocalFileSystem", "ProxyLocalFileSystem"):
        fs = fs.getRawFileSystem()
    with closing(fs.open(hadoop_path)) as stream:
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        line = getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()
    return line and line.removeprefix("\N{BYTE ORDER MARK}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file, serializing dates and times in ISO format."""
    text = json.dumps(
        document,
        indent=2,
        ensure_ascii=False,
        allow_nan=False,
        default=lambda value: value.isoformat(),
    )
    write_text(spark, path, text + "\n")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise FileExistsError if the target already exists."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def concatenate(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Concatenate the source files in order by streaming them into `target`."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    target_fs, target_path = resolve_path(spark, target)
    with closing(target_fs.create(target_path, True)) as output_stream:
        for source in sources:
            source_fs, source_path = resolve_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES)
