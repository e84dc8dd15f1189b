"""Commit log for atomic writes: data is written to a new folder, then referenced in a numbered commit file."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from flightloom.storage import files


@dataclass(frozen=True)
class Commit:
    """A committed version. Number 0 means nothing has been committed yet."""

    number: int = 0
    content: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """Commit history for the data under a path. Readers see only the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = files.join(path, "commits")

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so it can be found by binary search."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Commit(version, files.read_json(self._spark, self._record(version)))
            if version
            else Commit()
        )

    def publish(self, content: dict[str, Any], parent: Commit) -> None:
        """Commit `content` as the version after `parent`. Raise FileExistsError if another writer committed first."""
        temp_path = files.join(self._folder, f"_draft-{uuid.uuid4().hex}")
        files.write_json(self._spark, temp_path, content)
        files.move(self._spark, temp_path, self._record(parent.number + 1))

    def _record(self, version: int) -> str:
        return files.join(self._folder, f"{version:012d}.json")
