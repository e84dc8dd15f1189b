"""Stream lines from CSV files as they arrive in a directory.

Spark's file source ignores names that start with `_` or `.`. For each such file, a one-line notification containing its
path is written to a second directory, which is also streamed. Every file is ingested exactly once, without copying.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.expressions import aliased_columns
from flightloom.functions.text import decode_uri
from flightloom.operators.joins import broadcast_if_within_limit
from flightloom.sources.csv_lines import MAX_BROADCAST_FILES, split_lines, with_columns
from flightloom.sources.csv_tree import SUFFIX, CsvTree
from flightloom.sources.file_sets import WITHOUT_CHECKSUMS, is_hidden, list_files
from flightloom.storage import files
from flightloom.storage.scratch import cached, materialize
from flightloom.streaming.batches import MAX_BATCH_BYTES, NO_FILE_TOO_OLD, file_stream

NOTIFICATIONS_PER_BATCH = 1000
NOTICE_INTERVAL_SECONDS = 60


class CsvInbox:
    """A CSV landing directory, paired with an internal directory for hidden-file notifications."""

    def __init__(
        self, spark: SparkSession, input_dir: str, notification_dir: str
    ) -> None:
        self._spark = spark
        self._folder = str(input_dir)
        self._notices = notification_dir

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Return a stream of lines from new CSV files and notifications. Pass each micro-batch to `split`."""
        self.post_notices()
        csv_reader = file_stream(self._spark, "value string", max_batch_bytes)
        csv_reader = csv_reader.options(
            pathGlobFilter=f"*{SUFFIX}", **WITHOUT_CHECKSUMS
        )
        notification_reader = self._spark.readStream.options(
            maxFilesPerTrigger=NOTIFICATIONS_PER_BATCH, maxFileAge=NO_FILE_TOO_OLD
        )
        columns = aliased_columns(
            uri="_metadata.file_path",
            in_head="_metadata.file_block_start = 0",
            line_text="value",
        )
        visible_lines = csv_reader.text(self._folder).select(*columns)
        notifications = notification_reader.text(self._notices).select(*columns)
        return visible_lines.selectExpr("*", "false AS is_notice").union(
            notifications.selectExpr("*", "true")
        )

    def split(self, batch_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Parse a micro-batch's files with `split_lines` and materialize the result. Each file is read once."""
        with cached(
            batch_df.selectExpr("*", "monotonically_increasing_id() AS line_no"),
            eager=False,
        ) as lines:
            header_positions = materialize(
                lines.filter("in_head")
                .groupBy("uri")
                .agg(*aliased_columns(line_no="min(line_no)"))
            )
            file_count = header_positions.count()
            header_lines = lines.join(
                broadcast_if_within_limit(
                    MAX_BROADCAST_FILES, header_positions, file_count
                ),
                ["uri", "line_no"],
            )
            metadata_columns = aliased_columns(
                file_path=decode_uri("uri"), header="line_text", layout="md5(line_text)"
            )
            headers = materialize(
                header_lines.select("uri", "is_notice", *metadata_columns)
            )

            csv_headers = headers.filter("NOT is_notice")
            file_metadata = broadcast_if_within_limit(
                MAX_BROADCAST_FILES,
                csv_headers.select("uri", "file_path", "layout"),
                file_count,
            )
            layouts = with_columns(csv_headers.select("layout", "header").distinct())
            visible_lines = split_lines(
                lines.join(file_metadata, "uri"), layouts, file_count, columns
            )
            hidden_paths = [
                path
                for (path,) in headers.filter("is_notice").select("header").collect()
            ]
            return materialize(
                visible_lines.union(
                    CsvTree.open(
                        batch_df.sparkSession, self._folder, hidden_paths
                    ).lines(columns)
                )
            )

    def post_notices(self) -> None:
        """Write a notification for each hidden CSV file that does not already have one."""
        files.make_folder(self._spark, self._notices)
        existing_names = set(files.list_names(self._spark, self._notices))
        root = files.qualify_path(self._spark, self._folder)
        for path in list_files(self._spark, self._folder):
            name = hashlib.sha256(path.encode()).hexdigest()
            if (
                path.endswith(SUFFIX)
                and is_hidden(path[len(root) :])
                and name not in existing_names
            ):
                temp_path = files.join(self._notices, f"_draft-{uuid.uuid4().hex}")
                files.write_text(self._spark, temp_path, path)
                files.move(self._spark, temp_path, files.join(self._notices, name))

    def keep_posting(self, query: StreamingQuery) -> None:
        """Poll for hidden files in a background thread while the query runs. Stop the query if polling fails."""

        def poll_hidden_files() -> None:
            try:
                while not query.awaitTermination(NOTICE_INTERVAL_SECONDS):
                    self.post_notices()
            finally:
                query.stop()

        threading.Thread(target=poll_hidden_files, daemon=True).start()
