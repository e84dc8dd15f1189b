"""Versioned model storage. Each model is published together with its threshold, metrics and serving lookups."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightloom.models.features import carrier_lookup, congestion_lookup, route_lookup
from flightloom.session import (
    map_concurrently,
    create_report_dataframe,
    run_concurrently,
)
from flightloom.storage import files
from flightloom.storage.commits import CommitLog

LOGISTIC, BOOSTED = "logistic", "boosted"

LOOKUPS = {
    "route_lookup": route_lookup,
    "carrier_lookup": carrier_lookup,
    "congestion_lookup": congestion_lookup,
}

METRIC_COLUMNS = (
    "model_name string, split_name string, flights bigint, base_rate double, auc double, avg_precision double,"
    " brier double, threshold double, precision_at_t double, recall_at_t double, top_precision double, lift double"
)


@dataclass(frozen=True)
class ModelBundle:
    """Scoring artifacts: a model, its operating threshold and the `LOOKUPS` tables keyed by name."""

    model: PipelineModel
    threshold: float
    lookups: Mapping[str, DataFrame]


class StagedModel:
    """An unpublished model version whose artifacts are being written."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._log = CommitLog(spark, model_dir)
        self._version = uuid.uuid4().hex
        self._folder = files.join(model_dir, self._version)
        self._lookups: list[str] = []

    def write_model(self, model: PipelineModel) -> None:
        """Save the fitted pipeline."""
        model.save(files.join(self._folder, "model"))

    def write_lookups(self, features: DataFrame) -> None:
        """Build the serving lookups from a feature table and save them alongside the model."""

        def write_lookup(lookup_name: str) -> str:
            LOOKUPS[lookup_name](features).write.parquet(
                files.join(self._folder, lookup_name)
            )
            return lookup_name

        self._lookups = map_concurrently(features.sparkSession, write_lookup, LOOKUPS)

    def publish(self, threshold: float, **metadata: Any) -> None:
        """Commit this version as the current one, with its threshold, `metrics` and any other metadata."""
        entry = {
            "version": self._version,
            "lookups": self._lookups,
            "threshold": threshold,
            **metadata,
        }
        self._log.publish(entry, self._log.latest())


class ModelStore:
    """A file-based model registry with one entry per model name. Publishing replaces that entry atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def draft(self, name: str) -> StagedModel:
        """Stage a new model version, which is not visible to readers until published."""
        return StagedModel(self.spark, files.join(self.path, name))

    def entry(self, name: str) -> dict[str, Any]:
        """Return a model's latest published entry, or an empty dict if there is none."""
        return CommitLog(self.spark, files.join(self.path, name)).latest().content

    def load(self, name: str = BOOSTED) -> ModelBundle:
        """Load a model's published bundle. Raise FileNotFoundError if none has been published."""
        entry = self.entry(name)
        if not entry:
            raise FileNotFoundError(
                f"no {name} model has been published to {self.path}"
            )
        version_dir = files.join(self.path, name, entry["version"])
        model, lookups = run_concurrently(
            self.spark,
            lambda: PipelineModel.load(files.join(version_dir, "model")),
            lambda: {
                lookup: self.spark.read.parquet(files.join(version_dir, lookup))
                for lookup in entry["lookups"]
            },
        )
        return ModelBundle(model, entry["threshold"], lookups)

    def metrics(self) -> DataFrame:
        """Return the stored validation and test metrics for every model."""
        records = [
            {"model_name": name, "split_name": split_name, **split_metrics}
            for name in files.list_names(self.spark, self.path)
            for split_name, split_metrics in self.entry(name).get("metrics", {}).items()
        ]
        return create_report_dataframe(self.spark, records, METRIC_COLUMNS)
