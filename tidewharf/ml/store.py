"""Persistence for fitted models and their evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tidewharf.sources import files

log = logging.getLogger(__name__)

# Safety limit: training normally stops at its tolerance. Hitting it is reported as non-convergence.
MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class Predictions:
    """A model's output rows, with evaluation metrics for those whose outcome is known."""

    rows: DataFrame
    metrics: Mapping[str, float | None]


@dataclass(frozen=True)
class ModelStore:
    """Versioned storage for one model. Each fit is a new version, so earlier ones stay usable."""

    spark: SparkSession
    folder: str

    def save(self, model: PipelineModel, iterations: int) -> None:
        """Save a new version and record in its ``fit.json`` whether training converged."""
        version_dir = f"{self.folder}/versions/{self._newest_number() + 1:06d}"
        model.save(version_dir)
        summary = {
            "iterations": iterations,
            "converged": iterations < model.stages[-1].getMaxIter(),
        }
        files.write_text(self.spark, f"{version_dir}/fit.json", json.dumps(summary))
        log.log(
            logging.INFO if summary["converged"] else logging.WARNING,
            "%s: %s",
            version_dir,
            summary,
        )

    def newest(self) -> PipelineModel:
        """Load the latest saved version."""
        return PipelineModel.load(f"{self.folder}/versions/{self._newest_number():06d}")

    def report(self, predictions: Predictions) -> DataFrame:
        """Log the metrics, save them as ``metrics.json`` and return the rows."""
        log.info("%s: %s", self.folder, predictions.metrics)
        files.write_text(
            self.spark, f"{self.folder}/metrics.json", json.dumps(predictions.metrics)
        )
        return predictions.rows

    def _newest_number(self) -> int:
        versions = files.list_children(self.spark, f"{self.folder}/versions")
        return max((int(path.rpartition("/")[2]) for path in versions), default=0)
