"""Crash-safe rewrites of selected table partitions.

Spark cannot safely overwrite files that it is reading, so the new partition data is first staged
under ``_staged`` and then published with a dynamic partition overwrite. If a job fails before
staging completes, the table is unchanged. If it fails later, the staged rows are complete: readers
see them, and the next writer finishes publishing them. Concurrent writers are not supported.

A job cleans up only its own staging data. Files left in ``_staged`` by an interrupted job can be
deleted manually once a later write has succeeded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, to_json

from tidewharf.session import run_concurrently
from tidewharf.sources import files
from tidewharf.sources.tables import (
    truncate_partition,
    partition_folder_value,
    overwrite_partitions,
    read_table,
    table_exists,
    write_table,
)

STAGING_FOLDER = "_staged"
LABELS_FILE = "_partitions.json"

# Marker suffixes for a staging folder: staging is complete, and a later run has published it.
READY = ".ready"
RECOVERED = ".recovered"


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose partitions are identified by labels: their values as a JSON string array."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return table_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table as of the last fully staged rewrite."""
        rows = read_table(self.spark, self.path)
        for path in self._unpublished():
            rows = self.outside(rows, self._staged_labels(path))
            rows = rows.unionByName(read_table(self.spark, path))
        return rows

    def labels(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition labels, a list no larger than Spark's folder listing."""
        partitions = rows.select(*self.partition_by).distinct()
        return sorted(
            {row[0] for row in partitions.select(self._label(rows)).collect()}
        )

    def within(self, rows: DataFrame, labels: Collection[str]) -> DataFrame:
        """Filter rows to the given partitions. Other partitions are pruned from the scan."""
        return rows.filter(self._is_among(rows, labels))

    def outside(self, rows: DataFrame, labels: Collection[str]) -> DataFrame:
        """Exclude rows in the given partitions."""
        return rows.filter(~self._is_among(rows, labels))

    def recover(self) -> None:
        """Publish data staged by an interrupted job. Writers call this before reading the table."""
        for path in self._unpublished():
            self._publish(path, read_table(self.spark, path))
            files.write_text(self.spark, path + RECOVERED, "")

    def rewrite(
        self,
        labels: Collection[str],
        rows: DataFrame,
        prepare_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which should be clustered by partition.

        The rows are not shuffled here. ``prepare_fn`` runs on the staged rows before they become
        visible. It may arrange them for publishing, or raise to leave the table unchanged.
        """
        staging = files.OwnedFolder(
            self.spark, f"{self.path}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
        )
        write_table(rows.sortWithinPartitions(*self.partition_by), staging.path)
        files.write_text(
            self.spark, f"{staging.path}/{LABELS_FILE}", json.dumps(sorted(labels))
        )
        prepared = prepare_fn(read_table(self.spark, staging.path))

        ready_marker = files.OwnedFolder(self.spark, staging.path + READY)
        self._publish(staging.path, prepared)
        ready_marker.remove()
        staging.remove()

    def _publish(self, staged_path: str, rows: DataFrame) -> None:
        def truncate(label: str) -> None:
            truncate_partition(self.spark, self.path, json.loads(label))

        overwrite_partitions(rows, self.path, self.partition_by, clustered=True)
        non_empty_labels = self.labels(read_table(self.spark, staged_path))
        run_concurrently(
            self.spark,
            truncate,
            set(self._staged_labels(staged_path)) - set(non_empty_labels),
        )

    def _unpublished(self) -> list[str]:
        paths = files.list_children(self.spark, f"{self.path}/{STAGING_FOLDER}")
        return [
            path
            for path in paths
            if path + READY in paths and path + RECOVERED not in paths
        ]

    def _staged_labels(self, staged_path: str) -> list[str]:
        return json.loads(files.read_text(self.spark, f"{staged_path}/{LABELS_FILE}"))

    def _label(self, rows: DataFrame) -> Column:
        values = (
            partition_folder_value(rows.schema, name).cast("string")
            for name in self.partition_by
        )
        return to_json(array(*values))

    def _is_among(self, rows: DataFrame, labels: Collection[str]) -> Column:
        return self._label(rows).isin(list(labels))
