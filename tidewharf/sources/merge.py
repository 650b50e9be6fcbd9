"""Merge batches into a keyed, partitioned table with minimal write amplification.

Rows with new keys are appended. Only partitions affected by an update are rewritten, and they are
committed together, so a row that changes partition is never lost or duplicated. An interrupted
merge can be retried. Key lookups scan the table's key columns without shuffling them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tidewharf.operators.keys import require_keys
from tidewharf.operators.latest import get_latest_rows
from tidewharf.session import interim
from tidewharf.sources.partitions import PartitionedTable
from tidewharf.sources.tables import append_rows, rebalance_partitions, write_table

# Output column of ``MergeTable.changes`` that holds the partition of the row being replaced.
REPLACES = "_replaces"


class MergeTable:
    """A persisted table with one row per ``key``.

    A null key fails the batch, because the row could never be matched or updated. Batches are
    materialized before joins so that Spark has size statistics and can broadcast small ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: tuple[str, ...],
        partition_by: tuple[str, ...],
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.partition_by = partition_by
        self.partitions = PartitionedTable(spark, path, partition_by)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.partitions.exists()

    def read(self) -> DataFrame:
        """Read the table, including staged rows from a merge interrupted while publishing."""
        return self.partitions.read()

    def read_for_update(self) -> DataFrame:
        """Recover any interrupted merge, then read the table."""
        self.partitions.recover()
        return self.read()

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, which must have unique keys."""
        write_table(rows, self.path, self.partition_by)

    def upsert(self, batch: DataFrame, version_col: str) -> None:
        """Upsert a batch. The highest ``version_col`` per key wins, regardless of arrival order."""
        if not self.exists():
            self.create(self._latest(batch, version_col))
            return
        with self.changes(batch, version_col) as changes:
            self.apply(changes)

    @contextmanager
    def changes(self, batch: DataFrame, version_col: str) -> Iterator[DataFrame]:
        """Yield the batch rows that an upsert would write; ``REPLACES`` is null for inserts."""
        with interim(self._latest(batch, version_col)) as latest:
            target = self.read_for_update() if self.exists() else latest.limit(0)
            matched = self._matching(target, latest).select(
                *self.key,
                col(version_col).alias("_stored_version"),
                struct(*self.partition_by).alias(REPLACES),
            )
            is_newer = col(REPLACES).isNull() | (
                col(version_col) > col("_stored_version")
            )
            with interim(matched) as matched:
                upserts = latest.join(matched, list(self.key), "left").filter(is_newer)
                yield upserts.select(*batch.columns, REPLACES)

    def apply(self, changes: DataFrame) -> None:
        """Apply the output of :meth:`changes`, moving rows whose partition has changed."""
        if not self.exists():
            self.create(changes.drop(REPLACES))
            return
        updates = changes.filter(isnotnull(REPLACES))
        inserts = changes.filter(isnull(REPLACES))
        old_rows = updates.select(*self.key, f"{REPLACES}.*")
        self.replace(old_rows, updates.drop(REPLACES), inserts.drop(REPLACES))

    def replace(
        self, old_rows: DataFrame, updates: DataFrame, inserts: DataFrame | None = None
    ) -> None:
        """Atomically replace ``old_rows``, identified by key and partition, with ``updates``.

        ``inserts`` are appended, or included in the rewrite if their partition is being rewritten.
        None of the three DataFrames may depend on the table's files.
        """
        table = self.partitions
        partition_cols = list(self.partition_by)
        target = self.read_for_update()
        affected_partitions = table.labels(
            old_rows.select(partition_cols).union(updates.select(partition_cols))
        )
        if affected_partitions:
            rows = self._without(
                table.within(target, affected_partitions), old_rows
            ).unionByName(updates)
            if inserts is not None:
                rows = rows.unionByName(table.within(inserts, affected_partitions))
            table.rewrite(
                affected_partitions, rebalance_partitions(rows, partition_cols)
            )
        if (
            inserts is not None
            and not (
                remaining_inserts := table.outside(inserts, affected_partitions)
            ).isEmpty()
        ):
            append_rows(remaining_inserts, self.path, partition_cols)

    def merge(
        self, batch: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reduce each key's batch rows and existing row to a single row with ``aggregate_fn``.

        ``aggregate_fn`` must be able to re-aggregate its own output, as min and max can. Unchanged
        rows are skipped.
        """
        aggregated = aggregate_fn(self._checked(batch))
        if not self.exists():
            self.create(aggregated)
            return
        row_struct = struct(*aggregated.columns)
        with (
            interim(aggregated) as source,
            interim(self._matching(self.read_for_update(), source)) as matched,
        ):
            partition = struct(*self.partition_by).alias(REPLACES)
            changed = (
                aggregate_fn(matched.unionByName(source))
                .join(
                    matched.select(*self.key, row_struct.alias("_was"), partition),
                    list(self.key),
                    "left",
                )
                .filter(~row_struct.eqNullSafe(col("_was")))
            )
            with interim(changed.drop("_was")) as changes:
                self.apply(changes)

    def insert_missing(self, batch: DataFrame) -> None:
        """Append rows with new keys without rewriting any partition.

        Keys must be unique within the batch. The key must also determine the partition, because
        only the partitions present in the batch are scanned.
        """
        if not self.exists():
            self.create(self._checked(batch))
            return
        with interim(self._checked(batch)) as source:
            target = self.partitions.within(
                self.read_for_update(), self.partitions.labels(source)
            )
            inserts = self._without(source, self._matching(target, source))
            append_rows(inserts, self.path, self.partition_by)

    def _latest(self, batch: DataFrame, version_col: str) -> DataFrame:
        return get_latest_rows(self._checked(batch), *self.key, by=[version_col])

    def _checked(self, batch: DataFrame) -> DataFrame:
        return require_keys(batch, *self.key)

    def _matching(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(keys, list(self.key), "left_semi")

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(keys, list(self.key), "left_anti")
