"""Table sources backed by a persisted warehouse, raw extracts, or a mix of both."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.catalog import (
    BRONZE,
    DIMENSIONS,
    QUALITY_LOG,
    TABLES,
    TableSource,
    layer_name,
    short_name,
)
from tidewharf.plans.run import Run
from tidewharf.session import cut_lineage, run_concurrently
from tidewharf.sources.extracts import read_as_bronze, read_quality_log
from tidewharf.sources.partitions import PartitionedTable
from tidewharf.sources.tables import append_log, is_stream_table, read_log, write_table


class Warehouse:
    """Tables stored under a root directory, as ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, run: Run | None = None) -> None:
        self.spark = spark
        self.root = root
        self.run = run or Run()

    def path(self, table: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{layer_name(table)}/{short_name(table)}"

    def partitions(self, table: str) -> PartitionedTable:
        """Return a table handle for partition-level updates."""
        partition_by = TABLES[table].partition_by if table in TABLES else ()
        return PartitionedTable(self.spark, self.path(table), partition_by)

    def is_streamed(self, table: str) -> bool:
        """Return whether the table is a streaming sink, which batch loads must not modify."""
        return table in BRONZE and is_stream_table(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table written by either a batch load or a stream."""
        if table == QUALITY_LOG:
            return read_log(self.spark, self.path(table))
        if self.is_streamed(table):
            return self.spark.read.parquet(self.path(table))
        return self.partitions(table).read()

    def write(self, table: str, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table using the partitioning defined in the catalog."""
        table_spec = TABLES[table]
        write_table(
            df,
            self.path(table),
            table_spec.partition_by,
            identity=table_spec.identity,
            file_format=self.run.settings.file_format,
            clustered=clustered or table_spec.few_partitions,
        )

    def refresh(self, tables: Collection[str]) -> None:
        """Rebuild mutually independent tables concurrently from their stored inputs."""
        run_concurrently(self.spark, self.rebuild, tables)

    def rebuild(self, table: str) -> None:
        """Rebuild one table from its stored inputs."""
        self.write(table, TABLES[table].build(self), TABLES[table].keeps_layout)

    def log(self, results_df: DataFrame) -> None:
        """Append check results to the quality log."""
        append_log(results_df, self.path(QUALITY_LOG))


class ExtractSource:
    """Builds any table on demand, using a directory of Parquet extracts as the bronze layer.

    Spark sees the full query plan, so it can prune unused columns. Only a fact table's dimensions
    are materialised up front, because its lookups use each of them several times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run: Run | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.run = run or Run()
        self._computed: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Return the table's rows. A fact table's own surrogate key is only assigned on write."""
        if table in self._computed:
            return self._computed[table]
        if table == QUALITY_LOG:
            return read_quality_log(self.spark, self.folder)
        if table in BRONZE:
            return read_as_bronze(
                self.spark, self.folder, short_name(table), self.run.started_at
            )

        uncached_dimensions = [
            t
            for t in TABLES[table].inputs
            if t in DIMENSIONS and t not in self._computed
        ]
        dimension_dfs = run_concurrently(
            self.spark, lambda name: cut_lineage(self.read(name)), uncached_dimensions
        )
        self._computed.update(zip(uncached_dimensions, dimension_dfs))
        return TABLES[table].build(self)


class PartialBuild:
    """Writes selected tables to a warehouse and reads them back. Others are read from a source."""

    def __init__(self, source: TableSource, warehouse: Warehouse) -> None:
        self.spark = source.spark
        self.run = source.run
        self.source = source
        self.warehouse = warehouse
        self._stored: set[str] = set()

    def read(self, table: str) -> DataFrame:
        """Read the table from the warehouse if this build wrote it, otherwise from the source."""
        return (self.warehouse if table in self._stored else self.source).read(table)

    def store(self, tables: Collection[str]) -> None:
        """Build and overwrite mutually independent tables concurrently."""

        def store_table(table: str) -> None:
            if table in BRONZE:
                self.warehouse.write(table, self.source.read(table))
            elif self._stored.issuperset(TABLES[table].inputs):
                self.warehouse.rebuild(table)
            else:
                self.warehouse.write(table, TABLES[table].build(self))

        if isinstance(self.source, Warehouse) and not BRONZE.keys().isdisjoint(tables):
            raise ValueError(
                "bronze tables come from extracts, not from another warehouse"
            )
        run_concurrently(self.spark, store_table, tables)
        self._stored.update(tables)


def read_tables(source: TableSource, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables by name. Warehouse tables are opened concurrently to cut executor idle time."""
    table_names = list(tables)
    if isinstance(source, Warehouse):
        return dict(
            zip(table_names, run_concurrently(source.spark, source.read, table_names))
        )
    return {name: source.read(name) for name in table_names}
