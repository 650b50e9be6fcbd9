"""Incrementally load new landing files into a warehouse, with the same result as a full rebuild.

New rows are appended to the bronze, silver and fact tables. Histories and dimensions with new rows
are rebuilt, which preserves the surrogate keys of existing versions. Fact partitions are rewritten
directly from silver, and only where a late-arriving change affects an existing row.

A batch's files and timestamp are journaled before any data is written. If the load is interrupted,
the next run resumes it and uses that timestamp to identify the rows already written to each table.
It also rebuilds the affected fact partitions, which restores any that were being overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    parse_url,
    struct,
    when,
)

from tidewharf.functions.measures import zero_if_null, total
from tidewharf.model.cleaning import fact_day
from tidewharf.model.histories import HISTORIES
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.operators.temporal import VersionLookup
from tidewharf.plans import catalog
from tidewharf.plans.catalog import (
    GOLD_TABLES,
    TABLES,
    bronze_table,
    history_table,
    silver_table,
)
from tidewharf.plans.warehouse import Warehouse, read_tables
from tidewharf.quality.integrity import FOREIGN_KEYS, LOOKUP_ROLES, verify_history
from tidewharf.session import cut_lineage, run_concurrently
from tidewharf.sources import files
from tidewharf.sources.landing import add_lineage, read_landing
from tidewharf.sources.schemas import ENTITIES, FACT_ENTITIES
from tidewharf.sources.tables import (
    append_rows,
    rebalance_partitions,
    overwrite_partitions,
    with_surrogate_key,
)

JOURNAL_FOLDER = "_deliveries"
FINISHED = ".finished"
BRONZE_STAMP = "_bronze_ingested_at"


class IncrementalLoad:
    """A batch of unprocessed landing files and the steps that load it into each warehouse layer.

    As a table source, it exposes only this batch's raw rows but complete dimensions, so the
    catalog's table definitions produce exactly the silver rows to append. Facts are built from the
    persisted silver rows, which are already cleaned and clustered by partition.
    """

    def __init__(self, landing_dir: str, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.landing_dir = landing_dir
        self.warehouse = warehouse
        journal_dir = f"{warehouse.root}/{JOURNAL_FOLDER}"
        commit_markers = [
            path
            for path in files.list_children(self.spark, journal_dir)
            if path.endswith(FINISHED)
        ]
        self._record = f"{journal_dir}/{len(commit_markers) + 1:09d}.json"
        self.is_resumed = files.has_content(self.spark, self._record)
        self.run, self._recorded_files = warehouse.run, {}
        if self.is_resumed:
            journal_entry = json.loads(files.read_text(self.spark, self._record))
            self.run = replace(
                self.run, started_at=datetime.fromisoformat(journal_entry["started_at"])
            )
            self._recorded_files = journal_entry["files"]
        self._landed: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Return this batch's rows for a bronze or silver table, or all rows for a dimension."""
        if table in catalog.BRONZE:
            return self._landed[catalog.short_name(table)]
        if table in catalog.SILVER:
            return TABLES[table].build(self)
        return self.warehouse.read(table)

    def add_to_bronze(self) -> None:
        """Append files not ingested by a previous load to bronze, with lineage columns."""
        new_files = dict(
            zip(ENTITIES, run_concurrently(self.spark, self._new_files, ENTITIES))
        )

        def parse_new_files(entity: str) -> None:
            if (
                new_files[entity]
                and not (parsed_df := self._parsed(entity, new_files[entity])).isEmpty()
            ):
                self._landed[entity] = parsed_df

        run_concurrently(self.spark, parse_new_files, ENTITIES)
        if self._landed and not self.is_resumed:
            journal_entry = {
                "started_at": self.run.started_at.isoformat(),
                "files": new_files,
            }
            files.write_text(self.spark, self._record, json.dumps(journal_entry))
        run_concurrently(
            self.spark, self._add_own_rows, map(bronze_table, self._landed)
        )

    def add_to_silver(self) -> None:
        """Clean the new rows and append them to silver."""
        run_concurrently(
            self.spark, self._add_own_rows, map(silver_table, self._landed)
        )

    def update_histories(self) -> None:
        """Rebuild and verify the SCD2 histories that have new records."""

        def rebuild_history(entity: str) -> None:
            self.warehouse.rebuild(history_table(entity))
            verify_history(self.warehouse, entity)

        run_concurrently(self.spark, rebuild_history, HISTORIES.keys() & self._landed)

    def update_dimensions(self) -> None:
        """If the batch has data, rebuild dimensions that have new rows or use the run date."""
        changed_tables = {
            *map(silver_table, self._landed),
            *map(history_table, self._landed),
        }
        self.warehouse.refresh(
            [
                table
                for table, table_spec in catalog.DIMENSIONS.items()
                if changed_tables
                and (
                    table_spec.uses_today
                    or changed_tables.intersection(table_spec.inputs)
                )
            ]
        )

    def update_facts(self) -> None:
        """Rekey existing fact rows, append new ones and mark the batch as complete."""
        changed_entities = list(HISTORIES.keys() & self._landed)
        changes = dict(
            zip(
                changed_entities,
                run_concurrently(self.spark, self._changed_ids, changed_entities),
            )
        )
        run_concurrently(
            self.spark, lambda entity: self._update_fact(entity, changes), FACT_ENTITIES
        )
        if self._landed or self.is_resumed:
            files.write_text(self.spark, self._record + FINISHED, "")

    def _new_files(self, entity: str) -> list[str]:
        """List the entity's files not ingested by earlier loads. Collects only one path per file."""
        if self.warehouse.is_streamed(bronze_table(entity)):
            raise ValueError(f"a stream ingests {entity}, so its rows need a full load")
        if self.is_resumed:
            landing_paths = self._recorded_files[entity]
        else:
            landing_df = read_landing(self.spark, self.landing_dir, entity)
            landing_paths = map(_file_path, landing_df.inputFiles())
        previous_df = self.warehouse.read(bronze_table(entity)).filter(
            ~self._is_own(BRONZE_STAMP)
        )
        ingested_files = previous_df.select("_source_path").distinct().collect()
        return sorted(
            set(landing_paths) - {_file_path(row[0]) for row in ingested_files}
        )

    def _parsed(self, entity: str, paths: list[str]) -> DataFrame:
        check_header = self.run.settings.check_header
        landing_df = read_landing(
            self.spark, self.landing_dir, entity, check_header=check_header
        )
        file_path = parse_url("_metadata.file_path", lit("PATH"))
        batch_df = landing_df.filter(file_path.isin(paths))
        return cut_lineage(add_lineage(batch_df, entity, lit(self.run.started_at)))

    def _add_own_rows(self, table: str) -> None:
        self._append(table, self.read(table))

    def _append(self, table: str, rows: DataFrame) -> None:
        """Append the batch's ``rows``, skipping any that an interrupted attempt already wrote."""
        table_spec = TABLES[table]
        target = self.warehouse.partitions(table)
        target.recover()
        if self.is_resumed:
            written_df = target.read().filter(
                self._is_own(table_spec.stamp or BRONZE_STAMP)
            )
            rows = rows.exceptAll(written_df.select(rows.columns))
        output_df = self._arranged(table, rows, scattered=self.is_resumed)
        append_rows(output_df, target.path, table_spec.partition_by, clustered=True)

    def _arranged(
        self, table: str, rows: DataFrame, scattered: bool = False
    ) -> DataFrame:
        """Partition rows as a full load would and assign surrogate keys above the table's maximum.

        Set ``scattered`` if the rows have been shuffled and have lost their input partitioning.
        """
        table_spec = TABLES[table]
        if scattered or not (table_spec.keeps_layout or table_spec.few_partitions):
            rows = rebalance_partitions(rows, table_spec.partition_by)
        if not table_spec.identity:
            return rows
        max_key = (
            self.warehouse.read(table)
            .agg(zero_if_null(F.max(table_spec.identity)))
            .first()[0]
        )
        return with_surrogate_key(rows, table_spec.identity, max_key + 1)

    def _changed_ids(self, entity: str) -> DataFrame:
        """Return each ID with new records and the date (``since``) its version numbers change from.

        A record with a null effective date sorts first, so it renumbers all dated versions.
        """
        spec = HISTORIES[entity]
        is_new = self._is_own(catalog.SILVER_TIMESTAMP_COLUMN)
        effective_date = col(spec.effective)
        changed_since = when(
            bool_or(is_new & effective_date.isNull()), F.min(effective_date)
        )
        return cut_lineage(
            self.warehouse.read(silver_table(entity))
            .join(self._landed[entity], spec.key, "left_semi")
            .groupBy(col(spec.key).alias("id"))
            .agg(
                changed_since.otherwise(F.min(when(is_new, effective_date))).alias(
                    "since"
                )
            )
        )

    def _update_fact(self, entity: str, changes: Mapping[str, DataFrame]) -> None:
        """Rebuild affected partitions from silver, as facts lack natural keys, and append new rows.

        The rebuilt partitions do not depend on the files they overwrite, so no staging is needed.
        """
        table = GOLD_TABLES[entity]
        source_table = silver_table(entity)
        target = self.warehouse.partitions(table)
        silver_df = self.warehouse.read(source_table)
        target.recover()
        previous_df = silver_df.filter(~self._is_own(catalog.SILVER_TIMESTAMP_COLUMN))
        on_or_after_change = fact_day(entity) >= col("since")
        affected_dfs = [
            previous_df.join(
                changes[parent],
                (col(foreign_key) == col("id")) & on_or_after_change,
                "left_semi",
            )
            for foreign_key, parent in FOREIGN_KEYS[entity].items()
            if parent in changes
        ]
        affected_partitions = (
            target.labels(union_all(affected_dfs)) if affected_dfs else []
        )
        if affected_partitions:
            rebuilt_df = TABLES[table].build(
                self, {source_table: target.within(silver_df, affected_partitions)}
            )
            output_df = self._arranged(table, rebuilt_df)
            overwrite_partitions(
                output_df, target.path, target.partition_by, clustered=True
            )
        if entity in self._landed:
            new_df = target.outside(silver_df, affected_partitions).filter(
                self._is_own(catalog.SILVER_TIMESTAMP_COLUMN)
            )
            self._append(table, TABLES[table].build(self, {source_table: new_df}))

    def _is_own(self, stamp: str) -> Column:
        return col(stamp) == lit(self.run.started_at)


def _file_path(uri: str) -> str:
    return urlsplit(uri).path


def summarise_incremental_load(warehouse: Warehouse, started_at: datetime) -> DataFrame:
    """Count total, new and rekeyed rows per fact table, lookup and dimension version for a batch.

    ``new_rows`` were added by the batch with timestamp ``started_at``. ``rekeyed_rows`` already
    existed and now reference a version it added. Rows with no matching version are grouped as null.
    """
    is_new = col(catalog.SILVER_TIMESTAMP_COLUMN) == lit(started_at)

    def get_dimension_versions(entity: str) -> DataFrame:
        spec = HISTORIES[entity]
        # A duplicate of an earlier extract is not a new version, so ties go to the existing row.
        latest_is_new = max_by(is_new, struct(EXTRACTED_AT, ~is_new)).alias(
            "is_new_version"
        )
        silver_df = warehouse.read(silver_table(entity)).withColumnRenamed(
            spec.effective, "valid_from"
        )
        join_keys = [spec.key, "valid_from"]
        versions_df = warehouse.read(GOLD_TABLES[entity])
        return cut_lineage(
            versions_df.select(
                *join_keys, "valid_to", "version_number", spec.surrogate_key
            ).join(silver_df.groupBy(join_keys).agg(latest_is_new), join_keys, "left")
        )

    def count_rows_by_version(entity: str, foreign_key: str, parent: str) -> DataFrame:
        spec = HISTORIES[parent]
        role = LOOKUP_ROLES[foreign_key]
        fact_counts_df = (
            tables[GOLD_TABLES[entity]]
            .groupBy(col(f"{role}_sk").alias(spec.surrogate_key))
            .agg(count("*").alias("fact_rows"))
            .join(dimensions[parent], spec.surrogate_key, "left")
            .select("version_number", "fact_rows")
        )
        lookup_columns = {name: name for name in ("version_number", "is_new_version")}
        change_counts_df = (
            VersionLookup(dimensions[parent], spec.key)
            .attach(
                tables[silver_table(entity)],
                foreign_key,
                fact_day(entity),
                lookup_columns,
            )
            .groupBy("version_number")
            .agg(
                count_if(is_new).alias("new_rows"),
                count_if(~is_new & col("is_new_version")).alias("rekeyed_rows"),
            )
        )
        combined_df = fact_counts_df.unionByName(
            change_counts_df, allowMissingColumns=True
        )
        return with_label_columns(combined_df, fact_table=f"fact_{entity}", lookup=role)

    dimensions = dict(
        zip(
            HISTORIES,
            run_concurrently(warehouse.spark, get_dimension_versions, HISTORIES),
        )
    )
    table_names = [
        name for e in FACT_ENTITIES for name in (silver_table(e), GOLD_TABLES[e])
    ]
    tables = read_tables(warehouse, table_names)
    lookup_counts_df = union_all(
        count_rows_by_version(entity, foreign_key, parent)
        for entity, foreign_keys in FOREIGN_KEYS.items()
        for foreign_key, parent in foreign_keys.items()
        if parent in HISTORIES
    )
    return lookup_counts_df.groupBy("fact_table", "lookup", "version_number").agg(
        F.sum("fact_rows").alias("fact_rows"),
        total("new_rows").alias("new_rows"),
        total("rekeyed_rows").alias("rekeyed_rows"),
    )
