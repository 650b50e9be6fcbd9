"""Helpers for reading job inputs and writing output tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.catalog import AUDIT_COLUMNS, TableSource, silver_table
from tidewharf.plans.run import Run
from tidewharf.plans.warehouse import ExtractSource, PartialBuild, Warehouse
from tidewharf.session import create_scratch_folder
from tidewharf.sources import files

# By default, jobs report on business years 2022 to 2024, as of the day after that period ends.
FIRST_BUSINESS_DATE = date(2022, 1, 1)
LAST_BUSINESS_DATE = date(2024, 12, 31)
REPORTING_DATE = date(2025, 1, 1)


def open_source(
    spark: SparkSession, source_dir: str, today: date = REPORTING_DATE
) -> TableSource:
    """Open ``source_dir`` as a warehouse if it has a bronze layer, otherwise as raw extracts."""
    source_cls = (
        Warehouse if files.exists(spark, f"{source_dir}/bronze") else ExtractSource
    )
    return source_cls(spark, source_dir, Run(today))


def read_cleaned(
    spark: SparkSession, source_dir: str, *entities: str
) -> list[DataFrame]:
    """Read each entity's silver table without the audit columns."""
    source = open_source(spark, source_dir)
    return [
        source.read(silver_table(entity)).drop(*AUDIT_COLUMNS) for entity in entities
    ]


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return output_dir or create_scratch_folder(spark, "output")


def build_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    *stages: Collection[str],
    today: date = REPORTING_DATE,
) -> PartialBuild:
    """Write each stage's tables in order. Later stages and the returned build read them back."""
    source = open_source(spark, source_dir, today)
    build = PartialBuild(
        source, Warehouse(spark, resolve_output_dir(spark, warehouse_dir), source.run)
    )
    for tables in stages:
        build.store(tables)
    return build


def build_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    table: str,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Write one table and read it back without the audit columns."""
    build = build_tables(spark, source_dir, warehouse_dir, [table], today=today)
    return build.read(table).drop(*AUDIT_COLUMNS)
