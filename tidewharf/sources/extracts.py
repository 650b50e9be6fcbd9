"""Extracts delivered as Parquet: a folder with one ``<name>.parquet`` per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tidewharf.sources.landing import add_lineage
from tidewharf.sources.schemas import (
    CSV_LINES_SCHEMA,
    ENTITY_SCHEMAS,
    QUALITY_LOG_COLUMNS,
    text_schema,
)

FULL_EXTRACT_SUFFIX = "_full.csv"


def _extract_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Read the entity's raw rows using its declared schema."""
    return spark.read.schema(ENTITY_SCHEMAS[entity]).parquet(
        _extract_path(folder, entity)
    )


def read_extract_with_source(
    spark: SparkSession, folder: str, entity: str
) -> DataFrame:
    """Read raw rows with ``source_file``, which is null for an entity with a single extract."""
    schema = f"{ENTITY_SCHEMAS[entity]}, source_file STRING"
    return spark.read.schema(schema).parquet(_extract_path(folder, entity))


def read_as_bronze(
    spark: SparkSession, folder: str, entity: str, ingested_at: datetime
) -> DataFrame:
    """Read raw rows with bronze lineage. Each source path ends in ``source_file``, if it is set."""
    source_path = concat_ws("/", lit(_extract_path(folder, entity)), "source_file")
    df = read_extract_with_source(spark, folder, entity)
    return add_lineage(df, entity, lit(ingested_at), source_path).drop("source_file")


def stream_extracts(
    spark: SparkSession, folder: str, entity: str, **options: object
) -> DataFrame:
    """Stream raw Parquet files arriving in ``folder``. ``options`` are passed to the reader."""
    return (
        spark.readStream.schema(ENTITY_SCHEMAS[entity])
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def is_full_row() -> Column:
    """Return whether a row came from a full extract rather than an incremental one."""
    return col("source_file").endswith(FULL_EXTRACT_SUFFIX)


def read_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the booking CSV files sent by agents."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(
        _extract_path(folder, "booking_csv_lines")
    )


def read_quality_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data quality check results from previous loads."""
    schema = text_schema(QUALITY_LOG_COLUMNS)
    return spark.read.schema(schema).parquet(_extract_path(folder, "quality_log"))
