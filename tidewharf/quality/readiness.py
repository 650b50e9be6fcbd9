"""Pre-ingestion checks that all required extract files have arrived in the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from tidewharf.functions.labels import first_match
from tidewharf.functions.measures import total
from tidewharf.model.histories import HISTORIES
from tidewharf.operators.frames import with_label_columns
from tidewharf.session import cut_lineage
from tidewharf.sources import files
from tidewharf.sources.extracts import FULL_EXTRACT_SUFFIX
from tidewharf.sources.landing import extract_name
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS

FULL, CHANGES = "full", "changes"
OK, MISSING = "OK", "MISSING"


class ExtractsNotReady(RuntimeError):
    """An expected extract is missing, empty or has the wrong header."""


def expected_extracts(spark: SparkSession) -> DataFrame:
    """Return ``entity`` and ``kind``: a full extract per entity, plus changes for SCD2 entities."""
    expected = [*((e, FULL) for e in ENTITIES), *((e, CHANGES) for e in HISTORIES)]
    rows = (
        struct(lit(e).alias("entity"), lit(kind).alias("kind")) for e, kind in expected
    )
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def extract_kind(entity: Column, name: Column) -> Column:
    """Classify an extract as full or changes by name. Non-SCD2 entities have only full extracts."""
    is_change = entity.isin(*HISTORIES) & ~name.endswith(FULL_EXTRACT_SUFFIX)
    return when(is_change, CHANGES).otherwise(FULL)


def check_landing_readiness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each expected extract's ``records`` and ``status``, and an overall ``may_load`` flag.

    The status is MISSING if there is no file, BAD_HEADER if any file's header does not match the
    declared columns, EMPTY for a full extract with no records, and otherwise OK. A zero-byte file
    is treated as not yet landed.
    """
    file_stats = expected_extracts(spark).withColumns(
        {"records": lit(0), "header_ok": lit(None).cast("boolean")}
    )
    for entity in ENTITIES:
        if files.exists(spark, f"{landing_dir}/{entity}"):
            file_stats = file_stats.unionByName(
                _scan_landing_files(spark, landing_dir, entity)
            )
    records = total("records").cast("long")
    headers_ok = bool_and("header_ok")
    status = first_match(
        [
            (headers_ok.isNull(), MISSING),
            (~headers_ok, "BAD_HEADER"),
            ((col("kind") == FULL) & (records == 0), "EMPTY"),
        ],
        OK,
    )
    report = cut_lineage(
        file_stats.groupBy("entity", "kind").agg(
            records.alias("records"), status.alias("status")
        )
    )
    return report.withColumn(
        "may_load", lit(report.filter(col("status") != OK).isEmpty())
    )


def require_extracts(spark: SparkSession, landing_dir: str) -> None:
    """Raise if any extracts are not ready, listing each with its status."""
    failures = (
        check_landing_readiness(spark, landing_dir)
        .filter(col("status") != OK)
        .collect()
    )
    if failures:
        messages = (
            f"{row.entity} {row.kind}: {row.status}" for row in sorted(failures)
        )
        raise ExtractsNotReady("; ".join(messages))


def _scan_landing_files(
    spark: SparkSession, landing_dir: str, entity: str
) -> DataFrame:
    """Count records and validate the header per file. Only a file's first split has the header."""
    in_first_split = col("_metadata.file_block_start") == 0
    lines = spark.read.text(f"{landing_dir}/{entity}", recursiveFileLookup=True).select(
        col("_metadata.file_path"),
        when(in_first_split, monotonically_increasing_id()).alias("place"),
        (col("value") == ",".join(ENTITY_COLUMNS[entity])).alias("is_header"),
        (trim("value") != "").alias("has_text"),
    )
    file_stats = lines.groupBy("file_path").agg(
        greatest(count_if("has_text") - 1, lit(0)).alias("records"),
        min_by("is_header", "place").alias("header_ok"),
    )
    kind = extract_kind(lit(entity), extract_name(col("file_path")))
    return with_label_columns(file_stats, entity=entity, kind=kind).drop("file_path")
