"""Read and write file-based tables with Spark's built-in data sources.

A table's schema is saved alongside its data once the write completes. Readers use it to restore
column order and partition types, to read empty tables, and to reject partially written ones.

Partition folders are named after the actual values, so any Parquet reader can discover them. Some
strings are not valid in a folder name: the empty string, Spark's null marker, strings containing
NUL, and strings over the file system's length limit. These rows go to the null partition with the
original value in an extra ``_exact_<name>`` column, from which :func:`read_table` restores it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tidewharf.session import default_settings
from tidewharf.sources import files

LAYOUT_FILE = "_layout.json"
TABLE_ENTRY = re.compile(
    r"_temporary|_SUCCESS|_layout\.json|part-.*|\w+=.*|\.spark-staging-.*|\..*\.crc"
)

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDER_BYTES = 255
# Characters that Spark escapes as %XX in partition folder names.
ESCAPED_IN_FOLDERS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""

# A task sorts its entire input before a partitioned write, and rows are many times larger in memory
# than in compressed files. Using a quarter of Spark's default split size avoids spilling that sort.
# Timestamps are stored as integers, which unlike INT96 let predicate pushdown skip whole files.
WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class TableLayout(NamedTuple):
    """A table's file format, partition columns and schema."""

    file_format: str
    partition_by: list[str]
    schema: StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written table exists at ``path``."""
    return files.has_content(spark, f"{path}/{LAYOUT_FILE}")


def read_layout(spark: SparkSession, path: str) -> TableLayout:
    """Read the layout metadata of the table at ``path``."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    metadata = json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}"))
    return TableLayout(
        metadata["format"],
        metadata["partition_by"],
        StructType.fromJson(metadata["schema"]),
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    identity: str | None = None,
    file_format: str = "parquet",
    clustered: bool = False,
) -> None:
    """Overwrite the table's data and schema, so that reruns do not duplicate rows.

    ``identity`` names a surrogate key column to prepend. Set ``clustered`` if the rows are already
    clustered by partition, to skip a shuffle.
    """
    _require_table_folder(df.sparkSession, path)
    rows = df if clustered else rebalance_partitions(df, partition_by)
    if identity:
        rows = with_surrogate_key(rows, identity)
    _save(
        rows,
        path,
        partition_by,
        file_format,
        mode="overwrite",
        partitionOverwriteMode="static",
    )
    layout = {
        "format": file_format,
        "partition_by": list(partition_by),
        "schema": rows.schema.jsonValue(),
    }
    files.write_text(df.sparkSession, f"{path}/{LAYOUT_FILE}", json.dumps(layout))


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], *, clustered: bool = False
) -> None:
    """Overwrite only the partitions present in ``df``, creating the table if needed."""
    _write_to_existing_table(
        df if clustered else rebalance_partitions(df, partition_by),
        path,
        partition_by,
        "overwrite",
    )


def append_rows(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    clustered: bool = False,
) -> None:
    """Append rows that match the table's schema, creating the table if needed."""
    _write_to_existing_table(
        df if clustered else rebalance_partitions(df, partition_by),
        path,
        partition_by,
        "append",
    )


def truncate_partition(
    spark: SparkSession, path: str, values: Sequence[str | None]
) -> None:
    """Remove all rows from the partition identified by ``values``, given as strings."""
    layout = read_layout(spark, path)
    for name, value in zip(layout.partition_by, values, strict=True):
        escaped = re.sub(
            ESCAPED_IN_FOLDERS, lambda match: f"%{ord(match[0]):02X}", value or ""
        )
        path = f"{path}/{name}={escaped or NULL_FOLDER}"
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in layout.schema
    ]
    empty_df = (
        spark.range(0, numPartitions=1).select(columns).drop(*layout.partition_by)
    )
    empty_df.write.save(path, layout.file_format, mode="overwrite")


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition to avoid small files; Spark splits skewed partitions over tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def with_surrogate_key(rows: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Prepend a surrogate key column whose values are unique and at least ``offset``.

    Call this after the last shuffle before a write, so that task retries cannot duplicate keys.
    """
    return rows.select((monotonically_increasing_id() + offset).alias(name), "*")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with its original schema and values. Supports partition pruning."""
    layout = read_layout(spark, path)
    rows = scan_table(spark, path, layout)
    for name in _string_columns(layout.schema, layout.partition_by):
        restored = rows.filter(isnull(name)).withColumn(
            name, col(_exact_column_name(name))
        )
        rows = rows.filter(isnotnull(name)).union(restored)
    return rows.select(layout.schema.names)


def scan_table(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Scan the table's files as stored, keeping Spark's ``_metadata`` column available."""
    string_cols = _string_columns(layout.schema, layout.partition_by)
    storage_schema = StructType(
        [
            *layout.schema,
            *(StructField(_exact_column_name(n), StringType()) for n in string_cols),
        ]
    )
    with default_settings(spark, _table_settings(spark, layout.partition_by)):
        return spark.read.format(layout.file_format).schema(storage_schema).load(path)


def read_external(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read an externally written table, including its partition columns, without modifying it.

    If ``schema`` is omitted, it is inferred from the files. Completeness cannot be verified.
    """
    return spark.read.load(path, file_format, schema)


def is_stream_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a streaming file sink, whose files Spark tracks itself."""
    return files.exists(spark, f"{path}/_spark_metadata")


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet log without rewriting it. New columns are allowed."""
    df.hint("rebalance").write.parquet(path, mode="append")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the full log with schema merging. A column is null in rows that predate it."""
    return spark.read.parquet(path, mergeSchema=True)


def partition_folder_value(schema: StructType, name: str) -> Column:
    """Return the partition value used in the folder name, or null for strings not valid in one."""
    value = col(name)
    if not isinstance(schema[name].dataType, StringType):
        return value
    escaped_length = octet_length(value) + 2 * regexp_count(
        value, lit(ESCAPED_IN_FOLDERS)
    )
    has_valid_length = escaped_length.between(
        1, MAX_FOLDER_BYTES - len(f"{name}=".encode())
    )
    return when(
        has_valid_length & (value != NULL_FOLDER) & ~value.contains("\0"), value
    )


def _write_to_existing_table(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    if not table_exists(rows.sparkSession, path):
        write_table(rows, path, partition_by, clustered=True)
        return
    layout = read_layout(rows.sparkSession, path)
    if layout.partition_by != list(partition_by):
        raise ValueError(
            f"{path} is partitioned by {layout.partition_by}, not {partition_by}"
        )
    rows = rows.select(layout.schema.names)
    _save(
        rows,
        path,
        partition_by,
        layout.file_format,
        mode=mode,
        partitionOverwriteMode="dynamic",
    )


def _require_table_folder(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that holds anything but a complete or partial table."""
    if table_exists(spark, path):
        return
    for child in files.list_children(spark, path):
        if not TABLE_ENTRY.fullmatch(child.rpartition("/")[2]):
            raise FileExistsError(
                f"{path} is not a table and will not be replaced: found {child}"
            )


def _save(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    **options: str,
) -> None:
    encoded_cols = {}
    for name in _string_columns(df.schema, partition_by):
        encoded_cols[name] = partition_folder_value(df.schema, name)
        encoded_cols[_exact_column_name(name)] = when(
            encoded_cols[name].isNull(), col(name)
        )
    writer = (
        df.withColumns(encoded_cols)
        .write.format(file_format)
        .partitionBy(*partition_by)
    )
    spark = df.sparkSession
    with default_settings(spark, WRITE_SETTINGS | _table_settings(spark, partition_by)):
        writer.save(path, **_compression_options(spark, file_format), **options)


def _compression_options(spark: SparkSession, file_format: str) -> dict[str, str]:
    """Default Parquet to zstd level 1, about as fast as Snappy, unless the session sets a codec."""
    if file_format != "parquet" or spark.conf.get(
        "spark.sql.parquet.compression.codec", None
    ):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def _table_settings(spark: SparkSession, partition_by: Sequence[str]) -> dict[str, str]:
    """Return Spark config defaults tuned for partitioned tables.

    Otherwise Spark would write a small load of a thousand daily partitions from a single task, list
    the result with one task per folder, and fuse a fact table's lookups into a generated method too
    large for the JVM to JIT-compile.
    """
    if not partition_by:
        return {}
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }


def _string_columns(schema: StructType, names: Sequence[str]) -> list[str]:
    return [name for name in names if isinstance(schema[name].dataType, StringType)]


def _exact_column_name(name: str) -> str:
    return f"_exact_{name}"
