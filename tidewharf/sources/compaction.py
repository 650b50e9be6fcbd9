"""Compaction of the small files that repeated appends create in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, struct, xxhash64

from tidewharf.session import cut_lineage
from tidewharf.sources.partitions import PartitionedTable
from tidewharf.sources.tables import partition_folder_value, read_layout, scan_table

TARGET_FILE_BYTES = 128 << 20


class CompactionFailed(RuntimeError):
    """Raised when compaction would change a partition's row count. No partition is replaced."""


def compact_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more than ``ceil(bytes / target_bytes)`` files.

    Other partitions are left untouched. Row counts are validated before anything is replaced, and
    an interrupted compaction is safe to rerun. Returns each partition's values with ``row_count``,
    ``files_before``, ``bytes_before`` and ``files_after``.
    """
    layout = read_layout(spark, path)
    if not layout.partition_by:
        raise ValueError(f"{path} has no partitions that could be replaced one by one")
    table = PartitionedTable(spark, path, tuple(layout.partition_by))
    table.recover()
    sizes_before = cut_lineage(_partition_sizes(spark, path))
    target_files = ceil(col("bytes") / target_bytes)
    fragmented = sizes_before.filter(col("files") > target_files)
    partition = struct(
        *(
            partition_folder_value(layout.schema, n).alias(n)
            for n in layout.partition_by
        )
    )

    def validate_and_repartition(staged: DataFrame) -> DataFrame:
        df = staged.withColumn("_partition", partition)
        row_counts = df.groupBy("_partition").count()
        if (
            mismatches := fragmented.select("_partition", "rows")
            .subtract(row_counts)
            .collect()
        ):
            raise CompactionFailed(
                f"row counts would change in {[row[0] for row in mismatches]}"
            )
        # Safe to broadcast: one small row per partition is less than Spark's own file listing.
        file_counts = broadcast(
            fragmented.select("_partition", target_files.alias("_files"))
        )
        file_bucket = pmod(xxhash64(*staged.columns), col("_files"))
        return df.join(file_counts, "_partition").repartition("_partition", file_bucket)

    if labels := table.labels(fragmented.select("_partition.*")):
        table.rewrite(
            labels, table.within(table.read(), labels), validate_and_repartition
        )
    return (
        sizes_before.toDF("_partition", "rows_before", "files_before", "bytes_before")
        .join(cut_lineage(_partition_sizes(spark, path)), "_partition")
        .selectExpr(
            "_partition.*",
            "rows AS row_count",
            "files_before",
            "bytes_before",
            "files AS files_after",
        )
    )


def _partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of ``rows``, ``files`` and ``bytes`` for each ``_partition``."""
    layout = read_layout(spark, path)
    partition = struct(*layout.partition_by).alias("_partition")
    return (
        scan_table(spark, path, layout)
        .groupBy(partition, "_metadata.file_name", "_metadata.file_size")
        .count()
        .groupBy("_partition")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )
