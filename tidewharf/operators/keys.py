"""Key diagnostics: cardinality, duplicates and orphans.

Each pre-aggregates its input to one row per key before shuffling. Null counts as a key value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from tidewharf.functions.measures import zero_if_null, total


def require_keys(batch: DataFrame, *keys: str) -> DataFrame:
    """Add not-null assertions on the key columns, checked when the batch is evaluated."""
    for name in keys:
        message = f"cannot merge a row without {name}; set such rows aside first"
        batch = batch.filter(assert_true(isnotnull(name), message).isNull())
    return batch


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``occurrences`` for each key that occurs more than once."""
    key_counts = df.groupBy(col(key).alias("key_value")).agg(
        count("*").alias("occurrences")
    )
    return key_counts.filter(col("occurrences") > 1)


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return each distinct child key missing from ``parent_keys``, with a ``child_rows`` count."""
    key_counts = child_keys.groupBy(child_keys.columns).agg(
        count("*").alias("child_rows")
    )
    # Avoid an anti join: Spark would push it below the aggregate and into each branch of a union.
    flagged_parents = parent_keys.distinct().withColumn("_known", lit(True))
    joined = key_counts.join(flagged_parents, parent_keys.columns, "left")
    return joined.filter(isnull("_known")).select(key_counts.columns)


def compute_key_cardinality(
    df: DataFrame, key: str, *version_columns: str
) -> DataFrame:
    """Return one row of key statistics, separating exact duplicates from other versions of a key.

    Only the key, ``version_columns`` and a 64-bit row hash are shuffled. The hash only needs to
    distinguish rows that have the same values in those columns.
    """
    row_count = col("rows")
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return (
        df.groupBy(key, *version_columns, row_hash)
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("rows"), count("*").alias("states"))
        .agg(
            total(row_count).alias("total_rows"),
            count("*").alias("distinct_keys"),
            total(row_count - 1).alias("surplus_rows"),
            total(row_count - col("states")).alias("exact_repeats"),
            zero_if_null(F.max(row_count)).alias("most_rows_per_key"),
        )
    )
