"""Single-pass frequent value detection that avoids shuffling a column's distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-partition sketches are first merged into this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that occur in more than ``min_share`` of each string column's non-null rows.

    The frequent-items sketch is sized to keep its error below a quarter of ``min_share``, and the
    reporting threshold is three quarters of ``min_share``. No value above ``min_share`` is missed,
    and none below half of it is reported. ``total_rows`` is exact.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("key_value"), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_values = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(top_values.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") > col("total_rows") * min_share * 0.75)
    )
