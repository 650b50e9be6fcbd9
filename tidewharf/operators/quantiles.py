"""Exact percentiles for low-cardinality values, such as whole days.

Percentiles are computed from a histogram, so a group's raw rows are never sorted or buffered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> GroupedData:
    """Return the ``count`` of each distinct non-null value, grouped by ``keys`` for ``agg``."""
    group_window = Window.partitionBy(*keys)
    return (
        df.dropna(subset=value)
        .groupBy(*keys, value)
        .count()
        .withColumns(
            {
                "_so_far": F.sum("count").over(group_window.orderBy(value)),
                "_overall": F.sum("count").over(group_window),
            }
        )
        .groupBy(*keys)
    )


def percentile(value: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate expression over a :func:`histogram`."""
    return F.min(when(col("_so_far") * 100 >= col("_overall") * percent, col(value)))
