"""Interval operators: running levels over time and sessionisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, date_sub, lead, unix_seconds


def build_level_periods(deltas: DataFrame, key: str, *counters: str) -> DataFrame:
    """Convert deltas into periods during which their running total is constant.

    ``deltas`` has ``key``, ``day`` and ``change``. The result has one row per key and day in the
    input: the end-of-day ``level``, the period's ``last_day`` (null for the final period) and the
    daily sum of each counter. Deltas are aggregated by day first, so the window sees at most one
    row per key and day, and a long period costs no more than a short one.
    """
    key_window = Window.partitionBy(key).orderBy("day")
    return (
        deltas.groupBy(key, "day")
        .agg(*(F.sum(name).alias(name) for name in ("change", *counters)))
        .select(
            key,
            "day",
            date_sub(lead("day").over(key_window), 1).alias("last_day"),
            F.sum("change").over(key_window).alias("level"),
            *counters,
        )
    )


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    *aggs: Column,
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``gap_seconds`` apart.

    ``aggs`` are evaluated over each group of merged periods. All of a key's periods go to one
    window partition, so pre-aggregate individual events to one period per day before calling this.
    """
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_seconds(start) - unix_seconds(max_previous_end) > gap_seconds
    return (
        periods.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggs)
        .drop("_session")
    )
