"""Skew-safe alternatives to window functions.

A window sends a whole group to one task. These operators produce the same result by splitting
each group into slices, merging their partial aggregates and joining those back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

SALTS = 4096
RUN_LENGTH = 10_000


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate so that hot keys can be split when it is joined to its rows.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's
    own shuffles, but an aggregate on the join key would reuse its existing partitioning. Passing
    its rows through a generator hides that partitioning from the planner.
    """
    return summary.select(inline(array(struct("*"))))


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add aggregates over all rows that share a non-null key, specified as ``name=(func, value)``.

    ``func`` must be able to merge its own partial results, as ``min``, ``max`` and ``sum`` can.
    Each group is salted by ``spread_by``, which should vary within the group.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    window = Window.partitionBy(key)
    aggregated = (
        salted.groupBy(key, "_salt")
        .agg(*(func(value).alias(name) for name, (func, value) in aggs.items()))
        .withColumns(
            {name: func(col(name)).over(window) for name, (func, _) in aggs.items()}
        )
    )
    return salted.join(aggregated, [key, "_salt"]).select(*df.columns, *aggs)


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    slice_by: Column,
) -> DataFrame:
    """Add a running total of ``value`` per group, including rows tied with the current row.

    ``slice_by`` must be a coarser, non-decreasing function of ``order``, such as its date.
    """
    sliced = df.withColumns(
        {"_slice": struct(*keys, slice_by.alias("_position")), "_value": value}
    )
    preceding_slices = (
        Window.partitionBy(*(col("_slice")[key] for key in keys))
        .orderBy("_slice._position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.sum("_value").alias("_value"))
        .select("_slice", F.sum("_value").over(preceding_slices).alias("_offset"))
    )
    slice_running_total = F.sum("_value").over(
        Window.partitionBy("_slice").orderBy(order)
    )
    running_total = coalesce("_offset", lit(0)) + coalesce(slice_running_total, lit(0))
    return sliced.join(offsets, "_slice").select(*df.columns, running_total.alias(name))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Counts must be at least 1. Each row's index range is split into chunks and repartitioned
    first, so that no single task generates all copies of a heavily repeated row.
    """
    last_index = col(count_col) - 1
    start = col("_run")
    chunk_starts = sequence(lit(0), last_index, lit(RUN_LENGTH))
    return (
        df.withColumn("_run", explode(chunk_starts))
        .repartition(*spread_by, "_run")
        .withColumn(
            index_col,
            explode(sequence(start, least(start + RUN_LENGTH - 1, last_index))),
        )
        .drop("_run")
    )
