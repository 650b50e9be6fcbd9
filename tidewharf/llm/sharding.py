"""Build balanced shards that co-locate identical texts, using minimax contiguous partitioning.

All row-level processing uses built-in DataFrame functions.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    lead,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    xxhash64,
)

from tidewharf.llm.frames import text_bytes, working_tables
from tidewharf.session import cut_lineage

SALTS = 1024
# Running totals are partitioned by digest prefix. Three hex digits give at most 4,096 ranges.
RANGE_DIGITS = 3
BOUNDARIES_PER_GAP = 256
TOTALS = ("groups", "bytes", "rows")


class Boundary(NamedTuple):
    """A split point between two groups, identified by the cumulative totals before it."""

    groups: int
    bytes: int
    rows: int


Gap = tuple[Boundary, Boundary]


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (0-based row number per shard).

    Identical texts form a group that is never split. Groups are ordered by the SHA-256 of their
    text, which gives a deterministic pseudorandom order, then partitioned to minimize the largest
    shard. A group that exceeds the other shards' capacity gets its own shard. Trailing shards stay
    empty if too few groups remain.

    Null text is treated as empty, and a long text is just a large group. Every row gets its own
    slot, including duplicate rows and rows with a null ID. Existing columns with the three output
    names are replaced and all others pass through. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot").withColumn(
        "size", length(text_bytes()).cast("long") + 1
    )
    digest = sha2(text_bytes(), 256)
    salt = pmod(xxhash64("doc_id"), lit(SALTS))
    cells = _compute_cell_offsets(
        docs.select(digest.alias("digest"), salt.alias("salt"), "size")
    )
    shard_starts = _find_shard_starts(cells, num_shards)

    # Reuse the output column names for the join, since any other name could collide with the input.
    shard = expr(_build_shard_lookup_sql(shard_starts, 0, len(shard_starts)))
    first_slot = col("rows_before") - lit([start.rows for start in shard_starts])[shard]
    assignments = cells.select(
        concat_ws("/", "digest", "salt").alias("slot"),
        struct(shard.alias("number"), first_slot.alias("first_slot")).alias("shard"),
    )
    rank_in_cell = row_number().over(Window.partitionBy("slot").orderBy("doc_id")) - 1
    return (
        docs.withColumn("slot", concat_ws("/", digest, salt))
        .join(assignments, "slot")
        .withColumn("slot", col("shard.first_slot") + rank_in_cell)
        .withColumn("shard", col("shard.number"))
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names that sort in slot order."""
    partitioned_docs = assign_shards(docs, num_shards).repartitionByRange(
        "shard", "slot"
    )
    partitioned_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_cell_offsets(rows: DataFrame) -> DataFrame:
    """Compute the totals of each ``(digest, salt)`` cell and the cumulative totals before it.

    A group is counted at its last cell, so all its cells have the same ``groups_before``.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_rows), lit(0))

    range_window = Window.partitionBy("range").orderBy("digest", "salt")
    is_group_end = ~lead("digest").over(range_window).eqNullSafe(col("digest"))
    with working_tables() as store:
        cells = store(
            rows.groupBy("digest", "salt")
            .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
            .withColumn("range", substring("digest", 1, RANGE_DIGITS))
            .withColumn("groups", is_group_end.cast("long"))
            .withColumns(
                {f"{name}_before": sum_preceding(name, range_window) for name in TOTALS}
            )
        )
        ranges = cells.groupBy("range").agg(
            *(F.sum(name).alias(name) for name in TOTALS)
        )
        offsets = (
            sum_preceding(name, Window.orderBy("range")).alias(name) for name in TOTALS
        )
        ranges = ranges.select("range", struct(*offsets).alias("offset"))
        global_offsets = {
            f"{n}_before": col(f"{n}_before") + col("offset")[n] for n in TOTALS
        }
        return cut_lineage(
            cells.join(broadcast(ranges), "range")
            .withColumns(global_offsets)
            .drop("range", "offset")
        )


def _find_shard_starts(cells: DataFrame, num_shards: int) -> list[Boundary]:
    """Return the start boundary of each shard, filled greedily to the minimum feasible capacity.

    Binary-searches the capacity over a sample of boundaries, assuming the gaps between them can be
    split anywhere. Gaps containing a split are then sampled more finely, until the capacity is
    feasible and one byte less is infeasible using only actual boundaries. Each iteration collects
    at most ``2 * num_shards * BOUNDARIES_PER_GAP`` boundaries, and the number of iterations is
    logarithmic in the row count.
    """
    end = Boundary(*(value or 0 for value in cells.agg(*map(F.sum, TOTALS)).first()))
    boundaries = sorted({Boundary(0, 0, 0), end})

    def is_feasible(capacity: int) -> bool:
        return (
            _fill_shards_greedily(boundaries, capacity, num_shards)[0][-1] == end.bytes
        )

    while True:
        capacity = bisect_left(range(end.bytes + 1), True, key=is_feasible)
        splits, unresolved_gaps = _fill_shards_greedily(
            boundaries, capacity, num_shards
        )
        if capacity:
            unresolved_gaps |= _fill_shards_greedily(
                boundaries, capacity - 1, num_shards
            )[1]
        if not unresolved_gaps:
            start_offsets = {0, *splits[:-1]}
            return [
                boundary for boundary in boundaries if boundary.bytes in start_offsets
            ]
        boundaries = sorted(
            {*boundaries, *_sample_gap_boundaries(cells, unresolved_gaps)}
        )


def _fill_shards_greedily(
    boundaries: Sequence[Boundary], capacity: int, num_shards: int
) -> tuple[list[int], set[Gap]]:
    """Return the greedy split points as byte offsets, and the gaps where a split is approximate."""
    splits = [0]
    unresolved_gaps = set()
    total_bytes = boundaries[-1].bytes
    while len(splits) <= num_shards and splits[-1] < total_bytes:
        split = min(splits[-1] + capacity, total_bytes)
        if split < total_bytes:
            index = bisect_right(boundaries, split, key=lambda boundary: boundary.bytes)
            low = boundaries[index - 1]
            high = boundaries[index]
            if high.groups - low.groups > 1:
                unresolved_gaps.add((low, high))
            else:
                split = low.bytes if low.bytes > splits[-1] else high.bytes
        splits.append(split)
    return splits, unresolved_gaps


def _sample_gap_boundaries(cells: DataFrame, gaps: Collection[Gap]) -> list[Boundary]:
    """Collect up to ``BOUNDARIES_PER_GAP`` evenly spaced boundaries from each gap."""
    sequence_args = [
        (
            low.groups,
            high.groups - 1,
            math.ceil((high.groups - low.groups) / BOUNDARIES_PER_GAP),
        )
        for low, high in gaps
    ]
    sample_points = (
        cells.sparkSession.range(1, numPartitions=1)
        .select(
            explode(
                from_json(lit(json.dumps(sequence_args)), "array<array<long>>")
            ).alias("gap")
        )
        .selectExpr("explode(sequence(gap[0], gap[1], gap[2])) AS groups_before")
    )
    sampled_groups = cells.join(broadcast(sample_points), "groups_before").groupBy(
        "groups_before"
    )
    return [
        Boundary(*row)
        for row in sampled_groups.min("bytes_before", "rows_before").collect()
    ]


def _build_shard_lookup_sql(
    shard_starts: Sequence[Boundary], low: int, high: int
) -> str:
    """Build a SQL expression that binary-searches shards ``[low, high)`` for a cell's group."""
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    left = _build_shard_lookup_sql(shard_starts, low, middle)
    right = _build_shard_lookup_sql(shard_starts, middle, high)
    return f"if(groups_before < {shard_starts[middle].groups}, {left}, {right})"
