"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split. The resulting chunks and all other
documents are hash-partitioned into groups of bounded size, and each group is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tidewharf.llm.frames import total
from tidewharf.operators.skew import repeat_rows
from tidewharf.session import cut_lineage

PLACEMENT_SCHEMA = (
    "doc_id long, copy long, token_start long, n_tokens long, "
    "sequence_id long, position long, capacity long"
)


def compute_sequence_costs(
    lengths: Iterable[int], overhead: float = 128, attention_parity: float = 32_768
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is the sum of a fixed ``overhead``, a linear token term and a quadratic attention term.
    The linear and quadratic terms are equal at a length of ``attention_parity``.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame, costs: Mapping[int, float], pieces_per_group: int = 100_000
) -> DataFrame:
    """Assign every token to exactly one sequence, given rows with ``doc_id`` and ``n_tokens``.

    ``costs`` maps each allowed sequence length to its cost. The result has one row per chunk:
    ``n_tokens`` tokens from document offset ``token_start`` are placed at ``position`` in sequence
    ``sequence_id``, whose length is ``capacity``. The result is independent of input order and
    partitioning. A task holds about ``pieces_per_group`` chunks at a time.

    Rows with a null or non-positive token count produce no chunks. Rows with a null id and duplicate
    rows are packed normally, with ``copy`` numbering duplicates from 0. Chunks of equal size are
    placed in id order. Other columns are ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    n_tokens = col("n_tokens")
    doc_sizes = docs.select(col("doc_id").cast("long"), n_tokens.cast("long"))
    doc_sizes = cut_lineage(doc_sizes.groupBy("doc_id", "n_tokens").count()).filter(
        n_tokens > 0
    )
    num_chunks = total(doc_sizes, col("count") * ceil(n_tokens / max_length))
    num_groups = max(math.ceil(num_chunks / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "token_start", "copy")
        ]
        group = group.sort_by([("n_tokens", "descending"), *tie_breakers])
        bin_ids, positions, capacities = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        return (
            group.drop_columns("group")
            .append_column(
                "sequence_id", [bin_ids * num_groups + group["group"][0].as_py()]
            )
            .append_column("position", [positions])
            .append_column("capacity", [capacities[bin_ids]])
        )

    chunk_hash = xxhash64("doc_id", "n_tokens", "copy", "token_start")
    return (
        repeat_rows(doc_sizes, "count", "copy", spread_by=["doc_id", "n_tokens"])
        .withColumn(
            "token_start", explode(sequence(lit(0), n_tokens - 1, lit(max_length)))
        )
        .select(
            "doc_id",
            "copy",
            "token_start",
            least(n_tokens - col("token_start"), lit(max_length)).alias("n_tokens"),
            pmod(chunk_hash, lit(num_groups)).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(pack_group, PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks by best fit, returning each chunk's bin and position and each bin's capacity.

    ``sizes`` must be in descending order. Each chunk goes into the open bin, of any capacity, where
    it leaves the least free space. If none fits, a new bin is opened with the capacity that has the
    lowest expected cost per token. Finally, each bin shrinks to the cheapest capacity that fits.
    """
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]
    capacities = sorted(costs)

    def get_feasible_capacities(size: int) -> list[int]:
        return capacities[bisect_left(capacities, size) :]

    def cost_per_token(capacity: int, size: int, num_remaining: int) -> float:
        num_fitting = bisect_right(ascending_sizes, capacity - size, hi=num_remaining)
        return costs[capacity] / min(capacity, size + prefix_sums[num_fitting])

    bin_ids, positions, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_fit_index]
        else:
            num_remaining = len(sizes) - index - 1
            free_space = min(
                get_feasible_capacities(size),
                key=lambda cap: cost_per_token(cap, size, num_remaining),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space := free_space - size:
            if free_space not in bins_by_free_space:
                insort(free_spaces, free_space)
            bins_by_free_space.setdefault(free_space, []).append(bin_id)
    return (
        bin_ids,
        positions,
        [min(get_feasible_capacities(load), key=costs.get) for load in loads],
    )


def assemble_sequences(
    placements: DataFrame, encoded_docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build each sequence's padded ``input_ids``, given one row of ``token_ids`` per ``doc_id``.

    ``doc_ids`` and ``lengths`` describe its chunks in order, for masking attention between them.
    """
    chunk = struct("sequence_id", "capacity", "position", "token_start", "n_tokens")
    chunks_by_doc = placements.groupBy("doc_id", "copy").agg(
        collect_list(chunk).alias("pieces")
    )
    sorted_chunks = sort_array(
        collect_list(struct("position", "doc_id", "n_tokens", "ids"))
    )
    token_ids = flatten("pieces.ids")
    padding = array_repeat(
        lit(pad_id), (col("capacity") - F.size(token_ids)).cast("int")
    )
    return (
        chunks_by_doc.join(encoded_docs.select("doc_id", "token_ids"), "doc_id")
        .select("doc_id", "token_ids", inline("pieces"))
        .withColumn(
            "ids", F.slice("token_ids", col("token_start") + 1, col("n_tokens"))
        )
        .groupBy("sequence_id", "capacity")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concat(token_ids, padding).alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("lengths"),
        )
    )
