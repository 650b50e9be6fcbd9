"""Tests for sequence packing: best-fit invariants and a token round trip."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_extra_columns
from tests.support import rows
from tidewharf.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
    compute_sequence_costs,
)

COSTS = compute_sequence_costs([16, 32, 64], overhead=4, attention_parity=256)
SIZES = st.lists(st.integers(1, 64), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)
examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(SIZES)
def test_single_capacity_matches_standard_best_fit(sizes):
    expected_loads = []
    for size in sizes:
        best_fit_load = max(
            (load for load in expected_loads if load + size <= 64), default=0
        )
        if best_fit_load:
            expected_loads.remove(best_fit_load)
        expected_loads.append(best_fit_load + size)
    actual_loads = Counter()
    for size, bin_id in zip(sizes, pack_best_fit(sizes, {64: 1.0})[0]):
        actual_loads[bin_id] += size
    assert sorted(actual_loads.values()) == sorted(expected_loads)


@examples
@given(SIZES)
def test_bins_are_contiguous_and_use_smallest_sufficient_capacity(sizes):
    bin_ids, positions, capacities = pack_best_fit(sizes, COSTS)
    loads = [0] * len(capacities)
    for size, bin_id, position in zip(sizes, bin_ids, positions, strict=True):
        assert position == loads[bin_id]
        loads[bin_id] += size
    assert capacities == [
        min(length for length in COSTS if length >= load) for load in loads
    ]


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([4, 4, 4, 4], {4: 5.0, 16: 16.0})[2] == [16]
    assert pack_best_fit([4, 4, 4, 4], {4: 3.0, 16: 16.0})[2] == [4, 4, 4, 4]
    assert pack_best_fit([4, 4], {4: 5.0, 16: 16.0})[2] == [4, 4]


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([12, 8, 4], {8: 9.0, 16: 10.0}) == (
        [0, 1, 0],
        [0, 0, 12],
        [16, 8],
    )


def test_packing_round_trip_preserves_all_tokens(spark):
    rng = random.Random(1)
    sizes = [64, 128, 2_000, *(1 + int(rng.expovariate(0.05)) for _ in range(600))]
    tokens = {
        doc_id: [doc_id * 10_000 + n for n in range(size)]
        for doc_id, size in enumerate(sizes)
    }
    encoded_df = spark.createDataFrame(
        list(tokens.items()), "doc_id long, token_ids array<int>"
    )
    docs = encoded_df.withColumn("n_tokens", F.size("token_ids"))
    placements_df = pack_sequences(docs, COSTS, pieces_per_group=200)
    assert rows(placements_df) == rows(pack_sequences(docs.repartition(5), COSTS, 200))

    chunks = []
    sequences = assemble_sequences(placements_df, encoded_df, pad_id=-1).collect()
    for _, ids, doc_ids, lengths in sequences:
        assert len(ids) in COSTS
        for doc_id, length in zip(doc_ids, lengths):
            chunks.append((doc_id, ids[:length]))
            ids = ids[length:]
        assert set(ids) <= {-1}
    expected_chunks = [
        (n, ids[start : start + 64])
        for n, ids in tokens.items()
        for start in range(0, len(ids), 64)
    ]
    assert sorted(chunks) == expected_chunks
    assert sum(sizes) / sum(len(row.input_ids) for row in sequences) > 0.97


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    data = [(1, 8), (1, 8), (None, 8), (2, 8), (3, None), (4, 0), (5, -1)]
    docs = with_extra_columns(
        spark.createDataFrame(data, "doc_id long, n_tokens int"), "copy group count"
    )
    assert rows(
        pack_sequences(docs, COSTS), "position", "doc_id", "copy", "capacity"
    ) == [
        (0, 1, 0, 32),
        (8, 1, 1, 32),
        (16, 2, 0, 32),
        (24, None, 0, 32),
    ]


def test_empty_input_returns_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, n_tokens long")
    assert rows(pack_sequences(docs, COSTS)) == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(docs, {})
