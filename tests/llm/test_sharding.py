"""Test shard assignment against a brute-force search over all shard boundaries."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows
from tidewharf.llm import sharding
from tidewharf.llm.sharding import assign_shards, write_shards


def digest(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


def assert_optimal(assignments: list[tuple], n_shards: int) -> Counter:
    """Assert that (text, size, shard, slot) rows are optimally sharded; return bytes per shard."""
    group_sizes = Counter()
    shard_sizes = Counter()
    row_counts = Counter(row[2] for row in assignments)
    for text, size, shard, _ in assignments:
        assert size == len((text or "").encode()) + 1
        group_sizes[digest(text)] += size
        shard_sizes[shard] += size
    positions = sorted(row[2:] for row in assignments)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(row_counts[shard])
    ]

    digests = [digest(row[0]) for row in sorted(assignments, key=lambda row: row[2:])]
    assert digests == sorted(digests)
    assert len({(digest(text), shard) for text, _, shard, _ in assignments}) == len(
        group_sizes
    )
    sizes = [group_sizes[key] for key in sorted(group_sizes)]
    assert max(shard_sizes.values()) == brute_force.min_max_shard_size(sizes, n_shards)
    return shard_sizes


@pytest.mark.parametrize(("groups", "shards"), [(150, 8), (40, 1), (0, 30)])
def test_minimises_max_shard_size(spark, monkeypatch, groups, shards):
    monkeypatch.setattr(sharding, "BOUNDARIES_PER_GAP", 4)
    rng = random.Random(shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, int(rng.expovariate(0.02))) for _ in range(groups)),
    ]
    result = assign_shards(
        documents(spark, enumerate(texts + rng.choices(texts, k=60))), shards
    )
    assignments = rows(result, "text", "size", "shard", "slot")
    assert len(assignments) == len(texts) + 60
    assert_optimal(assignments, shards)
    assert "Python" not in get_physical_plan(result)


def test_isolates_oversized_groups_and_distributes_remaining_rows(spark):
    texts = [
        *["a hot text"] * 300,
        "long " * 100_000,
        *(f"text {n:05}" for n in range(600)),
    ]
    result = assign_shards(documents(spark, enumerate(texts)), 8)
    shard_sizes = sorted(
        assert_optimal(rows(result, "text", "size", "shard", "slot"), 8).values()
    )
    assert shard_sizes[6:] == [3_300, 500_001]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    extra_columns = "digest salt range rows bytes groups_before"
    records = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "")]
    result = assign_shards(
        with_extra_columns(
            documents(spark, records), f"{extra_columns} size shard slot"
        ),
        2,
    )
    assert Counter(rows(result, "doc_id", "text")) == Counter(records)
    assert_optimal(rows(result, "text", "size", "shard", "slot"), 2)
    assert_extra_columns_preserved(result, extra_columns)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert rows(assign_shards(documents(spark, []), 8)) == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    corpus = {doc_id: f"text {doc_id % 70}" for doc_id in range(100)}
    write_shards(documents(spark, corpus), 3, str(tmp_path / "shards"))
    actual = {}
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        actual |= {row["doc_id"]: row["text"] for row in shard_rows}
    assert actual == corpus
