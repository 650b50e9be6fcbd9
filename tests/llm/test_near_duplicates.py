"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    assign_random_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows
from tidewharf.llm import near_duplicates
from tidewharf.llm.components import connected_components
from tidewharf.llm.frames import working_tables
from tidewharf.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def test_clusters_match_brute_force(spark, monkeypatch):
    """Cover variants above and below the similarity threshold, and buckets split into many tiles."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 12_000)
    rng = random.Random(1)
    template = generate_text(rng, 130)
    shared_prefix = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_text(rng, 400).split()
    boundary_words = generate_text(rng, 104).split()
    corpus = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                replace_random_words(rng, template, rng.randint(2, 4))
                for _ in range(120)
            ),
            *(
                f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}"
                for _ in range(80)
            ),
            *(
                " ".join(chain_words[start : start + 100])
                for start in range(0, 300, 10)
            ),
            *[
                " ".join(boundary_words),
                " ".join(boundary_words[:79]),
                " ".join(boundary_words[26:]),
            ],
            *[long_text, replace_random_words(rng, long_text, 500), long_text[:50_000]],
            *["Two  Words", "two\nwords", "two words more", "É", "é"],
            *[generate_text(rng, 50)] * 100,
        ],
    )
    actual = rows(find_near_duplicates(documents(spark, corpus)))
    assert actual == brute_force.near_duplicates(corpus)


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    extra_columns = "kept component_id n_shingles bucket signature node"
    pairs = [
        (1, "x y"),
        (1, "x y"),
        (2, "a"),
        (2, "x y"),
        (None, "x y"),
        (3, None),
        (4, None),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(documents(spark, pairs), extra_columns)
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "x y"),
        (1, "x y"),
        (3, None),
        (4, None),
    ]
    assert_extra_columns_preserved(deduped_df, extra_columns)


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((500, node) for node in range(100, 200)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
        *[(7, 7), (450, 450), (460, 461), (461, 460)],
    ]
    labels = brute_force.components(edges, range(501))
    with working_tables() as materialize:
        actual = rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            )
        )
    assert actual == [(node, label) for node, label in labels.items() if node != label]


@pytest.mark.usefixtures("nothing_is_small", "small_partitions_count_as_skewed")
def test_high_degree_node_triggers_skew_join(spark):
    plans = []
    with working_tables() as materialize:

        def capture_plan_and_materialize(df):
            df.collect()
            plans.append(get_physical_plan(df))
            return materialize(df)

        edges_df = spark.range(20_000, numPartitions=8).selectExpr(
            "id", "20000L AS hub"
        )
        assert set(
            rows(
                connected_components(edges_df, capture_plan_and_materialize),
                "component",
            )
        ) == {(0,)}
    assert any("skew=true" in plan for plan in plans)
