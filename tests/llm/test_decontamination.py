"""Tests for benchmark decontamination against a brute-force comparison of all windows and items."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import arrays_overlap

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows
from tidewharf.llm import decontamination, frames
from tidewharf.llm.decontamination import SimHash, flag_contamination


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_rows):
    for module in (frames, decontamination):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    instruction = generate_text(rng, 30)
    plain_items = [generate_text(rng, size) for size in (2, 5, 14, 33, 60, 90)]
    items = dict(
        enumerate(
            [
                *plain_items,
                *(f"{instruction} {generate_text(rng, 3)}" for _ in range(6)),
            ]
        )
    )
    item_variants = [
        *items.values(),
        *(
            replace_random_words(rng, item, n_edits)
            for item in plain_items[2:]
            for n_edits in (1, 1, 2, 3, 9)
        ),
        *(item.upper().replace(" ", ",\n") for item in plain_items),
        *(item[: len(item) // 2] for item in plain_items[2:]),
        f"{plain_items[2]} and {plain_items[3]} and {plain_items[2]}",
        instruction,
    ]
    padded_texts = [
        f"{generate_text(rng, 20)} {text} {generate_text(rng, 20)}"
        for text in item_variants
    ]
    corpus = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *plain_items,
                plain_items[4].rsplit(" ", 4)[0],
                *padded_texts,
            ]
        )
    )

    result_df = flag_contamination(documents(spark, corpus), benchmark(spark, items))
    result_rows = result_df.collect()
    actual = {
        (row.doc_id, m.item_id): m.similarity
        for row in result_rows
        for m in row.matches
    }
    similarities = brute_force.best_similarities(corpus, items)
    assert actual == pytest.approx(
        {pair: value for pair, value in similarities.items() if value >= 0.75}
    )
    assert any(value < 0.8 for value in actual.values())
    assert len(result_rows) == len(corpus)
    assert all(row.contaminated == bool(row.matches) for row in result_rows)
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("scheme", [SimHash(), SimHash(radius=3, blocks=4)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, scheme):
    rng = random.Random(1)
    evenly_spaced_bits = [bit * 64 // scheme.radius for bit in range(scheme.radius)]
    bit_flips = [
        evenly_spaced_bits,
        *(rng.sample(range(64), scheme.radius) for _ in range(2_000)),
    ]
    fingerprints_and_masks = [
        (rng.getrandbits(64), sum(1 << bit for bit in bits)) for bits in bit_flips
    ]
    signed_pairs = [
        (bits - 2**63, (bits ^ mask) - 2**63) for bits, mask in fingerprints_and_masks
    ]
    pairs_df = spark.createDataFrame(signed_pairs, ["a", "b"])
    index_keys = scheme.block_keys("a", flips=scheme.radius // scheme.blocks)
    assert pairs_df.filter(
        ~arrays_overlap(index_keys, scheme.block_keys("b"))
    ).isEmpty()


def test_handles_nulls_duplicates_long_text_and_column_name_collisions(spark):
    rng = random.Random(1)
    extra_columns = "words document passage item_id position n_words"
    item = generate_text(rng, 12)
    long_text = f"{generate_text(rng, 100_000)} {item}"
    pairs = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (2, long_text),
    ]
    items_df = benchmark(
        spark, [(9, item), (8, item.upper()), (None, item), (5, None), (6, " ?! ")]
    )
    docs = with_extra_columns(
        documents(spark, pairs), f"{extra_columns} matches contaminated"
    )
    result_df = flag_contamination(
        docs, with_extra_columns(items_df, "words item doc_id")
    )
    assert rows(
        result_df, "doc_id", "contaminated", "matches.item_id", "matches.first_word"
    ) == [
        (None, False, [], []),
        (None, True, [8], [0]),
        (1, False, [], []),
        *[(1, True, [8], [0])] * 2,
        (2, True, [8], [100_000]),
    ]
    assert_extra_columns_preserved(result_df, extra_columns)


@pytest.mark.parametrize(("corpus", "items"), [({}, {1: "a b"}), ({1: "a b"}, {})])
def test_empty_corpus_or_benchmark_returns_no_matches(spark, corpus, items):
    result_df = flag_contamination(documents(spark, corpus), benchmark(spark, items))
    assert rows(result_df, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id in corpus
    ]
