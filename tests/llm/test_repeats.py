"""Test byte- and word-level deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import random
from itertools import compress
from operator import not_

import pytest
from pyspark.sql.functions import count_distinct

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
from tests.support import rows
from tidewharf.llm import ranges
from tidewharf.llm.frames import working_tables
from tidewharf.llm.repeated_bytes import remove_repeated_bytes
from tidewharf.llm.repeated_words import remove_repeated_words
from tidewharf.llm.routing import HOT_KEY_THRESHOLD, RepeatConfig, route_fragments

OPERATORS = [remove_repeated_bytes, remove_repeated_words]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Build small and large duplicate clusters, shared passages, and periodic and very long texts."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 45)
    long_text = generate_text(rng, 40_000)
    return assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *[original] * 3,
            *(
                replace_random_words(rng, original, 3)
                for _ in range(3 * HOT_KEY_THRESHOLD)
            ),
            *(
                f"{generate_text(rng, 9)}\n{passage}\t{generate_text(rng, n % 30)}"
                for n in range(4 * HOT_KEY_THRESHOLD)
            ),
            *(generate_text(rng, 300, vocabulary=2) for _ in range(12)),
            *["la " * 900, "la di " * 40, "é" * 700, "é" * 25, "é" * 24],
            *[
                long_text,
                replace_random_words(rng, long_text, 900),
                long_text[100_000:100_400],
            ],
            f"{generate_text(rng, 25)} " * 2,
        ],
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes", "fan_out"),
    [(50, 1_500_000, ranges.MAX_FAN_OUT), (13, 40_000, 2)],
)
def test_byte_removal_matches_brute_force(
    spark, monkeypatch, corpus, width, shard_bytes, fan_out
):
    monkeypatch.setattr(ranges, "MAX_FAN_OUT", fan_out)
    result = remove_repeated_bytes(
        documents(spark, corpus), width, shard_bytes
    ).collect()
    expected_masks = brute_force.removed_bytes(corpus, width)
    assert sorted(row.doc_id for row in result) == sorted(corpus)
    for row in result:
        text, removal_mask = corpus[row.doc_id], expected_masks[row.doc_id]
        kept_bytes = bytes(compress((text or "").encode(), map(not_, removal_mask)))
        assert row.removed_spans == brute_force.spans(removal_mask)
        assert (row.n_removed, row.kept_bytes) == (sum(removal_mask), kept_bytes)
        mask_iter = iter(removal_mask)
        intact_chars = (
            c for c in text or "" if not sum(next(mask_iter) for _ in c.encode())
        )
        assert row.text == (text and "".join(intact_chars))


@pytest.mark.parametrize(
    ("width", "broadcast_words"), [(20, 300_000), (20, 0), (3, 25_000)]
)
def test_word_removal_matches_brute_force_for_any_broadcast_limit(
    spark, corpus, width, broadcast_words
):
    docs = documents(spark, corpus)
    result = remove_repeated_words(docs, width, 9_000, broadcast_words).collect()
    expected_masks = brute_force.removed_words(corpus, width)
    assert sorted(row.doc_id for row in result) == sorted(corpus)
    for row in result:
        text = corpus[row.doc_id]
        removal_mask = expected_masks[row.doc_id]
        assert row.removed_spans == brute_force.spans(removal_mask)
        assert (row.n_words, row.n_removed) == (len(removal_mask), sum(removal_mask))
        kept_words = compress(brute_force.words(text), map(not_, removal_mask))
        assert brute_force.words(row.text) == list(kept_words)
        assert any(removal_mask) or row.text == text


@pytest.mark.parametrize(
    ("remove", "removed"),
    [
        (remove_repeated_bytes, [0, 2_400_000]),
        (remove_repeated_words, [1_199_999, 1_200_000]),
    ],
)
def test_handles_large_texts_of_one_repeated_word(spark, remove, removed):
    result = remove(documents(spark, {1: "a " * 1_200_000, 2: "a " * 1_200_000}))
    assert rows(result, "doc_id", "n_removed") == list(enumerate(removed, 1))


def test_preserves_whitespace_around_removed_passage(spark):
    corpus = {1: "a b c", 2: " x\n\na  b\tc y\nz a b c\n", 3: "c a b"}
    assert rows(
        remove_repeated_words(documents(spark, corpus), 3), "doc_id", "text"
    ) == [
        (1, "a b c"),
        (2, " x\n\ny\nz"),
        (3, "c a b"),
    ]


@pytest.mark.parametrize("remove", OPERATORS)
def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark, remove):
    text = generate_text(random.Random(1), 30)
    extra_columns = "start content role shard count winner"
    records = [
        (1, text),
        (1, text),
        (2, "a"),
        (2, text),
        (2, None),
        (None, text),
        (None, text),
    ]
    result = remove(
        with_extra_columns(
            documents(spark, records), f"{extra_columns} removed_spans n_removed"
        )
    )
    assert rows(result, "doc_id", "text") == [
        (None, text),
        (None, text),
        (1, text),
        (2, ""),
    ]
    assert_extra_columns_preserved(result, extra_columns)


@pytest.mark.parametrize("remove", OPERATORS)
@pytest.mark.parametrize(
    "pairs", [[], [(1, None), (1, None)]], ids=["no rows", "no texts"]
)
def test_handles_empty_input_and_null_texts(spark, remove, pairs):
    assert rows(remove(documents(spark, pairs)), "doc_id", "text") == pairs[:1]


def test_frequent_passage_is_routed_without_skew(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 30)} {'' if n % 3 else passage} {n}" for n in range(6_000)
    ]
    config = RepeatConfig(20, 10, of_words=True, within_document=True)
    with working_tables() as store:
        fragments = route_fragments(documents(spark, enumerate(texts)), config, store)
        doc_counts = rows(
            fragments.groupBy("home").agg(count_distinct("doc_id").alias("n")), "n"
        )
        assert fragments.filter("doc_id % 3 > 0").isEmpty()
    assert max(doc_counts)[0] < 10 * HOT_KEY_THRESHOLD
