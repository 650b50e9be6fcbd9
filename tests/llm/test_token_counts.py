"""Test token counts against the reference tokenizer."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows
from tidewharf.llm.jobs import read_table
from tidewharf.llm.pre_tokens import PreTokenizer
from tidewharf.llm.token_counts import build_length_table, count_tokens

EDGE_CASE_TEXT = st.text(" \n\t\r\x1c\x85\xa0᠎ '''srtevmldS1²é漢😀́_.!")


@pytest.fixture(scope="module")
def splitter(tokenizer) -> PreTokenizer:
    return PreTokenizer(tokenizer.to_str(), cache_size=16)


@settings(deadline=None, max_examples=1_500, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), max_size=4))
def test_pre_tokens_and_lengths_match_tokenizer(splitter, tokenizer, texts):
    pre_tokens, total_tokens = [], 0
    for batch in splitter.split(texts):
        spans = zip(batch.rows, batch.starts, batch.ends)
        pre_tokens += [(row, batch.text[start:end]) for row, start, end in spans]
        total_tokens += splitter.lengths(batch, np.arange(len(batch.rows))).sum()
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    assert pre_tokens == [
        (n, text[a:b])
        for n, text in enumerate(texts)
        for _, (a, b) in pre_tokenize(text)
    ]
    assert total_tokens == sum(len(tokenizer.encode(text)) for text in texts)


@pytest.mark.parametrize("entries", [0, 50, 1 << 18])
def test_counts_are_exact_for_any_length_table_size(
    spark, tokenizer, tokenizer_path, entries
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>" * 2,
        "x" * 5_000,
        generate_text(rng, 250_000, vocabulary=3_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (None, "no id"), (3, "an id again")]
    docs = with_extra_columns(documents(spark, records), "n_tokens summary")
    result = count_tokens(
        docs, tokenizer_path, build_length_table(docs, tokenizer_path, entries)
    )
    actual = rows(result, "text", "n_tokens")
    assert len(actual) == len(records)
    for text, count in actual:
        assert count == len(tokenizer.encode(text or "", add_special_tokens=False))
    assert_extra_columns_preserved(result, "summary")


def test_length_table_keeps_most_frequent_pre_tokens(spark, splitter, tokenizer_path):
    docs = documents(
        spark, enumerate(f" often often often rare{n} {n}" for n in range(200)), 12
    )
    table = build_length_table(docs, tokenizer_path, entries=1)
    (batch,) = splitter.split([" often rare"])
    assert table.look_up(batch.hashes).tolist() == [1, 0]


def test_count_tokens_does_not_shuffle(spark, sample_dir, tokenizer_path):
    docs = read_table(spark, sample_dir, "documents")
    assert "Exchange" not in get_physical_plan(count_tokens(docs, tokenizer_path))


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert rows(count_tokens(documents(spark, []), tokenizer_path)) == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    unsupported_path = str(Path(tokenizer_path).with_name("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), unsupported_path)
