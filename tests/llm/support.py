"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Ünï cödé 😀 漢字 a b c d e\x1cf\x85g \x00 ﻿￿",
    "It's <|endoftext|> they'll  \n\n 'd ''s 12.5% ",
    "\n\nsame line\nsame line\r\n \nsame line\n",
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate a text of random words, some containing multibyte characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"{'wéz漢'[word_id % 4]}{word_id:x}" for word_id in word_ids)


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Assign shuffled IDs to the texts, including negative values and the int64 limits."""
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts) - 7)]
    return dict(zip(rng.sample(ids, len(texts)), texts))


def documents(
    spark: SparkSession,
    corpus: Mapping[int, str | None] | Iterable[tuple],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame from a mapping or an iterable of pairs."""
    pairs = list(corpus.items() if isinstance(corpus, Mapping) else corpus)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each whitespace-separated name."""
    return df.withColumns({name: lit("mine") for name in names.split()})


def assert_extra_columns_preserved(df: DataFrame, names: str) -> None:
    """Assert that :func:`with_extra_columns` values are unchanged and column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    assert {value for row in df.select(names.split()).collect() for value in row} == {
        "mine"
    }
