"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows

CLEAN, JUNK = range(60), range(100, 130)
COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKED, LONG, EMPTY, NULL = range(200, 208)


def write_corpus(spark, output_dir, records, labels, benchmark_items) -> str:
    docs = documents(spark, records).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("test"),
            "n_chars": length("text"),
        }
    )
    docs = with_extra_columns(docs, "score kept n_words matches n_tokens")
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture
def outcomes(monkeypatch) -> list[list]:
    """Capture the input rows of each stage during a pipeline run."""
    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            result = stage(
                spark,
                with_extra_columns(docs, "kept n_removed stays contaminated"),
                sf_dir,
            )
            assert get_physical_plan(result).count("ArrowEvalPython") <= 1
            return result

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_filters_only_its_target_documents(
    spark, tmp_path, tokenizer, outcomes
):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 16)
    unique_text = generate_text(rng, 90)
    corpus = {n: generate_text(rng, 150) for n in CLEAN} | {
        n: f"BUY!! {n}$$$ " * 70 for n in JUNK
    }
    corpus |= {
        COPY: corpus[0],
        NEAR_COPY: replace_random_words(rng, corpus[1], 2),
        QUOTING: " ".join([unique_text, *corpus[2].split()[:60]]),
        EXCERPT: " ".join(corpus[3].split()[:100]),
        LEAKED: f"{generate_text(rng, 70)} {benchmark_item} {generate_text(rng, 70)}",
        LONG: generate_text(rng, 9_000),
        EMPTY: "",
        NULL: None,
    }
    labels = [
        *((n, 1) for n in (*CLEAN, LONG)),
        *((n, 0) for n in (*JUNK, EMPTY, NULL)),
    ]
    records = [*corpus.items(), (5, corpus[5]), (None, generate_text(rng, 150))]
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, records, labels, {0: benchmark_item})
    )

    ids = [Counter(row.doc_id for row in docs) for docs in outcomes]
    assert set(ids[0] - ids[1]) == {*JUNK, EMPTY, NULL}
    assert set(ids[1] - ids[2]) == {COPY, NEAR_COPY, 5}
    assert set(ids[2] - ids[3]) == {EXCERPT}
    assert set(ids[3] - ids[4]) == {LEAKED}
    assert {tuple(docs[0].asDict()) for docs in outcomes[1:]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }

    expected_texts = {n: dict(records)[n] for n in (*CLEAN, LONG, None)} | {
        QUOTING: unique_text
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in outcomes[4]} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    tokens_per_doc = dict(rows(packed.groupBy("doc_id").sum("n_tokens")))
    assert tokens_per_doc == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )
