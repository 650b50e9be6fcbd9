"""Test the factorisation machine against its definition and the classifier on edge cases."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, nullif, startswith

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import rows
from tidewharf.llm.factorisation_machine import FactorisationMachine, as_batch
from tidewharf.llm.frames import sample_labelled_docs
from tidewharf.llm.quality_classifier import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, label double"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=30)
    factors = rng.normal(0, 0.3, (30, 4))
    sparse_vectors = [
        (rng.choice(30, n, replace=False), rng.normal(size=n)) for n in (1, 2, 9)
    ]
    actual = FactorisationMachine(weights, factors).probabilities(
        as_batch(sparse_vectors)
    )
    for (indexes, values), probability in zip(sparse_vectors, actual, strict=True):
        pairs = combinations(zip(indexes, values), 2)
        score = weights[indexes] @ values
        score += sum(factors[i] @ factors[j] * x * y for (i, x), (j, y) in pairs)
        assert probability == pytest.approx(1 / (1 + math.exp(-score)))


def test_learns_nonlinear_feature_interaction(spark):
    """The label is positive when a text's topic matches its section, which no linear model can fit."""
    rng, topics = random.Random(1), ("ships", "ports")
    data = [
        (n, f"{topics[n % 2]} " * 3 + generate_text(rng, 2), topics[n // 2 % 2])
        for n in range(600)
    ]
    docs = spark.createDataFrame(data, "doc_id long, text string, section string")
    docs = docs.withColumn("label", startswith("text", "section").cast("int"))
    labels = docs.filter("doc_id < 400").select("doc_id", "label")
    model = fit_quality_model(docs, labels, ["section"])
    assert (
        score_quality(docs, model)
        .filter("doc_id >= 400 AND predicted != label")
        .isEmpty()
    )


def test_edge_case_scores_depend_only_on_content(spark):
    rng = random.Random(1)
    extra_columns = "label buckets indexes values"
    good_text = generate_text(rng, 200_000)
    bad_text = "BUY!! " * 50
    records = [
        *enumerate([good_text, bad_text, *EDGE_CASE_TEXTS]),
        (None, bad_text),
        (1, bad_text),
        (77, good_text),
    ]
    docs = with_extra_columns(
        documents(spark, records), f"{extra_columns} score predicted"
    )
    docs = docs.withColumn("n_chars", nullif(length("text"), lit(0)))
    labels = [(0, 1.0), (1, 0.0), (1, 0.0), (2, 0.0), (3, None), (None, 1.0), (99, 1.0)]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), ["n_chars"]
    )
    result = score_quality(docs, model)

    actual = rows(result, "text", "score", "predicted")
    scores = {text: score for text, score, _ in actual}
    assert len(actual) == len(records)
    assert all(0 <= score == scores[text] <= 1 for text, score, _ in actual)
    assert all(predicted == (score >= 0.5) for _, score, predicted in actual)
    assert scores[bad_text] < 0.5 < scores[good_text]
    assert scores[None] == scores[""]
    assert_extra_columns_preserved(result, extra_columns)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(score_quality(documents(spark, {1: "a b"}), model), "score") == [(0.5,)]
    assert rows(score_quality(documents(spark, []), model)) == []


def test_training_sample_is_bounded_and_deterministic(spark):
    corpus = {doc_id: "text" for doc_id in range(0, 300, 3)}
    labels = spark.range(300).select(col("id").alias("doc_id"), lit(1).alias("label"))
    first, second = (
        rows(sample_labelled_docs(documents(spark, corpus, n), labels, 20))
        for n in (2, 5)
    )
    assert first == second
    assert len(first) == 20
