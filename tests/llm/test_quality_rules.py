"""Test CRF line labelling against brute force, and the quality rules that use it."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import rows
from tidewharf.llm.line_crf import compute_marginals, viterbi
from tidewharf.llm.quality_rules import (
    apply_quality_rules,
    fit_line_model,
    build_line_examples,
)

EXAMPLES_SCHEMA = "text string, boilerplate_lines array<int>"
LABELS_SCHEMA = "doc_id long, label double"
FOOTER = "All rights are kept by whoever made this page up."


def score_all_label_sequences(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: scores @ labels + sum(transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(scores))
    }


def generate_page(rng: random.Random) -> tuple[str, list[int]]:
    """Return a page's text and boilerplate line indexes. One-word lines need context to classify."""

    def generate_block(template: str, n_words: int) -> list[str]:
        first, last = (template.format(generate_text(rng, n_words)) for _ in range(2))
        return [first, generate_text(rng, 1), last]

    menus = [
        line
        for _ in range(rng.randint(1, 6))
        for line in generate_block("HOME | {} | >>", 3)
    ]
    body = generate_block("The {}.", 25)
    lines = [*menus, *body, FOOTER]
    return "\n".join(lines), [*range(len(menus)), len(lines) - 1]


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        scores = rng.normal(size=length)
        transitions = rng.normal(size=(2, 2))
        sequence_scores = score_all_label_sequences(scores, transitions)
        assert tuple(viterbi(scores.tolist(), transitions.tolist())) == max(
            sequence_scores, key=sequence_scores.get
        )

        weights = np.exp(list(sequence_scores.values()))
        weights /= weights.sum()
        content_marginals, pair_marginals = compute_marginals(
            scores, transitions, np.arange(1, length)[:, None]
        )
        assert content_marginals == pytest.approx(weights @ list(sequence_scores))
        transition_counts = [
            list(pairwise(labels)).count((1, 0)) for labels in sequence_scores
        ]
        assert pair_marginals[1, 0] == pytest.approx(weights @ transition_counts)


def test_unseen_pages_are_labelled_and_filtered_by_content_share(spark):
    rng = random.Random(1)
    model = fit_line_model(
        spark.createDataFrame([generate_page(rng) for _ in range(150)], EXAMPLES_SCHEMA)
    )
    pages = dict(generate_page(rng) for _ in range(60))
    result = apply_quality_rules(documents(spark, enumerate(pages)), model).collect()
    for row in result:
        content = [
            line
            for n, line in enumerate(row.text.split("\n"))
            if n not in pages[row.text]
        ]
        content_share = len("".join(content).encode()) / len(
            row.text.replace("\n", "").encode()
        )
        assert row.boilerplate_lines == pages[row.text]
        assert (row.content_text, row.content_share) == (
            "\n".join(content),
            content_share,
        )
        assert row.kept == (content_share >= 0.5 and not row.base_failed)
    assert {row.kept for row in result if not row.base_failed} == {True, False}


def test_derives_line_labels_from_document_labels_and_repeated_footers(spark):
    corpus = {
        n: f"start {n}\nsecond {n}\nShared middle\nfourth {n}\n{FOOTER}"
        for n in range(4)
    }
    labels = spark.createDataFrame(
        [(0, 1.0), (1, 1.0), (2, 0.0), (3, None), (9, 1.0)], LABELS_SCHEMA
    )
    examples = build_line_examples(documents(spark, corpus), labels)
    assert rows(examples) == [
        (corpus[0], [4]),
        (corpus[1], [4]),
        (corpus[2], [0, 1, 2, 3, 4]),
    ]


def test_base_rules_handle_edge_cases_with_untrained_model(spark):
    rng = random.Random(1)
    repeated_phrase = f"{generate_text(rng, 5)} " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 9), generate_text(rng, 10)],
        *[
            repeated_phrase + generate_text(rng, 39),
            repeated_phrase + generate_text(rng, 40),
        ],
        *[
            "a " * 6,
            "<#*$%&|> " + generate_text(rng, 30),
            generate_text(rng, 300, vocabulary=4),
        ],
        "\n".join(generate_text(rng, 3, vocabulary=30) for _ in range(40_000)),
    ]
    records = [*enumerate(texts), (None, texts[9]), (9, texts[9])]
    docs = with_extra_columns(
        documents(spark, records), "kept n_words boilerplate_lines label lines"
    )
    model = fit_line_model(
        build_line_examples(docs, spark.createDataFrame([(0, 0.0)], LABELS_SCHEMA))
    )
    result = apply_quality_rules(docs, model)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(result, "text", "base_failed", "kept", *count_columns)
    assert len(actual) == len(records)
    for text, failed, kept, *statistics in actual:
        assert tuple(statistics) == brute_force.base_statistics(text)
        assert (
            failed
            == (statistics[0] < 10 or 5 * statistics[4] > statistics[0])
            == (not kept)
        )
    assert_extra_columns_preserved(result, "label lines")


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = fit_line_model(
        build_line_examples(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert rows(apply_quality_rules(docs, model)) == []
