"""Document quality filtering by heuristic rules and the fraction of non-boilerplate bytes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import batched, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from tidewharf.llm.arrays import occurrences, rolling_hashes, hash_words
from tidewharf.llm.frames import sample_labelled_docs, text_bytes, with_row_udf_columns
from tidewharf.llm.line_crf import (
    EDGE_LINES,
    NUM_LINE_FEATURES,
    MAX_BOILERPLATE_LINE_BYTES,
    MIN_LINE_OCCURRENCES,
    LineModel,
    fit_crf,
    hash_lines,
    extract_line_features,
)
from tidewharf.llm.text_shape import SYMBOLS
from tidewharf.session import cut_lineage

LINES_PER_CHAIN = 32

QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics, label lines by Viterbi decoding and apply the rules, without a shuffle.

    Each full text is split into words on ASCII whitespace and into lines on line feeds. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``boilerplate_lines`` (zero-based) and ``content_text``, the text without those lines;
    - ``content_share``: bytes in content lines as a fraction of bytes in non-blank lines;
    - ``kept``: the base rules pass and the content share meets the threshold.

    Null or blank texts have zero counts and content share, and are not kept. Rows are evaluated
    independently, regardless of id or duplicates. Existing output columns are overwritten and
    others pass through. Empty input produces empty output.
    """
    evaluated = with_row_udf_columns(
        docs, partial(_evaluate_text, model, rules), QUALITY_RESULT_SCHEMA, text_bytes()
    )
    return with_row_udf_columns(
        evaluated,
        _remove_boilerplate,
        "content_text string",
        text_bytes(),
        "boilerplate_lines",
    )


def _evaluate_text(model: LineModel, rules: QualityRules, text: bytes) -> tuple:
    words = text.split()
    lines = extract_line_features(text)
    num_repeated = _count_repeated_words(words, rules.repeat_window)
    base_failed = len(
        words
    ) < rules.min_words or 100 * num_repeated > rules.max_repeat_percent * len(words)
    is_content = model.decode(lines)
    line_lengths = list(map(len, lines.contents))
    content_share = sum(compress(line_lengths, is_content)) / max(sum(line_lengths), 1)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines.contents) - len(set(lines.contents)),
        num_repeated,
        base_failed,
        not base_failed and content_share >= rules.min_content_share,
        content_share,
        [
            line_number
            for line_number, is_content_line in zip(lines.numbers, is_content)
            if not is_content_line
        ],
    )


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    starts = np.flatnonzero(
        occurrences(rolling_hashes(hash_words(words), ngram_size)) > 1
    )
    return (
        int(np.minimum(np.diff(starts), ngram_size).sum()) + ngram_size
        if len(starts)
        else 0
    )


def _remove_boilerplate(text: bytes, boilerplate_lines: list[int]) -> tuple[str]:
    boilerplate = set(boilerplate_lines)
    lines = (
        line
        for line_number, line in enumerate(text.split(b"\n"))
        if line_number not in boilerplate
    )
    return (b"\n".join(lines).decode(errors="replace"),)


def fit_line_model(examples: DataFrame, max_chains: int = 5_000) -> LineModel:
    """Fit the line model to rows with ``text`` and ``boilerplate_lines`` (line numbers).

    Texts are split into chains of ``LINES_PER_CHAIN`` lines, and the model is fitted to a
    deterministic sample of at most ``max_chains``. Null ``boilerplate_lines`` is treated as empty.
    """
    schema = (
        "chains array<array<struct<features: array<double>, key: long, label: int>>>"
    )
    chains = with_row_udf_columns(
        examples, _split_into_chains, schema, text_bytes(), "boilerplate_lines"
    )
    sample = (
        chains.select(explode_outer("chains").alias("chain"))
        .dropna()
        .orderBy(xxhash64("chain"))
        .limit(max_chains)
        .toArrow()["chain"]
        .combine_chunks()
    )
    features, line_hashes, labels = sample.flatten().flatten()
    return fit_crf(
        sample.value_lengths().to_numpy(),
        features.flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES),
        line_hashes.to_numpy(),
        labels.to_numpy(),
    )


def _split_into_chains(text: bytes, boilerplate_lines: list[int] | None) -> tuple[list]:
    lines = extract_line_features(text)
    boilerplate = set(boilerplate_lines or ())
    labels = (int(line_number not in boilerplate) for line_number in lines.numbers)
    labelled_lines = zip(lines.features, hash_lines(lines).tolist(), labels)
    return ([list(chain) for chain in batched(labelled_lines, LINES_PER_CHAIN)],)


def build_line_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int = 3_000
) -> DataFrame:
    """Derive training examples for :func:`fit_line_model` from document-level labels (1 for good).

    All lines of a bad document are labelled boilerplate. In a good document, only short header or
    footer lines are, if other texts also start or end with them. Samples at most ``max_documents``.
    """
    sample = sample_labelled_docs(docs.select("doc_id", "text"), labels, max_documents)
    texts = cut_lineage(
        sample.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), avg("label").alias("label")
        )
    ).withColumn("lines", split("text", "\n"))

    last_line_number = size("lines") - 1
    edge_lines = (
        texts.select(
            "doc_id",
            last_line_number.alias("last"),
            posexplode("lines").alias("number", "line"),
        )
        .filter(least("number", col("last") - col("number")) < EDGE_LINES)
        .filter(octet_length("line") <= MAX_BOILERPLATE_LINE_BYTES)
    )
    doc_frequencies = edge_lines.groupBy("line").agg(
        count_distinct("doc_id").alias("texts")
    )
    frequent_lines = (
        edge_lines.join(
            doc_frequencies.filter(col("texts") >= MIN_LINE_OCCURRENCES), "line"
        )
        .groupBy("doc_id")
        .agg(collect_list("number").alias("stock"))
    )
    boilerplate_lines = when(
        col("label") < 0.5, sequence(lit(0), last_line_number)
    ).otherwise(col("stock"))
    return texts.join(frequent_lines, "doc_id", "left").select(
        "text", boilerplate_lines.alias("boilerplate_lines")
    )
