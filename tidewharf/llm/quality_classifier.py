"""Document quality scoring with a factorisation machine.

The features are hashed words, text shape statistics and selected metadata columns. The model
captures pairwise feature interactions, so it can learn that a symbol is harmless in one kind of
text and indicates spam in another.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tidewharf.llm.arrays import hash_words
from tidewharf.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRow,
    as_batch,
    fit_factorisation_machine,
)
from tidewharf.llm.frames import (
    batch_udf_columns,
    sample_labelled_docs,
    text_bytes,
    with_row_udf_columns,
)
from tidewharf.llm.text_shape import NUM_SHAPE_FEATURES, extract_shape_features

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10
MIN_SHAPE_SCALE = 0.05

# Feature vector layout: shape features, a constant term, metadata buckets, word buckets.
METADATA_OFFSET = NUM_SHAPE_FEATURES + 1
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS


class QualityModel(NamedTuple):
    """A fitted factorisation machine with its shape feature scaling and metadata column names."""

    machine: FactorisationMachine
    shape_means: np.ndarray
    shape_scales: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    rank: int = 8,
    max_documents: int = 8_000,
) -> QualityModel:
    """Fit a model to a sample of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. Null labels are ignored and
    conflicting labels are averaged. With no labels, every score is 0.5. Numeric ``metadata_cols``
    are bucketed by order of magnitude, and others are categorical, including null. The model size
    is fixed: about 2.4 MB at the default rank.
    """
    sample = sample_labelled_docs(docs, labels, max_documents).select(
        "doc_id", "label", "text", _hash_metadata(docs, metadata_cols).alias("buckets")
    )
    schema = "indexes array<int>, values array<float>"
    table = (
        with_row_udf_columns(sample, _extract_features, schema, text_bytes(), "buckets")
        .select("doc_id", "label", "indexes", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    rows = list(zip(table["indexes"].to_numpy(), table["values"].to_numpy()))
    shape_features = np.array(
        [values[:NUM_SHAPE_FEATURES] for _, values in rows]
        or [[0] * NUM_SHAPE_FEATURES]
    )
    means = shape_features.mean(axis=0)
    scales = np.maximum(shape_features.std(axis=0), MIN_SHAPE_SCALE)
    rows = [_standardise_features(row, means, scales) for row in rows]
    fm = fit_factorisation_machine(
        rows, table["label"].to_numpy(), WORD_OFFSET + WORD_BUCKETS, rank
    )
    return QualityModel(fm, means, scales, tuple(metadata_cols))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if score >= 0.5, else 0).

    Rows are scored independently on their full text and the model's metadata columns, without a
    shuffle. Ids are ignored, so duplicate rows get the same score. Null text is treated as empty.
    Existing output columns are overwritten and others pass through. Empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))
    means = model.shape_means
    scales = model.shape_scales

    def score_batch(
        texts: list[bytes], metadata_buckets: list[list[int]]
    ) -> Iterable[tuple[float]]:
        fm = FactorisationMachine(*broadcast_params.value)
        for row in map(_extract_features, texts, metadata_buckets):
            yield tuple(
                fm.probabilities(as_batch([_standardise_features(row, means, scales)]))
            )

    metadata_buckets = _hash_metadata(docs, model.metadata)
    scored = docs.withColumns(
        batch_udf_columns(score_batch, "score double", text_bytes(), metadata_buckets)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_metadata(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS))

    return array_distinct(array(*map(hash_column, metadata_cols)).cast("array<int>"))


def _extract_features(text: bytes, metadata_buckets: list[int]) -> SparseRow:
    """Build the sparse feature vector for a document.

    Word features are square roots of relative term frequencies, giving every text the same L2 norm.
    """
    words = text.split()
    hashed_words = (hash_words(text.lower().split()) % WORD_BUCKETS).astype(np.int32)
    word_buckets, counts = np.unique(hashed_words, return_counts=True)
    indexes = [
        *range(METADATA_OFFSET),
        *(METADATA_OFFSET + bucket for bucket in metadata_buckets),
    ]
    values = [
        *extract_shape_features(text, words),
        *[1.0] * (1 + len(metadata_buckets)),
    ]
    return (
        np.concatenate([indexes, WORD_OFFSET + word_buckets], dtype=np.int32),
        np.concatenate(
            [values, np.sqrt(counts / max(len(words), 1))], dtype=np.float32
        ),
    )


def _standardise_features(
    row: SparseRow, means: np.ndarray, scales: np.ndarray
) -> SparseRow:
    indexes, values = row
    shape_features = values[:NUM_SHAPE_FEATURES]
    other_features = values[NUM_SHAPE_FEATURES:]
    return indexes, np.concatenate([(shape_features - means) / scales, other_features])
