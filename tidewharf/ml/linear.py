"""Train, save and apply L2-regularised linear models on hashed features.

Feature hashing needs no vocabulary of ids, so model size is fixed regardless of the number of
ports, vessels or contracts, and a missing or unseen value contributes nothing to a score.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewharf.ml.store import MAX_ITERATIONS, ModelStore

log = logging.getLogger(__name__)

HASHED_FEATURES = 1 << 16
TOLERANCE = 1e-4


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    penalty: float,
    store: ModelStore,
) -> None:
    """Fit and save a logistic regression. ``penalty`` is relative to the loss summed over rows."""
    _fit(
        LogisticRegression(family="binomial"), train_df, features, label, penalty, store
    )


def fit_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    penalty: float,
    store: ModelStore,
) -> None:
    """Fit and save a linear regression. ``penalty`` is relative to the loss summed over rows."""
    _fit(LinearRegression(solver="l-bfgs"), train_df, features, label, penalty, store)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    penalty: float,
    store: ModelStore,
) -> None:
    labelled_df = train_df.filter(label.isNotNull()).select(
        *features, label.cast("double").alias("label")
    )
    row_count = labelled_df.count()
    if row_count == 0:
        log.warning(
            "nothing to learn from; the model in %s is a constant", store.folder
        )
        n_labels = 2 if isinstance(estimator, LogisticRegression) else 1
        placeholder_df = train_df.sparkSession.range(n_labels).select(
            col("id").alias("label")
        )
        labelled_df = labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
    (
        estimator.setRegParam(penalty / max(row_count, 1))
        .setStandardization(False)
        .setMaxIter(MAX_ITERATIONS)
        .setTol(TOLERANCE)
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, estimator]).fit(labelled_df)
    store.save(model, model.stages[-1].summary.totalIterations)


def with_probability(rows: DataFrame, name: str, store: ModelStore) -> DataFrame:
    """Add the latest saved classifier's positive-class probability as column ``name``."""
    scored_df = store.newest().transform(rows)
    return scored_df.select(
        *rows.columns, vector_to_array(col("probability"))[1].alias(name)
    )


def area_under_roc(rows: DataFrame, label_col: str, score_col: str) -> float | None:
    """Return the ROC AUC over labelled rows, or None unless both classes are present."""
    labelled_df = rows.select(col(label_col).cast("double"), score_col).dropna()
    if labelled_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=score_col
    ).evaluate(labelled_df)
