"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, isnotnull, lit

from tidewharf.functions.measures import sum_money
from tidewharf.ml.store import MAX_ITERATIONS, ModelStore
from tidewharf.model.cleaning import booking_day
from tidewharf.reports.current import active_bookings
from tidewharf.session import cut_lineage, run_concurrently

MEASURES = ("bookings", "total_revenue", "recency_days")
SEEDS = (1, 2, 3)
# K-means has converged when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01


def account_segments(
    bookings: DataFrame,
    start_date: date,
    today: date,
    store: ModelStore,
    n_segments: int = 5,
) -> DataFrame:
    """Cluster accounts with bookings from ``start_date`` (inclusive) to ``today`` (exclusive).

    The measures are heavy-tailed, so they are log-transformed and standardised. K-means runs with
    several seeds and the lowest-cost model is kept. The saved model includes scaling and centroids.
    """
    rfm_df = cut_lineage(compute_account_rfm(bookings, start_date, today))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))

    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in MEASURES)
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in MEASURES], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(rfm_df)
    scaled_df = preprocessor.transform(rfm_df)
    estimators = [
        KMeans(
            k=n_segments,
            seed=s,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            predictionCol="segment",
        )
        for s in SEEDS
    ]
    models = run_concurrently(
        bookings.sparkSession, lambda kmeans: kmeans.fit(scaled_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    store.save(
        PipelineModel([*preprocessor.stages, best_model]), best_model.summary.numIter
    )
    return store.newest().transform(rfm_df).select(*rfm_df.columns, "segment")


def compute_account_rfm(
    bookings: DataFrame, start_date: date, today: date
) -> DataFrame:
    """Compute booking count, total revenue and days since the last booking for each account."""
    day = booking_day()
    return (
        active_bookings(bookings)
        .filter(isnotnull("account_id") & (day >= start_date) & (day < today))
        .groupBy("account_id")
        .agg(
            count("*").alias("bookings"),
            sum_money("total_revenue_usd").alias("total_revenue"),
            datediff(lit(today), F.max(day)).alias("recency_days"),
        )
    )
