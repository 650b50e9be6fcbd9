"""Predict expected freight rates to help detect mispriced bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
)

from tidewharf.functions.rules import null_if_not_positive
from tidewharf.ml.features import log_transit_ratio, seasonal_features
from tidewharf.ml.linear import fit_regression
from tidewharf.ml.store import ModelStore, Predictions
from tidewharf.model.cleaning import booking_day
from tidewharf.reports.current import active_bookings
from tidewharf.session import cut_lineage

REG_PARAM = 0.5


def predict_freight_rates(
    bookings: DataFrame, cutoff: date, store: ModelStore, refit: bool = True
) -> Predictions:
    """Train on bookings made before the cutoff and predict rates for those made on or after it.

    The model is log-linear, so route, cargo and season have multiplicative effects and predictions
    are always positive. If ``refit`` is false, the latest saved model is used.
    """
    features = _build_features()
    rate = null_if_not_positive(col("freight_rate_usd"))
    features_df = cut_lineage(
        active_bookings(bookings).select(
            "booking_id",
            "freight_rate_usd",
            (booking_day() >= cutoff).alias("is_new"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    train_df = features_df.filter(~col("is_new"))
    if refit:
        fit_regression(train_df, list(features), log(rate), REG_PARAM, store)

    expected_rate = exp("prediction")
    predictions_df = (
        store.newest()
        .transform(features_df.filter("is_new"))
        .select(
            "booking_id",
            "freight_rate_usd",
            expected_rate.alias("expected_rate_usd"),
            (rate / expected_rate).alias("rate_ratio"),
        )
    )
    median_rate = train_df.agg(percentile_approx(rate, 0.5)).first()[0]
    metrics_df = predictions_df.agg(
        avg(F.abs(rate - col("expected_rate_usd"))).alias("model_mean_absolute_error"),
        avg(F.abs(rate - lit(median_rate))).alias("median_mean_absolute_error"),
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def _build_features() -> dict[str, Column]:
    port_cols = ("origin_port_id", "destination_port_id")
    return {
        **{name: col(name) for name in (*port_cols, "cargo_type", "container_size")},
        **seasonal_features(booking_day()),
        "port_pair": concat_ws("/", least(*port_cols), greatest(*port_cols)),
        "is_spot": isnull("contract_id"),
        "transit": log_transit_ratio(),
    }
