"""Jobs that train, save and apply models. Evaluation metrics are logged and saved with the model.

With ``refit=False`` a scoring job uses the existing model in ``model_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import (
    FIRST_BUSINESS_DATE,
    REPORTING_DATE,
    read_cleaned,
    resolve_output_dir,
)
from tidewharf.ml import forecast, rates, risk, segments
from tidewharf.ml.store import ModelStore

TRAINING_CUTOFF = date(2024, 1, 1)


def late_arrival_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Train a late-arrival classifier on completed voyages and score post-cutoff bookings."""
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    tables = read_cleaned(spark, source_dir, "bookings", "vessels", "ports")
    return store.report(risk.predict_late_arrival_risk(*tables, cutoff, store, refit))


def sla_breach_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Predict at creation time whether a service case will breach its SLA."""
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    (cases,) = read_cleaned(spark, source_dir, "cases")
    return store.report(risk.predict_sla_breach_risk(cases, cutoff, store, refit))


def freight_rate_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Compare post-cutoff booking rates with those predicted from route, cargo and season."""
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    (bookings,) = read_cleaned(spark, source_dir, "bookings")
    return store.report(rates.predict_freight_rates(bookings, cutoff, store, refit))


def account_segments(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    first_day: date = FIRST_BUSINESS_DATE,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Cluster accounts into five segments by booking recency, frequency and size."""
    (bookings,) = read_cleaned(spark, source_dir, "bookings")
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    return segments.account_segments(bookings, first_day, today, store)


def port_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    first_monday: date = date(2022, 1, 3),
    cutoff_monday: date = date(2024, 9, 30),
) -> DataFrame:
    """Forecast weekly volume per origin port for one quarter and return it with the actuals."""
    (bookings,) = read_cleaned(spark, source_dir, "bookings")
    predictions = forecast.port_volume_forecast(bookings, first_monday, cutoff_monday)
    return ModelStore(spark, resolve_output_dir(spark, model_dir)).report(predictions)
