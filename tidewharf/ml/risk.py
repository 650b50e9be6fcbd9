"""Risk models for late arrivals and SLA breaches.

Each model trains only on outcomes known before the cutoff and scores records created on or after
it, using only features known at creation. If ``refit`` is false, the latest saved model is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayname, year

from tidewharf.ml.features import log_transit_ratio, seasonal_features
from tidewharf.ml.linear import area_under_roc, fit_classifier, with_probability
from tidewharf.ml.store import ModelStore, Predictions
from tidewharf.model.cleaning import booking_day
from tidewharf.model.facts import arrival_delay_days, exceeds_sla
from tidewharf.model.histories import PORTS, VESSELS
from tidewharf.operators.temporal import VersionLookup
from tidewharf.reports.current import current_cases, active_bookings
from tidewharf.session import cut_lineage

REG_PARAM = 8.0
TYPICAL_VESSEL_AGE = 12


def predict_late_arrival_risk(
    bookings: DataFrame,
    vessels: DataFrame,
    ports: DataFrame,
    cutoff: date,
    store: ModelStore,
    refit: bool = True,
) -> Predictions:
    """Predict each booking's probability of arriving late from its ports, vessel and season."""
    day = booking_day()
    vessel_cols = {name: name for name in ("operator", "vessel_type", "year_built")}
    port_cols = {"destination_region": "region", "destination_type": "port_type"}
    enriched_df = (
        active_bookings(bookings)
        .transform(
            VersionLookup.from_states(vessels, VESSELS).attach,
            "vessel_id",
            day,
            vessel_cols,
        )
        .transform(
            VersionLookup.from_states(ports, PORTS).attach,
            "destination_port_id",
            day,
            port_cols,
        )
    )
    categorical_cols = (
        "origin_port_id",
        "destination_port_id",
        "vessel_id",
        "operator",
        "vessel_type",
    )
    features = {
        **{name: col(name) for name in (*categorical_cols, *port_cols)},
        **seasonal_features(col("eta")),
        "transit": log_transit_ratio(),
        "age_decades": (year(day) - col("year_built") - TYPICAL_VESSEL_AGE) / 10,
    }
    features_df = enriched_df.select(
        "booking_id",
        (arrival_delay_days() > 0).alias("is_delayed"),
        *_train_test_flags(day, col("actual_arrival"), cutoff),
        *(feature.alias(name) for name, feature in features.items()),
    )
    return _fit_and_score(
        features_df, list(features), "is_delayed", "late_probability", store, refit
    )


def predict_sla_breach_risk(
    cases: DataFrame, cutoff: date, store: ModelStore, refit: bool = True
) -> Predictions:
    """Predict each case's SLA breach probability from its priority, category, owner and weekday."""
    created_date = col("created_date")
    features = ["priority", "category", "owner_user_id", "weekday"]
    features_df = (
        current_cases(cases)
        .withColumn("weekday", dayname(created_date))
        .select(
            "case_id",
            exceeds_sla().alias("breached"),
            *_train_test_flags(created_date, col("resolved_date"), cutoff),
            *features,
        )
    )
    return _fit_and_score(
        features_df, features, "breached", "breach_probability", store, refit
    )


def _train_test_flags(
    start_date: Column, end_date: Column, cutoff: date
) -> list[Column]:
    is_train = (start_date < cutoff) & (end_date < cutoff)
    return [is_train.alias("trains"), (start_date >= cutoff).alias("is_new")]


def _fit_and_score(
    df: DataFrame,
    features: list[str],
    label_col: str,
    score_col: str,
    store: ModelStore,
    refit: bool,
) -> Predictions:
    df = cut_lineage(df)
    if refit:
        fit_classifier(df.filter("trains"), features, col(label_col), REG_PARAM, store)
    scored_df = with_probability(df.filter("is_new"), score_col, store)
    predictions_df = scored_df.drop("trains", "is_new", *features)
    return Predictions(
        predictions_df,
        {"area_under_roc": area_under_roc(predictions_df, label_col, score_col)},
    )
