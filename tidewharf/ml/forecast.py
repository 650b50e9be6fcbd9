"""Forecast weekly booked volume per origin port.

A single port's weekly series is too noisy to estimate seasonality. All ports therefore share one
trend and seasonality curve, fitted to network-wide weekly totals and scaled by a per-port level.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tidewharf.functions.measures import total
from tidewharf.ml.features import DAYS_PER_YEAR
from tidewharf.ml.store import Predictions
from tidewharf.model.cleaning import booking_day
from tidewharf.reports.current import active_bookings
from tidewharf.session import cut_lineage

HARMONICS = (1, 2)
LEVEL_HALF_LIFE_WEEKS = 52
BASELINE_WEEKS = 13


def port_volume_forecast(
    bookings: DataFrame, first_monday: date, cutoff_monday: date, horizon: int = 13
) -> Predictions:
    """Train on the weeks before ``cutoff_monday`` and forecast ``horizon`` weeks from that date.

    Each row also includes the actual booked volume and, as a baseline, the mean of the last 13
    training weeks.
    """
    n_train = (cutoff_monday - first_monday).days // 7
    week, teu = col("week"), col("teu")
    weekly_df = cut_lineage(
        _aggregate_weekly_volume(bookings, first_monday, n_train + horizon)
    )
    curve, dispersion = _fit_network_curve(
        weekly_df.filter(week < n_train), n_train, horizon
    )

    weights = 0.5 ** ((n_train - np.arange(n_train)) / LEVEL_HALF_LIFE_WEEKS)
    weighted_teu = when(
        week < n_train, teu * 0.5 ** ((n_train - week) / LEVEL_HALF_LIFE_WEEKS)
    )
    recent_teu = when(week.between(n_train - BASELINE_WEEKS, n_train - 1), teu)
    forecast_weeks = [
        struct(
            date_add(lit(first_monday), 7 * week_index).alias("week_start"),
            total(when(week == week_index, teu)).alias("actual_teu"),
            lit(float(curve[week_index])).alias("curve"),
        )
        for week_index in range(n_train, n_train + horizon)
    ]
    forecast_df = (
        weekly_df.groupBy("origin_port_id")
        .agg(
            (F.sum(weighted_teu) / float(weights @ curve[:n_train])).alias("level"),
            (total(recent_teu) / BASELINE_WEEKS).alias("baseline_teu"),
            array(*forecast_weeks).alias("ahead"),
        )
        .filter(col("level") > 0)
        .select("*", inline("ahead"))
        .select(
            "origin_port_id",
            "week_start",
            "actual_teu",
            "baseline_teu",
            _approximate_weekly_median(col("level") * col("curve"), dispersion).alias(
                "forecast_teu"
            ),
        )
    )
    metrics_df = forecast_df.agg(
        *(
            F.sum(F.abs(col(f"{name}_teu") - col("actual_teu"))).alias(
                f"{name}_absolute_error"
            )
            for name in ("forecast", "baseline")
        )
    )
    return Predictions(forecast_df, metrics_df.first().asDict())


def _aggregate_weekly_volume(
    bookings: DataFrame, first_monday: date, n_weeks: int
) -> DataFrame:
    week = floor(datediff(booking_day(), lit(first_monday)) / 7)
    return (
        active_bookings(bookings)
        .filter(isnotnull("origin_port_id") & week.between(0, n_weeks - 1))
        .groupBy("origin_port_id", week.alias("week"))
        .agg(
            total("teu_count").alias("teu"),
            total(col("teu_count") ** 2).alias("squares"),
        )
    )


def _fit_network_curve(
    train_df: DataFrame, n_train: int, horizon: int
) -> tuple[np.ndarray, float]:
    """Return the shared curve for all weeks and the variance-to-mean ratio of weekly volume.

    The curve is a least-squares fit to the log-transformed total of each training week.
    """
    volume, sum_squares = np.zeros(n_train), 0.0
    for week, teu, week_squares in (
        train_df.groupBy("week").sum("teu", "squares").collect()
    ):
        volume[week] = teu
        sum_squares += week_squares
    years = np.arange(n_train + horizon) * 7 / DAYS_PER_YEAR
    fourier_terms = [
        fn(2 * np.pi * n * years) for n in HARMONICS for fn in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack([np.ones_like(years), years, *fourier_terms])
    coefficients = np.linalg.lstsq(design_matrix[:n_train], np.log1p(volume))[0]
    return np.exp(design_matrix @ coefficients), float(
        sum_squares / max(volume.sum(), 1)
    )


def _approximate_weekly_median(mean: Column, dispersion: float) -> Column:
    """Estimate the median of a skewed weekly total from its mean (Wilson-Hilferty approximation).

    The median minimises absolute error. For a low-volume port it is well below the mean.
    """
    return mean * greatest(1 - dispersion / (9 * mean), lit(0.0)) ** 3
