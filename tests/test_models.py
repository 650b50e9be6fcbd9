"""Model tests for holdout accuracy, data leakage and scoring of edge-case input."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import rows, sql_rows, write_extracts
from tidewharf.jobs import models
from tidewharf.jobs.gold_sql import SLA_TARGET
from tidewharf.jobs.silver_sql import LATEST_CASES, NON_CANCELLED_BOOKINGS
from tidewharf.ml import linear

NEW_BOOKINGS = f"({NON_CANCELLED_BOOKINGS}) WHERE booking_date >= '2024-01-01'"

# Reference SQL for each job's leading columns, which do not depend on the model.
KNOWN_COLUMNS = {
    "late_arrival_model": f"SELECT booking_id, actual_arrival > eta FROM {NEW_BOOKINGS}",
    "freight_rate_model": f"SELECT booking_id, freight_rate_usd FROM {NEW_BOOKINGS}",
    "sla_breach_model": f"""
        SELECT case_id, resolution_days > {SLA_TARGET}
        FROM ({LATEST_CASES}) WHERE created_date >= '2024-01-01'""",
    "account_segments": f"""
        SELECT account_id, count(*), coalesce(sum(total_revenue_usd), 0),
            DATE '2025-01-01' - max(booking_date)::DATE
        FROM ({NON_CANCELLED_BOOKINGS})
        WHERE account_id IS NOT NULL AND booking_year BETWEEN 2022 AND 2024 GROUP BY 1""",
    "port_volume_forecast": f"""
        SELECT origin_port_id, start, coalesce(sum(teu_count) FILTER (monday = start), 0),
            coalesce(sum(teu_count) FILTER (monday BETWEEN '2024-07-01' AND '2024-09-23'), 0) / 13
        FROM (
            SELECT *, date_trunc('week', booking_date)::DATE AS monday,
                DATE '2024-09-30' + 7 * unnest(range(13))::INT AS start
            FROM ({NON_CANCELLED_BOOKINGS}) WHERE origin_port_id IS NOT NULL)
        GROUP BY 1, 2
        HAVING sum(teu_count) FILTER (monday BETWEEN '2022-01-03' AND '2024-09-23') > 0""",
}
PREDICTION_RANGES = {
    "late_arrival_model": (0, 1),
    "freight_rate_model": (1e-9, 1e12),
    "sla_breach_model": (0, 1),
    "account_segments": (0, 4),
    "port_volume_forecast": (0, 1e15),
}


def read_fit_metadata(model_dir: Path) -> dict:
    return json.loads((model_dir / "versions/000001/fit.json").read_text())


def assert_converged(model_dir: Path) -> None:
    assert (
        read_fit_metadata(model_dir)["converged"]
        and read_fit_metadata(model_dir)["iterations"] > 1
    )


def metrics(model_dir: Path) -> dict:
    return json.loads((model_dir / "metrics.json").read_text())


def area_under_roc(predictions: list[tuple]) -> float:
    positives = np.array([score for _, label, score in predictions if label])
    negatives = np.sort([score for _, label, score in predictions if label is False])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@pytest.mark.parametrize("name", KNOWN_COLUMNS)
def test_every_row_has_prediction_in_valid_range(spark, source_dir, name):
    actual = rows(getattr(models, name)(spark, source_dir))
    expected = sql_rows(KNOWN_COLUMNS[name], source_dir)
    low, high = PREDICTION_RANGES[name]
    assert len(actual) == len(expected)
    for row, expected_prefix in zip(actual, expected):
        assert row[: len(expected_prefix)] == expected_prefix
        assert low <= row[len(expected_prefix)] <= high


@pytest.mark.parametrize(
    ("name", "folder", "least"),
    [
        ("late_arrival_model", "sample_dir", 0.68),
        ("late_arrival_model", "large_sample_dir", 0.68),
        ("sla_breach_model", "sample_dir", 0.58),
        ("sla_breach_model", "large_sample_dir", 0.67),
    ],
)
def test_risk_models_meet_minimum_holdout_auc(
    spark, request, tmp_path, name, folder, least
):
    predictions = rows(
        getattr(models, name)(spark, request.getfixturevalue(folder), str(tmp_path))
    )
    assert area_under_roc(predictions) >= least
    assert_converged(tmp_path)
    assert metrics(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc(predictions), abs=1e-3
    )


def test_fit_reports_non_convergence(spark, sample_dir, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    models.sla_breach_model(spark, sample_dir, str(tmp_path))
    assert read_fit_metadata(tmp_path) == {"iterations": 2, "converged": False}
    assert "'converged': False" in caplog.text


def test_saved_model_reproduces_predictions_without_refitting(
    spark, sample_dir, tmp_path
):
    expected = rows(models.sla_breach_model(spark, sample_dir, str(tmp_path)))
    assert (
        rows(models.sla_breach_model(spark, sample_dir, str(tmp_path), refit=False))
        == expected
    )
    assert [path.name for path in (tmp_path / "versions").iterdir()] == ["000001"]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_freight_rate_model_outperforms_median_baseline(
    spark, request, tmp_path, folder
):
    source_dir = request.getfixturevalue(folder)
    ((median,),) = sql_rows(
        f"""SELECT median(freight_rate_usd) FROM ({NON_CANCELLED_BOOKINGS})
        WHERE booking_date < '2024-01-01' AND freight_rate_usd > 0""",
        source_dir,
    )
    predictions = rows(models.freight_rate_model(spark, source_dir, str(tmp_path)))
    actual, predicted, ratio = np.array(
        [row[1:] for row in predictions if (row[1] or 0) > 0]
    ).T
    assert ratio == pytest.approx(actual / predicted)
    assert all(row[3] is None for row in predictions if (row[1] or 0) <= 0)

    model_mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - median).mean()
    assert model_mae <= 0.85 * baseline_mae
    assert_converged(tmp_path)
    assert list(metrics(tmp_path).values()) == pytest.approx(
        [model_mae, baseline_mae], rel=1e-3
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tmp_path, folder):
    predictions = rows(
        models.account_segments(spark, request.getfixturevalue(folder), str(tmp_path))
    )
    assert_converged(tmp_path)
    features = np.log1p(np.array([row[1:4] for row in predictions], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in predictions])
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    ("folder", "limit"), [("sample_dir", 1.1), ("large_sample_dir", 1.0)]
)
def test_forecast_error_is_within_tolerance_of_baseline(
    spark, request, tmp_path, folder, limit
):
    predictions = rows(
        models.port_volume_forecast(
            spark, request.getfixturevalue(folder), str(tmp_path)
        )
    )
    actual, baseline, forecast = np.array([row[2:] for row in predictions]).T
    errors = [np.abs(forecast - actual).sum(), np.abs(baseline - actual).sum()]
    assert errors[0] < limit * errors[1]
    assert list(metrics(tmp_path).values()) == pytest.approx(errors)


@pytest.mark.parametrize(
    ("name", "entity", "since", "outcome", "prediction"),
    [
        ("late_arrival_model", "bookings", "2024", {"actual_arrival": "2023-01-01"}, 2),
        ("freight_rate_model", "bookings", "2024", {"freight_rate_usd": 77}, 2),
        (
            "sla_breach_model",
            "cases",
            "2024",
            {"resolution_days": 99, "customer_rating": 1},
            2,
        ),
        ("port_volume_forecast", "bookings", "2024-09-30", {"teu_count": 5000}, 4),
    ],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, entity, since, outcome, prediction
):
    tables = generate_edge_case_tables(seed=1)
    date_column = "booking_date" if entity == "bookings" else "created_date"
    tables[entity] = [
        r | outcome if (r[date_column] or "") >= since else r for r in tables[entity]
    ]
    job = getattr(models, name)
    before, after = (
        rows(job(spark, d)) for d in (awkward_dir, write_extracts(tmp_path, **tables))
    )
    assert before != after
    for old, new in zip(before, after, strict=True):
        assert math.isclose(old[prediction], new[prediction], rel_tol=1e-6)
