"""Test each data quality check on valid and invalid rows, and that only FATAL results block a run."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import explode, isnotnull, lit, sequence

from tests.support import list_data_files, raw, rows, write_extracts
from tidewharf.jobs import gold, profiling, quality
from tidewharf.model.cleaning import clean_accounts, clean_bookings
from tidewharf.model.dimensions import dim_date
from tidewharf.plans.catalog import QUALITY_LOG
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality import checks
from tidewharf.quality.checks import (
    Check,
    QualityGateError,
    require_no_fatal,
    run_checks,
)
from tidewharf.quality.publish import publish_months
from tidewharf.sources.schemas import QUALITY_LOG_COLUMNS
from tidewharf.sources.tables import read_table

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)
SCHEMA = "id INT, n INT, start DATE, end DATE, is_current BOOLEAN"
VALID_ROWS = [(1, 1, MAY_1, MAY_2, True), (2, None, MAY_1, None, True)]
INVALID_ROWS = [
    (9, -9, MAY_1, MAY_1, True),
    (9, 9, MAY_2, MAY_1, True),
    (None, None, None, None, False),
]


def measure(spark, data: list[tuple]) -> dict[str, tuple]:
    df = checks.with_parent_match(
        spark.createDataFrame(data, SCHEMA), spark.range(3), "id"
    )
    measurements = {
        "rows": checks.at_least_rows(2),
        "not empty": checks.not_empty(),
        "column": checks.has_column(df, "id" if data else "absent"),
        "nulls": checks.no_nulls("id"),
        "floor": checks.within("n", 0),
        "range": checks.within("n", 1, 5),
        "order": checks.ends_after_start("start", "end"),
        "single day": checks.ends_after_start("start", "end", allow_single_day=True),
        "unique": checks.unique("id"),
        "current": checks.single_current_version(df, "id"),
        "foreign key": checks.foreign_key("id"),
        "at most": checks.share_at_most(isnotnull("n"), 50),
        "at least": checks.share_at_least(isnotnull("id"), 95),
        "days": checks.one_row_per_day(MAY_1, MAY_2),
        "total": checks.positive_total("n"),
    }
    results = run_checks(
        df, "gold", "t", [Check(n, "", m) for n, m in measurements.items()]
    )
    return {
        row[0]: row[1:] for row in rows(results, "check_name", "status", "actual_value")
    }


def test_valid_rows_pass_every_check(spark):
    results = measure(spark, VALID_ROWS)
    assert {status for status, _ in results.values()} == {"PASS"}
    assert [results[n][1] for n in ("at most", "at least", "total")] == [
        "50.0",
        "100.0",
        "1.00",
    ]


def test_invalid_rows_report_every_failed_check(spark):
    failed = {
        n: value
        for n, (status, value) in measure(spark, INVALID_ROWS).items()
        if status == "FATAL"
    }
    assert failed == {
        "nulls": "1",
        "floor": "1",
        "range": "2",
        "order": "2",
        "single day": "1",
        "unique": "1",
        "current": "1",
        "foreign key": "2",
        "at most": "66.67",
        "at least": "66.67",
        "days": "3",
        "total": "0",
    }


def test_empty_table_fails_count_and_percentage_checks(spark):
    failed = {
        n: value
        for n, (status, value) in measure(spark, []).items()
        if status == "FATAL"
    }
    assert failed == {
        "rows": "0",
        "not empty": "0",
        "column": "MISSING",
        "at most": None,
        "at least": None,
        "days": "0",
        "total": "0",
    }


def test_quality_gate_allows_warnings_and_raises_on_fatal_checks(spark):
    def run_failing_check(severity: str):
        check = Check("size", "", checks.at_least_rows(5), severity=severity)
        return run_checks(spark.range(3), "bronze", "ports", [check])

    require_no_fatal(run_failing_check("WARNING"))
    with pytest.raises(
        QualityGateError, match="bronze.ports size: expected >= 5, found 3"
    ):
        require_no_fatal(run_failing_check("FATAL"))


def test_quality_gate_error_lists_all_fatal_checks(spark):
    failed = run_checks(
        spark.range(0), "gold", "t", [Check("rows", "", checks.not_empty())]
    )
    many_failures = failed.withColumn("check_name", explode(sequence(lit(1), lit(500))))
    with pytest.raises(QualityGateError) as exc_info:
        require_no_fatal(many_failures)
    assert str(exc_info.value).count("found 0") == 500


def test_audit_flags_missing_and_stale_extracts(spark, tmp_path):
    fresh = {"_extracted_at": "2024-12-01T00:00:00Z"}
    change = {"source_file": "ports_changes.csv", **fresh}
    extract_dir = write_extracts(
        tmp_path, accounts=[fresh], ports=[{}, change], users=[{}, {}]
    )
    result = profiling.source_file_audit(spark, extract_dir)
    audit = rows(result, "entity", "kind", "row_count", "status")
    assert len(audit) == 12
    assert [
        row for row in audit if row[0] in ("accounts", "cases", "ports", "users")
    ] == [
        ("accounts", "changes", 0, "MISSING"),
        ("accounts", "full", 1, "OK"),
        ("cases", "full", 0, "MISSING"),
        ("ports", "changes", 1, "OK"),
        ("ports", "full", 1, "OK"),
        ("users", "full", 2, "STALE"),
    ]


def test_booking_dates_outside_calendar_range_are_reported(spark, tmp_path):
    times = [
        "2023-12-31T23:59:59Z",
        "2024-01-01T00:00:00Z",
        "2023-12-31T00:00:00Z",
        "soon",
        None,
    ]
    extract_dir = write_extracts(
        tmp_path / "source", bookings=[{"booking_date": t} for t in times]
    )
    assert gold.dim_date(spark, extract_dir, str(tmp_path), 2024, 2024).count() == 366
    findings = Warehouse(spark, str(tmp_path)).read("findings.days_outside_calendar")
    assert rows(findings) == [(None, 2), (date(2023, 12, 31), 2)]


def test_minimum_row_counts_can_be_overridden(spark, awkward_dir):
    results = quality.quality_checks_bronze(spark, awkward_dir, {"users": 12})
    users_check = results.filter(
        "table_name = 'users' AND check_name = 'minimum_row_count'"
    )
    assert rows(users_check, "status", "expected_value") == [("PASS", ">= 12")]


def test_suite_logs_results_before_raising_on_fatal(spark, awkward_dir, tmp_path):
    with pytest.raises(QualityGateError, match="booking_id_unique"):
        quality.quality_suite_run(spark, awkward_dir, str(tmp_path), stop_on_fatal=True)
    logged = Warehouse(spark, str(tmp_path)).read(QUALITY_LOG)
    assert logged.columns == QUALITY_LOG_COLUMNS
    assert rows(logged.groupBy("run_id", "run_timestamp").count(), "count") == [(42,)]


def test_quality_failures_filters_by_run_id(spark, awkward_dir):
    assert rows(quality.quality_failures(spark, awkward_dir, "20240101_010000"))
    assert not rows(quality.quality_failures(spark, awkward_dir, "no such run"))


def test_quality_log_is_append_only(spark, awkward_dir, tmp_path):
    row_count = quality.quality_log_append(spark, awkward_dir, str(tmp_path)).count()
    files_before = list_data_files(tmp_path)
    run_time = datetime(2025, 1, 2, tzinfo=UTC)
    assert (
        quality.quality_log_append(spark, awkward_dir, str(tmp_path), run_time).count()
        == row_count + 21
    )
    assert files_before < list_data_files(tmp_path)


def test_fatal_month_is_quarantined_without_overwriting_published_data(spark, tmp_path):
    published_path = str(tmp_path / "published")
    quarantine_path = str(tmp_path / "held")

    def publish(*teu_counts: int) -> list[tuple]:
        records = [
            {
                "booking_id": str(n),
                "booking_date": f"2024-0{n}-01T00:00:00Z",
                "teu_count": teu,
            }
            for n, teu in enumerate(teu_counts, start=1)
        ]
        bookings = clean_bookings(raw(spark, "bookings", *records))
        report = publish_months(
            bookings,
            clean_accounts(raw(spark, "accounts")),
            published_path,
            quarantine_path,
        )
        return rows(report, "booking_month", "status", "published_rows", "held_rows")

    assert publish(5, 6) == [(1, "WARNING", 1, 0), (2, "WARNING", 1, 0)]
    assert publish(0, 7) == [(1, "FATAL", 0, 1), (2, "WARNING", 1, 0)]
    assert rows(read_table(spark, published_path), "booking_id", "teu_count") == [
        ("1", 5),
        ("2", 7),
    ]
    assert rows(read_table(spark, quarantine_path), "booking_id", "hold_reason") == [
        ("1", "month has bookings of zero TEU")
    ]


def test_week_labels_combine_calendar_year_and_iso_week(spark):
    days = dim_date(spark).filter("date_sk IN (20210101, 20241230)")
    assert rows(days, "week_label", "day_of_week") == [("2021-W53", 5), ("2024-W01", 1)]
