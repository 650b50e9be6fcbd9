"""Queries over check results: status summaries, trends, failed checks and failure streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    substring,
    when,
)

from tidewharf.functions.labels import first_match
from tidewharf.operators.skew import with_running_total
from tidewharf.quality.checks import FATAL, PASS, WARNING

CHECK_KEY_COLUMNS = ("layer", "table_name", "check_name")


def summarise_results(results: DataFrame, *group_columns: str) -> DataFrame:
    """Return counts by status and an overall status, per group or across all results."""
    status = col("status")
    counts = results.groupBy(*group_columns).agg(
        count("*").alias("total_checks"),
        count_if(status == PASS).alias("passed"),
        count_if(status == WARNING).alias("warnings"),
        count_if(status == FATAL).alias("fatals"),
    )
    return counts.withColumn("verdict", _overall_status())


def _overall_status() -> Column:
    status_rules = [
        (col("fatals") > 0, "FATAL FAILURES"),
        (col("warnings") > 0, "WARNINGS PRESENT"),
    ]
    return first_match(status_rules, "CLEAN")


def summarise_by_layer(results: DataFrame) -> DataFrame:
    """Summarise one run per layer, plus an ``all`` rollup. Warnings never block a load."""
    with_rollup = results.withColumn("layer", explode(array("layer", lit("all"))))
    return summarise_results(with_rollup, "layer").withColumn(
        "may_proceed", col("fatals") == 0
    )


def summarise_by_run(log_df: DataFrame) -> DataFrame:
    """Summarise every logged run, oldest first."""
    return summarise_results(log_df, "run_id", "run_timestamp").orderBy(
        "run_timestamp", "run_id"
    )


def get_failed_checks(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return a run's failed checks, fatal ones first. Defaults to the latest run."""
    target_run_id = (
        log_df.agg(F.max("run_id")).scalar() if run_id is None else lit(run_id)
    )
    return (
        log_df.filter((col("run_id") == target_run_id) & (col("status") != PASS))
        .select(
            "severity", *CHECK_KEY_COLUMNS, "actual_value", "expected_value", "unit"
        )
        .orderBy("severity", *CHECK_KEY_COLUMNS)
    )


def compute_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Return each check's failure count and its longest and current streaks of failed runs.

    Uses gaps and islands: failed runs with the same running count of passes form one streak.
    """
    is_failed = col("failed")
    runs = log_df.groupBy(*CHECK_KEY_COLUMNS, "run_id").agg(
        bool_or(col("status") != PASS).alias("failed")
    )
    with_pass_counts = with_running_total(
        runs,
        "passes",
        (~is_failed).cast("long"),
        keys=CHECK_KEY_COLUMNS,
        order="run_id",
        slice_by=substring("run_id", 1, len("yyyyMMdd")),
    )
    streaks = with_pass_counts.groupBy(*CHECK_KEY_COLUMNS, "passes").agg(
        count("*").alias("runs"),
        count_if(is_failed).alias("streak"),
        F.max(when(is_failed, col("run_id"))).alias("last_failed_run"),
    )
    return streaks.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.sum("runs").alias("runs"),
        F.sum("streak").alias("failed_runs"),
        F.max("streak").alias("longest_streak"),
        max_by("streak", "passes").alias("current_streak"),
        F.max("last_failed_run").alias("last_failed_run"),
    )
