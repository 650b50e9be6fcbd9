"""Reports on voyages, ports and customer service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import (
    FIRST_BUSINESS_DATE,
    LAST_BUSINESS_DATE,
    REPORTING_DATE,
    read_cleaned,
)
from tidewharf.model.dimensions import dim_user
from tidewharf.reports import operations, service, tracks


def trade_lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report volume, revenue, transit time and on-time rate by port pair and year."""
    return operations.trade_lane_performance(
        *read_cleaned(spark, source_dir, "bookings", "ports")
    )


def operator_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrival delays by vessel operator and size class as of the booking date."""
    return operations.operator_punctuality(
        *read_cleaned(spark, source_dir, "bookings", "vessels")
    )


def port_delay_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report port congestion as daily and rolling seven-day delay metrics."""
    return operations.port_delay_rolling(
        *read_cleaned(spark, source_dir, "cargo_events")
    )


def booking_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per booking with milestones, hours at sea and destination dwell time."""
    return operations.booking_milestones(
        *read_cleaned(spark, source_dir, "bookings", "cargo_events")
    )


def vessel_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each vessel's monthly peak planned load with its capacity on the peak date."""
    return operations.vessel_peak_load(
        *read_cleaned(spark, source_dir, "bookings", "vessels")
    )


def vessel_track_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly distance per vessel from reported positions and count implausible jumps."""
    return tracks.vessel_track_distance(
        *read_cleaned(spark, source_dir, "cargo_events")
    )


def case_sla_report(
    spark: SparkSession, source_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Report SLA breaches and overdue cases by priority and account tier at case creation."""
    return service.case_sla_report(
        *read_cleaned(spark, source_dir, "cases", "accounts"), today
    )


def open_case_backlog(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_BUSINESS_DATE,
    last_day: date = LAST_BUSINESS_DATE,
) -> DataFrame:
    """Report the daily backlog of open service cases by priority."""
    return service.open_case_backlog(
        *read_cleaned(spark, source_dir, "cases"), first_day, last_day
    )


def owner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each employee's booked revenue, case metrics and revenue rank in their department."""
    users, bookings, cases = read_cleaned(
        spark, source_dir, "users", "bookings", "cases"
    )
    return service.owner_scorecard(dim_user(users), bookings, cases)
