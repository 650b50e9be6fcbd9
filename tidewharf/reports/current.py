"""Report inputs, deduplicated to the latest exported record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tidewharf.functions.measures import sum_money, total
from tidewharf.operators.latest import get_latest_rows

CANCELLED = "Cancelled"


def is_active_booking() -> Column:
    """Return a filter for bookings that are not cancelled. It also excludes null statuses."""
    return col("booking_status") != CANCELLED


def active_bookings(bookings: DataFrame) -> DataFrame:
    """Return the latest record for each booking, unless its status is cancelled or null."""
    return get_latest_rows(bookings, "booking_id").filter(is_active_booking())


def current_events(events: DataFrame) -> DataFrame:
    """Return the latest record for each tracking event."""
    return get_latest_rows(events, "event_id")


def current_cases(cases: DataFrame) -> DataFrame:
    """Return the latest record for each service case."""
    return get_latest_rows(cases, "case_id")


def booking_totals() -> list[Column]:
    """Return the ``bookings``, ``total_teu`` and ``total_revenue`` aggregates, defaulting to 0."""
    return [
        count("*").alias("bookings"),
        total("teu_count").alias("total_teu"),
        sum_money("total_revenue_usd").alias("total_revenue"),
    ]
