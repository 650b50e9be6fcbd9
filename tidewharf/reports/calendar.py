"""Booking reports that join to the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewharf.functions.dates import date_key
from tidewharf.model.cleaning import booking_day
from tidewharf.reports.current import booking_totals, active_bookings


def bookings_between(
    bookings: DataFrame, dim_date: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return booking rows in an inclusive date range, using partition pruning on the month."""
    month_index = col("booking_year") * 12 + col("booking_month")
    start_month, end_month = (
        day.year * 12 + day.month for day in (start_date, end_date)
    )
    dates_in_range = dim_date.filter(col("full_date").between(start_date, end_date))
    return (
        bookings.filter(month_index.between(start_month, end_month))
        .filter(booking_day().between(start_date, end_date))
        .withColumn("date_sk", date_key(booking_day()))
        .join(dates_in_range, "date_sk", "left")
        .select(
            "booking_id",
            "account_id",
            "booking_date",
            "booking_status",
            "teu_count",
            "total_revenue_usd",
            "date_sk",
            "day_name",
            "week_label",
        )
    )


def daily_bookings(bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return every ``dim_date`` row with its active booking totals, or 0 if there are none."""
    daily_totals = (
        active_bookings(bookings)
        .groupBy(date_key(booking_day()).alias("date_sk"))
        .agg(*booking_totals())
    )
    return dim_date.join(daily_totals, "date_sk", "left").fillna(
        0, daily_totals.columns[1:]
    )
