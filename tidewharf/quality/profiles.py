"""Data profiles of bookings before and after cleaning, each computed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, least, lit, month, year

from tidewharf.functions.dates import parse_timestamp, to_utc_date
from tidewharf.functions.measures import sum_money, percent, total
from tidewharf.model.cleaning import UNKNOWN_CARGO


def profile_raw_bookings(raw: DataFrame) -> DataFrame:
    """Return a one-row profile of the extract's known data quality issues."""
    row_count = count("*")
    null_cargo_count = count_if(isnull("cargo_type"))
    negative_teu_count = count_if(col("teu_count") < 0)
    null_departure_count = count_if(isnull("actual_departure"))
    return raw.agg(
        row_count.alias("total_rows"),
        null_cargo_count.alias("null_cargo_type"),
        percent(null_cargo_count, row_count, 1).alias("null_cargo_pct"),
        negative_teu_count.alias("negative_teu"),
        percent(negative_teu_count, row_count, 1).alias("negative_teu_pct"),
        null_departure_count.alias("null_actual_departure"),
        percent(null_departure_count, row_count, 1).alias("null_actual_departure_pct"),
        count_if(isnull("booking_id")).alias("null_booking_id"),
    )


def profile_clean_bookings(bookings: DataFrame) -> DataFrame:
    """Return one row counting the bookings that cleaning filled, corrected or flagged."""
    return bookings.agg(
        count("*").alias("total_rows"),
        count_if(col("cargo_type") == UNKNOWN_CARGO).alias("unknown_cargo"),
        count_if("teu_count_is_corrected").alias("teu_corrected"),
        count_if("has_invalid_dates").alias("invalid_dates"),
    )


def reconcile_layers(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compare monthly row counts, TEU and revenue between raw and cleaned bookings.

    Each side's totals are computed independently, which exposes dropped or duplicated rows.
    """
    booking_date = to_utc_date(parse_timestamp(col("booking_date")))
    raw_measures = raw.select(
        year(booking_date).alias("booking_year"),
        month(booking_date).alias("booking_month"),
        lit(True).alias("is_raw"),
        col("teu_count").alias("raw_teu"),
        col("total_revenue_usd").alias("raw_revenue"),
    )
    cleaned_measures = cleaned.select(
        "booking_year",
        "booking_month",
        lit(False).alias("is_raw"),
        "teu_count",
        "total_revenue_usd",
    )
    return (
        raw_measures.unionByName(cleaned_measures, allowMissingColumns=True)
        .groupBy("booking_year", "booking_month")
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("gold_rows"),
            total("raw_teu").alias("raw_teu"),
            total("teu_count").alias("gold_teu"),
            count_if(col("raw_teu") < 0).alias("sign_repairs"),
            sum_money("raw_revenue").alias("raw_revenue"),
            sum_money(least("raw_revenue", lit(0))).alias("revenue_removed"),
            sum_money("total_revenue_usd").alias("gold_revenue"),
        )
    )
