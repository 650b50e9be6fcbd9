"""Validate and deduplicate cleaned rows for a deduplicated warehouse build."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tidewharf.functions.labels import first_match
from tidewharf.model.cleaning import booking_day
from tidewharf.model.histories import HISTORIES
from tidewharf.operators.latest import get_latest_rows_low_shuffle
from tidewharf.sources.schemas import id_column

CalendarRange = tuple[date, date]


def rejection_reason(entity: str, calendar: CalendarRange) -> Column:
    """Return the reason a cleaned row is excluded from the star schema, or null if it is valid."""
    reasons = [(isnull(id_column(entity)), "no id")]
    if entity in HISTORIES:
        reasons.append((isnull(HISTORIES[entity].effective), "no effective date"))
    if entity == "bookings":
        reasons += [
            (col("teu_count") == 0, "zero TEU"),
            (isnull("booking_date"), "no valid booking time"),
            (~booking_day().between(*calendar), "booked outside the calendar"),
        ]
    return first_match(reasons, None)


def get_rejected_rows(
    entity: str, cleaned_df: DataFrame, calendar: CalendarRange
) -> DataFrame:
    """Return the distinct rejected rows with their ``rejection_reason``."""
    flagged_df = cleaned_df.withColumn(
        "rejection_reason", rejection_reason(entity, calendar)
    )
    return flagged_df.dropna(subset="rejection_reason").distinct()


def get_valid_rows(
    entity: str, cleaned_df: DataFrame, calendar: CalendarRange
) -> DataFrame:
    """Return the rows that pass validation, including duplicates and earlier versions."""
    return cleaned_df.filter(rejection_reason(entity, calendar).isNull())


def deduplicate_valid_rows(
    entity: str, cleaned_df: DataFrame, calendar: CalendarRange
) -> DataFrame:
    """Keep the last exported valid row per id, or per id and effective date for SCD entities."""
    date_cols = [HISTORIES[entity].effective] if entity in HISTORIES else []
    return get_latest_rows_low_shuffle(
        get_valid_rows(entity, cleaned_df, calendar), id_column(entity), *date_cols
    )
