"""Strict date and timestamp parsing, and date dimension keys.

These expressions are independent of the session's time zone, ANSI mode and parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    pmod,
    unix_seconds,
    when,
    year,
)

# The only accepted formats: yyyy-MM-dd and yyyy-MM-ddTHH:mm:ssZ.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ssZ`` string as a timestamp, returning null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a UTC ``yyyy-MM-ddTHH:mm:ssZ`` string."""
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_parts = (
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds / 60) % 60,
        seconds % 60,
    )
    return concat(
        to_utc_date(timestamp).cast("string"),
        format_string("T%02d:%02d:%02dZ", *time_parts),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional hours from ``start`` to ``end``."""
    return (unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_HOUR


def date_key(day: Column) -> Column:
    """Return the date dimension key as a ``yyyyMMdd`` integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_label(day: Column) -> Column:
    """Format a date as a month label such as ``Jan 2024``."""
    return date_format(day, "MMM yyyy")
