"""Cleaning rules that correct or null out a single value. Nulls are preserved unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    trim,
    try_subtract,
    upper,
    when,
)


def parse_flag(text: Column) -> Column:
    """Parse ``TRUE`` (case-insensitive, untrimmed) as true, and null or anything else as false."""
    return upper(text).eqNullSafe("TRUE")


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces. Tabs are preserved."""
    return trim(text)


def lower_cased(text: Column) -> Column:
    """Trim and convert to lowercase."""
    return lower(trim(text))


def upper_cased(text: Column) -> Column:
    """Trim and convert to uppercase."""
    return upper(trim(text))


def title_cased(text: Column) -> Column:
    """Trim and convert to title case, treating only spaces as word separators."""
    return initcap(trim(text))


def fill_category(text: Column, default: str) -> Column:
    """Title-case and fill nulls with ``default``. Blank strings become empty, not the default."""
    return coalesce(title_cased(text), lit(default))


def null_if_not_positive(number: Column) -> Column:
    """Replace zero and negative values with null."""
    return when(number > 0, number)


def null_if_negative(number: Column) -> Column:
    """Replace negative values with null."""
    return when(number >= 0, number)


def null_if_outside(number: Column, low: int, high: int) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return when(number.between(low, high), number)


def floor_at_zero(number: Column) -> Column:
    """Clamp negative values to zero."""
    return when(number < 0, 0).otherwise(number)


def repair_sign(number: Column) -> Column:
    """Return the absolute value, or null for the minimum integer, which would overflow."""
    return when(number < 0, try_subtract(lit(0), number)).otherwise(number)


def null_if_not_after(end: Column, start: Column) -> Column:
    """Null out ``end`` if it is on or before ``start``. A null ``start`` leaves it unchanged."""
    return when(~flag_not_after(end, start), end)


def flag_not_after(end: Column, start: Column) -> Column:
    """Return whether ``end`` is on or before ``start``, or false if either is null."""
    return is_true(end <= start)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))
