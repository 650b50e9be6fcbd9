"""Sums and percentages that handle nulls and empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide

MONEY_TYPE = "decimal(22,2)"


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(column))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts (0 if none), cast to ``MONEY_TYPE`` so re-aggregating doesn't widen the type."""
    return total(amount).cast(MONEY_TYPE)


def percent(part: Column, whole: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half to even; null if ``whole`` is 0.

    Uses decimal division because floating-point error could round an exact tie either way.
    """
    percentage = try_divide(
        part.cast("decimal(19,0)") * 100, whole.cast("decimal(19,0)")
    )
    return bround(percentage, decimals).cast(f"decimal({3 + decimals},{decimals})")
