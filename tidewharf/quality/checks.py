"""Declarative data quality checks. All checks on a table run in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tidewharf.functions.measures import sum_money, percent
from tidewharf.operators.keys import find_duplicate_keys

PASS, WARNING, FATAL = "PASS", "WARNING", "FATAL"


@dataclass(frozen=True)
class Measurement:
    """Aggregate expressions for a metric and its pass condition, and the expected value as text."""

    actual: Column
    passed: Column
    expected: str


@dataclass(frozen=True)
class Check:
    """A named measurement. A failed check reports its severity as its status."""

    name: str
    description: str
    measurement: Measurement
    unit: str = ""
    severity: str = FATAL


class QualityGateError(RuntimeError):
    """A fatal check failed, so the data must not be used."""


def run_checks(
    df: DataFrame, layer: str, table_name: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one result row per check. Every check is evaluated, and failures do not raise."""
    results = array(*(_build_check_result(check) for check in checks))
    return df.agg(results.alias("results")).select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        inline("results"),
    )


def _build_check_result(check: Check) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.description).alias("description"),
        lit(check.severity).alias("severity"),
        when(check.measurement.passed, PASS).otherwise(check.severity).alias("status"),
        check.measurement.actual.cast("string").alias("actual_value"),
        lit(check.measurement.expected).alias("expected_value"),
        lit(check.unit).alias("unit"),
    )


def require_no_fatal(results: DataFrame) -> None:
    """Raise if any result is FATAL, listing every such check with expected and actual values."""
    fatal = results.filter(col("status") == FATAL).orderBy(
        "layer", "table_name", "check_name"
    )
    messages = [
        f"{row.layer}.{row.table_name} {row.check_name}: "
        f"expected {row.expected_value}, found {row.actual_value}"
        for row in fatal.collect()
    ]
    if messages:
        raise QualityGateError("; ".join(messages))


def at_least_rows(min_rows: int) -> Measurement:
    """Expect the table to have at least ``min_rows`` rows."""
    return Measurement(F.count("*"), F.count("*") >= min_rows, f">= {min_rows}")


def not_empty() -> Measurement:
    """Expect the table to have at least one row."""
    return Measurement(F.count("*"), F.count("*") > 0, "> 0")


def has_column(df: DataFrame, name: str) -> Measurement:
    """Expect the table's schema to contain the column."""
    is_present = name in df.columns
    return Measurement(
        lit("present" if is_present else "MISSING"), lit(is_present), "present"
    )


def no_rows_where(violation: Column) -> Measurement:
    """Expect no rows to match ``violation``. Rows where it evaluates to null pass."""
    return _expect_zero(count_if(violation))


def no_nulls(column: str) -> Measurement:
    """Expect the column to contain no nulls."""
    return no_rows_where(isnull(column))


def within(column: str, low: int, high: int | None = None) -> Measurement:
    """Expect all non-null values to fall within an inclusive range."""
    value = col(column)
    return no_rows_where(value < low if high is None else ~value.between(low, high))


def ends_after_start(
    start: str, end: str, *, allow_single_day: bool = False
) -> Measurement:
    """No period ends before it starts, nor on its first day unless that is allowed."""
    days = datediff(end, start)
    return no_rows_where(days < 0 if allow_single_day else days <= 0)


def unique(column: str) -> Measurement:
    """Expect unique values. Measures the excess rows, treating null as one distinct value."""
    distinct_count = count_distinct(column) + (count_if(isnull(column)) > 0).cast("int")
    return _expect_zero(F.count("*") - distinct_count)


def single_current_version(history: DataFrame, key: str) -> Measurement:
    """Expect at most one current version per key. Measures the number of keys with more."""
    return _expect_zero(
        _row_count(find_duplicate_keys(history.filter("is_current"), key))
    )


def with_parent_match(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Left join the parent's distinct keys for :func:`foreign_key`, preserving the row count."""
    parent_keys = parent.select(col(key).alias(f"_known_{key}")).distinct()
    return child.join(parent_keys, col(key) == col(f"_known_{key}"), "left")


def foreign_key(key: str) -> Measurement:
    """Expect every key to exist in the parent. Measures distinct orphan keys, including null."""
    return _expect_zero(count_distinct(when(isnull(f"_known_{key}"), struct(key))))


def share_at_most(condition: Column, max_pct: int) -> Measurement:
    """Expect at most ``max_pct`` percent of rows to match the condition. An empty table fails."""
    actual_pct = percent(count_if(condition), F.count("*"), 2)
    return Measurement(
        _format_percent(actual_pct), actual_pct <= max_pct, f"<= {max_pct}"
    )


def share_at_least(condition: Column, min_pct: int) -> Measurement:
    """Expect at least ``min_pct`` percent of rows to match the condition. An empty table fails."""
    actual_pct = percent(count_if(condition), F.count("*"), 2)
    return Measurement(
        _format_percent(actual_pct), actual_pct >= min_pct, f">= {min_pct}"
    )


def one_row_per_day(start: date, end: date) -> Measurement:
    """Expect the row count to equal the number of days in the inclusive date range."""
    expected_rows = (end - start).days + 1
    return Measurement(F.count("*"), F.count("*") == expected_rows, str(expected_rows))


def positive_total(column: str) -> Measurement:
    """Expect the sum of a monetary column to be greater than zero."""
    amount = sum_money(column)
    return Measurement(
        when(amount == 0, "0").otherwise(amount.cast("string")), amount > 0, "> 0"
    )


def _expect_zero(count: Column) -> Measurement:
    return Measurement(count, count == 0, "0")


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _format_percent(pct: Column) -> Column:
    """Format a two-decimal percentage, dropping one trailing zero: 94.25, 94.5, 100.0."""
    return regexp_replace(pct.cast("string"), "0$", "")
