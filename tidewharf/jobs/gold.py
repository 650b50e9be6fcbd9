"""Jobs that publish the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import (
    REPORTING_DATE,
    build_table,
    build_tables,
    open_source,
    resolve_output_dir,
)
from tidewharf.model.dimensions import CALENDAR_END, CALENDAR_START
from tidewharf.plans.catalog import AUDIT_COLUMNS, DIMENSIONS, FACTS
from tidewharf.plans.run import Run, Settings
from tidewharf.plans.summaries import summarise_dimensions, summarise_facts
from tidewharf.plans.warehouse import PartialBuild, Warehouse
from tidewharf.quality.integrity import report_days_outside_calendar, report_duplicates
from tidewharf.reports import calendar


def gold_dimensions_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild the six dimension tables and return their row and key counts."""
    build = build_tables(spark, source_dir, warehouse_dir, DIMENSIONS, today=today)
    return summarise_dimensions(build)


def dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = CALENDAR_START.year,
    last_year: int = CALENDAR_END.year,
) -> DataFrame:
    """Publish the date dimension and check that it covers all booking dates.

    Missing dates are written to ``findings/days_outside_calendar``.
    """
    run = Run(settings=Settings(first_year=first_year, last_year=last_year))
    warehouse = Warehouse(spark, resolve_output_dir(spark, warehouse_dir), run)
    warehouse.rebuild("gold.dim_date")
    report_days_outside_calendar(
        warehouse, open_source(spark, source_dir).read("silver.bookings")
    )
    return warehouse.read("gold.dim_date")


def dim_account(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every account version with its revenue band and display label."""
    return build_table(spark, source_dir, warehouse_dir, "gold.dim_account")


def dim_vessel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Publish every vessel version with its size class, age and age band."""
    return build_table(spark, source_dir, warehouse_dir, "gold.dim_vessel", today)


def dim_port(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every port version with its capacity band and display label."""
    return build_table(spark, source_dir, warehouse_dir, "gold.dim_port")


def dim_contract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Publish freight contracts with their duration, tier rank and active flag."""
    return build_table(spark, source_dir, warehouse_dir, "gold.dim_contract", today)


def dim_user(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the user dimension with each employee's full name."""
    return build_table(spark, source_dir, warehouse_dir, "gold.dim_user")


def gold_facts_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the three fact tables and profile grain, key resolution, delays and SLA breaches."""
    return summarise_facts(_build_facts(spark, source_dir, warehouse_dir, *FACTS))


def fact_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish bookings joined to account, vessel and port versions as of the booking date.

    Duplicate booking IDs are written to ``findings/repeated_bookings``.
    """
    build = _build_facts(spark, source_dir, warehouse_dir, "gold.fact_bookings")
    fact_df = build.read("gold.fact_bookings")
    report_duplicates(build.warehouse, "repeated_bookings", fact_df, "booking_id")
    return fact_df.drop(*AUDIT_COLUMNS)


def fact_cargo_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish tracking events joined to vessel and port versions as of the event date."""
    return _build_fact(spark, source_dir, warehouse_dir, "gold.fact_cargo_events")


def fact_cases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish service cases with the account version at creation and an SLA breach flag."""
    return _build_fact(spark, source_dir, warehouse_dir, "gold.fact_cases")


def _build_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *facts: str
) -> PartialBuild:
    """Build the facts after their dimensions, so every foreign key references a persisted row."""
    dimensions = [
        dim for dim in DIMENSIONS if any(dim in FACTS[fact].inputs for fact in facts)
    ]
    return build_tables(spark, source_dir, warehouse_dir, dimensions, facts)


def _build_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, fact: str
) -> DataFrame:
    return (
        _build_facts(spark, source_dir, warehouse_dir, fact)
        .read(fact)
        .drop(*AUDIT_COLUMNS)
    )


def bookings_in_date_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 3),
) -> DataFrame:
    """Write bookings partitioned by month, then read a date range using partition pruning."""
    source = build_tables(spark, source_dir, warehouse_dir, ["silver.bookings"])
    bookings = source.read("silver.bookings")
    dates = source.read("gold.dim_date")
    return calendar.bookings_between(bookings, dates, first_day, last_day)


def daily_booking_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full date dimension with daily booking count, volume and revenue."""
    source = open_source(spark, source_dir)
    return calendar.daily_bookings(
        source.read("silver.bookings"), source.read("gold.dim_date")
    )
