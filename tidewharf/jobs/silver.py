"""Jobs that clean extracts, write them to silver tables and return the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import REPORTING_DATE, build_table, build_tables
from tidewharf.plans.catalog import SILVER
from tidewharf.plans.summaries import summarise_cleaning


def silver_clean_all(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Overwrite all nine silver tables and report how many values cleaning nulled in each."""
    return summarise_cleaning(
        build_tables(spark, source_dir, warehouse_dir, SILVER, today=today)
    )


def clean_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``users`` with typed and standardised employee records."""
    return build_table(spark, source_dir, warehouse_dir, "silver.users")


def clean_ports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``ports_all_versions`` with all cleaned versions of each port."""
    return build_table(spark, source_dir, warehouse_dir, "silver.ports_all_versions")


def clean_vessels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Overwrite silver ``vessels_all_versions`` with all cleaned versions of each vessel."""
    return build_table(
        spark, source_dir, warehouse_dir, "silver.vessels_all_versions", today
    )


def clean_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace silver ``accounts_all_versions``, by region, with every cleaned account state."""
    return build_table(spark, source_dir, warehouse_dir, "silver.accounts_all_versions")


def clean_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``contacts``, normalising names and email addresses."""
    return build_table(spark, source_dir, warehouse_dir, "silver.contacts")


def clean_contracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``contracts``, partitioned by status.

    Invalid amounts and end dates are set to null.
    """
    return build_table(spark, source_dir, warehouse_dir, "silver.contracts")


def clean_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``bookings``, partitioned by month.

    Negative TEU counts are corrected and invalid schedule dates are flagged.
    """
    return build_table(spark, source_dir, warehouse_dir, "silver.bookings")


def clean_cargo_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``cargo_events``, partitioned by day.

    Out-of-range coordinates are set to null and negative delays to zero.
    """
    return build_table(spark, source_dir, warehouse_dir, "silver.cargo_events")


def clean_cases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver ``cases``, partitioned by status.

    Invalid resolution times and ratings are set to null.
    """
    return build_table(spark, source_dir, warehouse_dir, "silver.cases")
