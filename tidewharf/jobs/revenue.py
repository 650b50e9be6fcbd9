"""Revenue and customer reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import read_cleaned, open_source
from tidewharf.reports import accounts, revenue


def revenue_by_tier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly revenue, volume and delay by account tier as of the booking date."""
    return revenue.revenue_by_tier_month(
        *read_cleaned(spark, source_dir, "bookings", "accounts")
    )


def revenue_from_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the monthly tier report by joining the gold fact table to its dimensions."""
    source = open_source(spark, source_dir)
    gold_tables = map(
        source.read, ["gold.fact_bookings", "gold.dim_account", "gold.dim_date"]
    )
    return revenue.revenue_from_star(*gold_tables)


def revenue_backdated_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly revenue by tier, backdating account history to cover earlier bookings."""
    return revenue.revenue_backdated_history(
        *read_cleaned(spark, source_dir, "bookings", "accounts")
    )


def revenue_then_and_now_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare booking-time and current tiers to show revenue that current tiers misattribute."""
    return revenue.revenue_then_and_now_tier(
        *read_cleaned(spark, source_dir, "bookings", "accounts")
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue, volume and customer counts by year, booking-time region and cargo type."""
    return revenue.revenue_rollup(
        *read_cleaned(spark, source_dir, "bookings", "accounts")
    )


def top_accounts_by_region(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by revenue for each region and year, with their revenue share."""
    return revenue.top_accounts_by_region(
        *read_cleaned(spark, source_dir, "bookings", "accounts"), top_n
    )


def contract_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare booked and committed volume per freight contract and count out-of-term bookings."""
    return accounts.contract_utilization(
        *read_cleaned(spark, source_dir, "contracts", "bookings")
    )


def account_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise bookings, tracking delays and service cases for each account."""
    tables = read_cleaned(
        spark, source_dir, "accounts", "bookings", "cargo_events", "cases"
    )
    return accounts.account_scorecard(*tables)
