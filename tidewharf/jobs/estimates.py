"""Approximate aggregation jobs that trade a small, bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import read_cleaned, open_source, resolve_output_dir
from tidewharf.plans.catalog import bronze_table
from tidewharf.reports import estimates
from tidewharf.sources.tables import read_table, write_table


def approx_port_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct bookings by port and month, with totals, from stored mergeable sketches."""
    path = f"{resolve_output_dir(spark, warehouse_dir)}/summaries/port_month_bookings"
    write_table(
        estimates.port_month_sketches(*read_cleaned(spark, source_dir, "cargo_events")),
        path,
    )
    return estimates.port_booking_estimates(read_table(spark, path))


def approx_rate_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate benchmark freight rate percentiles by origin port and cargo type."""
    return estimates.rate_percentiles(*read_cleaned(spark, source_dir, "bookings"))


def approx_hot_keys(
    spark: SparkSession, source_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for a large share of bookings and tracking events."""
    source = open_source(spark, source_dir)
    bronze_dfs = {
        entity: source.read(bronze_table(entity))
        for entity in estimates.SKEW_MONITORED_KEYS
    }
    return estimates.hot_keys(bronze_dfs, min_share)
