"""Graph analysis jobs for port and account networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import read_cleaned
from tidewharf.reports import accounts, network


def port_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank ports by centrality in the graph of booked cargo flows."""
    return network.port_network_rank(*read_cleaned(spark, source_dir, "bookings"))


def fastest_port_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute all-pairs shortest planned transit times over booked lanes, allowing transfers."""
    return network.fastest_port_routes(*read_cleaned(spark, source_dir, "bookings"))


def linked_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared contact email addresses."""
    return accounts.linked_account_groups(
        *read_cleaned(spark, source_dir, "accounts", "contacts")
    )
