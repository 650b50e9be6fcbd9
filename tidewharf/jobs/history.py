"""Jobs that build and query SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tidewharf.jobs.inputs import build_tables, read_cleaned, open_source
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.history import (
    build_history,
    build_compact_history,
    snapshot_as_of,
    get_versions_for_keys,
)
from tidewharf.plans.bronze import read_bronze_with_extract_name
from tidewharf.plans.catalog import AUDIT_COLUMNS, HISTORY, history_table
from tidewharf.plans.summaries import summarise_histories
from tidewharf.quality.integrity import verify_history
from tidewharf.reports import accounts
from tidewharf.session import cut_lineage
from tidewharf.sources.extracts import is_full_row

SNAPSHOT_DATE = date(2023, 10, 1)


def scd2_build_all(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the account, vessel and port SCD2 tables and return their row and entity counts."""
    return summarise_histories(build_tables(spark, source_dir, warehouse_dir, HISTORY))


def scd2_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver ``dim_accounts`` with one SCD2 version per exported account state."""
    return _rebuild_history(spark, source_dir, warehouse_dir, "accounts")


def scd2_vessels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver ``dim_vessels``, tracking flag country, operator and active status."""
    return _rebuild_history(spark, source_dir, warehouse_dir, "vessels")


def scd2_ports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver ``dim_ports``, tracking port type, capacity and active status."""
    return _rebuild_history(spark, source_dir, warehouse_dir, "ports")


def _rebuild_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, entity: str
) -> DataFrame:
    build = build_tables(spark, source_dir, warehouse_dir, [history_table(entity)])
    verify_history(build.warehouse, entity)
    return build.read(history_table(entity)).drop(*AUDIT_COLUMNS)


def scd2_accounts_changes_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an account history versioned only on tier, region, country or active status changes."""
    (accounts_df,) = read_cleaned(spark, source_dir, "accounts")
    return build_compact_history(
        accounts_df, ACCOUNTS, ["account_name", "industry", "annual_revenue_usd"]
    )


def accounts_as_of(
    spark: SparkSession, source_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each account's tier and region as of the given date."""
    history = open_source(spark, source_dir).read(history_table("accounts"))
    return snapshot_as_of(history, day).select(
        "account_id",
        "account_tier",
        "region",
        "valid_from",
        "valid_to",
        "is_current",
        "version_number",
    )


def changed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts that have multiple versions with the same account name."""
    return accounts.changed_accounts(*read_cleaned(spark, source_dir, "accounts"))


def first_changed_account_history(
    spark: SparkSession, source_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Spot-check the first changed account's history, flagging the version valid on ``day``."""
    return accounts.first_changed_account_history(
        *read_cleaned(spark, source_dir, "accounts"), day
    )


def account_versions_lookup(
    spark: SparkSession, source_dir: str, account_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return all versions of the given accounts, defaulting to those in incremental extracts."""
    (accounts_df,) = read_cleaned(spark, source_dir, "accounts")
    if account_ids is None:
        changes_df = read_bronze_with_extract_name(
            open_source(spark, source_dir), "accounts"
        ).filter(~is_full_row())
        accounts_df = get_versions_for_keys(
            accounts_df, cut_lineage(changes_df.select("account_id").distinct())
        )
    else:
        accounts_df = accounts_df.filter(col("account_id").isin(*account_ids))
    return (
        build_history(accounts_df, ACCOUNTS)
        .select(
            "account_id",
            "version_number",
            "account_name",
            *ACCOUNTS.tracked,
            "valid_from",
            "valid_to",
            "is_current",
            "row_hash",
        )
        .orderBy(desc("account_id"), "version_number")
    )


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report account tier transitions per year, with the average days in the previous tier."""
    return accounts.tier_transitions(*read_cleaned(spark, source_dir, "accounts"))
