"""Jobs that profile data quality issues in the extracts and measure the impact of cleaning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.jobs.inputs import (
    REPORTING_DATE,
    read_cleaned,
    open_source,
    resolve_output_dir,
)
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.plans.summaries import summarise_table_sizes
from tidewharf.quality import audits, integrity, profiles
from tidewharf.sources import csv_lines
from tidewharf.sources.extracts import read_booking_lines
from tidewharf.sources.schemas import ENTITIES
from tidewharf.sources.tables import read_table, write_table


def landing_parse_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse agents' booking files with the declared schema, retaining malformed records."""
    return csv_lines.parse_lines(read_booking_lines(spark, source_dir), "bookings")


def landing_file_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count malformed records per booking file and write them to ``quarantine/``."""
    lines = read_booking_lines(spark, source_dir)
    quarantine_path = (
        f"{resolve_output_dir(spark, warehouse_dir)}/quarantine/booking_lines"
    )
    write_table(csv_lines.find_rejected_lines(lines, "bookings"), quarantine_path)
    return csv_lines.audit_files(lines, read_table(spark, quarantine_path), "bookings")


def profile_raw_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile known data quality issues in bookings before cleaning."""
    return profiles.profile_raw_bookings(
        open_source(spark, source_dir).read("bronze.bookings")
    )


def profile_clean_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bookings with values imputed, corrected or flagged during cleaning."""
    return profiles.profile_clean_bookings(*read_cleaned(spark, source_dir, "bookings"))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly booking volume and revenue between the bronze and silver layers."""
    source = open_source(spark, source_dir)
    return profiles.reconcile_layers(
        source.read("bronze.bookings"), source.read("silver.bookings")
    )


def key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare row and key counts per entity, separating exact duplicates from new versions."""
    return integrity.key_cardinality(open_source(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate fact IDs, and dimension IDs with multiple current versions."""
    return integrity.duplicate_keys(open_source(spark, source_dir))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List foreign keys in bookings, events and cases that have no matching parent record."""
    return integrity.orphan_keys(open_source(spark, source_dir))


def unresolved_key_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why fact rows match no dimension version in each point-in-time lookup."""
    return integrity.diagnose_unresolved_keys(open_source(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows per table in every layer to reveal any row loss or fan-out between steps."""
    return summarise_table_sizes(open_source(spark, source_dir))


def source_file_audit(
    spark: SparkSession,
    source_dir: str,
    today: date = REPORTING_DATE,
    stale_after_days: int = 31,
) -> DataFrame:
    """List the source extracts for each bronze table and flag those that are missing or stale."""
    return audits.audit_source_files(
        open_source(spark, source_dir, today), stale_after_days
    )


def cleaning_rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values that cleaning rejects, imputes or modifies per column, to prioritise fixes."""
    source = open_source(spark, source_dir)
    return union_all(
        with_label_columns(audits.audit_rule_impact(source, e), entity=e)
        for e in ENTITIES
    )


def export_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the lag from business date to export for bookings, events and cases, by month."""
    return audits.audit_export_lag(open_source(spark, source_dir))


def history_version_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinguish SCD2 versions created by actual changes from redundant versions."""
    return audits.audit_version_changes(open_source(spark, source_dir))
