"""Jobs that run data quality checks, log the results and gate publishing on them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewharf.jobs.inputs import (
    REPORTING_DATE,
    build_tables,
    read_cleaned,
    open_source,
    resolve_output_dir,
)
from tidewharf.plans import catalog
from tidewharf.plans.run import Run
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality import log, suite
from tidewharf.quality.checks import require_no_fatal
from tidewharf.quality.publish import publish_months
from tidewharf.sources import files
from tidewharf.sources.schemas import QUALITY_LOG_COLUMNS

SCHEDULED_START = datetime(2025, 1, 1, 6, tzinfo=UTC)


def quality_suite_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORTING_DATE,
    stop_on_fatal: bool = False,
) -> DataFrame:
    """Run and log all 42 checks on the warehouse and return a summary per layer.

    If the source holds raw extracts, a warehouse is built from them first. With
    ``stop_on_fatal``, a fatal result raises an error after the results are logged.
    """
    warehouse = open_source(spark, source_dir, today)
    if not isinstance(warehouse, Warehouse):
        build = build_tables(
            spark, source_dir, warehouse_dir, *catalog.STAGES, today=today
        )
        warehouse = build.warehouse
    results = suite.run_and_log_checks(warehouse)
    if stop_on_fatal:
        require_no_fatal(results)
    return log.summarise_by_layer(results)


def quality_checks_bronze(
    spark: SparkSession, source_dir: str, minimum_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Check that every extract was ingested, and validate row counts and lineage columns."""
    return suite.check_bronze(open_source(spark, source_dir), minimum_rows).drop(
        "description"
    )


def quality_checks_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check cleaned values, booking ID uniqueness and SCD2 integrity."""
    return suite.check_silver(open_source(spark, source_dir)).drop(
        "description", "unit"
    )


def quality_checks_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check fact table grain, surrogate key resolution, measures and date dimension coverage."""
    return suite.check_gold(open_source(spark, source_dir)).drop("description", "unit")


def quality_log_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    started_at: datetime = SCHEDULED_START,
    triggered_by: str = "scheduler",
) -> DataFrame:
    """Run the bronze checks and append the results to the quality log with ``triggered_by``.

    If the warehouse has no log, it is seeded from the source's log first. Returns the full log.
    """
    source = open_source(spark, source_dir)
    warehouse = Warehouse(
        spark, resolve_output_dir(spark, warehouse_dir), Run(started_at=started_at)
    )
    if not files.exists(spark, warehouse.path(catalog.QUALITY_LOG)):
        warehouse.log(source.read(catalog.QUALITY_LOG))
    results = suite.to_log_rows(suite.check_bronze(source), warehouse.run)
    warehouse.log(results.withColumn("triggered_by", lit(triggered_by)))
    quality_log = warehouse.read(catalog.QUALITY_LOG)
    return quality_log.select(*QUALITY_LOG_COLUMNS, "triggered_by").drop("description")


def quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the results of each logged run, oldest first."""
    return log.summarise_by_run(_read_quality_log(spark, source_dir))


def quality_failures(
    spark: SparkSession, source_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return the failed checks for a logged run, defaulting to the latest run."""
    return log.get_failed_checks(_read_quality_log(spark, source_dir), run_id)


def quality_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute failure counts and streaks per check to identify persistent failures."""
    return log.compute_failure_streaks(_read_quality_log(spark, source_dir))


def gated_month_publish(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish bookings by month, quarantining only the months that fail a fatal check."""
    output_dir = resolve_output_dir(spark, warehouse_dir)
    bookings, accounts = read_cleaned(spark, source_dir, "bookings", "accounts")
    return publish_months(
        bookings,
        accounts,
        f"{output_dir}/published/bookings",
        f"{output_dir}/quarantine/bookings",
    )


def _read_quality_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_source(spark, source_dir).read(catalog.QUALITY_LOG)
