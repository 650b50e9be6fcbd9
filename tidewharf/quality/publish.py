"""Write-audit-publish: a monthly bookings partition is published only if no fatal check fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from tidewharf.functions.labels import first_match
from tidewharf.functions.measures import zero_if_null, percent
from tidewharf.model.cleaning import UNKNOWN_CARGO, booking_day
from tidewharf.model.dimensions import CALENDAR_END, CALENDAR_START
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.latest import get_latest_rows
from tidewharf.operators.temporal import VersionLookup
from tidewharf.plans.catalog import BOOKING_MONTH
from tidewharf.quality.checks import FATAL, PASS, WARNING
from tidewharf.quality.suite import MAX_UNKNOWN_CARGO_PERCENT, MIN_RESOLVED_PERCENT
from tidewharf.session import cut_lineage, run_concurrently
from tidewharf.sources.tables import overwrite_partitions, read_table, write_table


def publish_months(
    bookings: DataFrame, accounts: DataFrame, published_path: str, quarantine_path: str
) -> DataFrame:
    """Publish the latest cleaned booking records by month, and return the validation results.

    A month that fails a fatal check is quarantined with its ``hold_reason``, and its previously
    published partition is left intact. The quarantine table is overwritten on each run, and
    ``published_rows`` counts only the rows published by this run.
    """
    spark = bookings.sparkSession
    candidates = cut_lineage(get_latest_rows(bookings, "booking_id"))
    month_results = cut_lineage(validate_months(candidates, accounts))

    # Safe to broadcast: four-digit years limit the results to 120,000 months.
    hold_reasons = broadcast(month_results.select(_month(), "hold_reason"))
    audited_df = (
        candidates.select("*", _month()).join(hold_reasons, "_month").drop("_month")
    )
    valid_df = audited_df.filter(isnull("hold_reason")).drop("hold_reason")
    quarantined_df = audited_df.filter(isnotnull("hold_reason"))
    writes = [
        lambda: overwrite_partitions(valid_df, published_path, BOOKING_MONTH),
        lambda: write_table(quarantined_df, quarantine_path, BOOKING_MONTH),
    ]
    run_concurrently(spark, lambda write: write(), writes)

    report = month_results.select("*", _month())
    for name, path in {
        "published_rows": published_path,
        "held_rows": quarantine_path,
    }.items():
        row_counts = (
            read_table(spark, path).groupBy(_month()).agg(count("*").alias(name))
        )
        report = report.join(row_counts, "_month", "left").withColumn(
            name, zero_if_null(name)
        )
    published_this_run = when(isnull("hold_reason"), col("published_rows")).otherwise(0)
    return report.withColumn("published_rows", published_this_run).drop(
        "_month", "hold_reason"
    )


def validate_months(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each month's quality metrics, its ``status`` and, if FATAL, its ``hold_reason``."""
    counts = (
        VersionLookup.from_states(accounts, ACCOUNTS)
        .attach(bookings, "account_id", booking_day(), {"account_since": "valid_from"})
        .groupBy(*BOOKING_MONTH)
        .agg(
            count("*").alias("bookings"),
            count_if(col("teu_count") == 0).alias("zero_teu"),
            count_if(col("cargo_type") == UNKNOWN_CARGO).alias("unknown_cargo"),
            count("account_since").alias("resolved"),
        )
    )
    year = col("booking_year")
    row_count = col("bookings")
    hold_reason = first_match(
        [
            (year.isNull(), "no valid booking time"),
            (
                ~year.between(CALENDAR_START.year, CALENDAR_END.year),
                "month outside the calendar",
            ),
            (col("zero_teu") > 0, "month has bookings of zero TEU"),
        ],
        None,
    )
    status = first_match(
        [
            (hold_reason.isNotNull(), FATAL),
            (
                percent(col("unknown_cargo"), row_count, 2) > MAX_UNKNOWN_CARGO_PERCENT,
                WARNING,
            ),
            (percent(col("resolved"), row_count, 2) < MIN_RESOLVED_PERCENT, WARNING),
        ],
        PASS,
    )
    return counts.withColumns({"status": status, "hold_reason": hold_reason})


def _month() -> Column:
    """Build a yyyyMM join key, using 0 instead of null for bookings without a month."""
    return zero_if_null(col("booking_year") * 100 + col("booking_month")).alias(
        "_month"
    )
