"""Data quality gate that keeps invalid rows in the bookings stream out of the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tidewharf.functions.labels import first_match
from tidewharf.model.cleaning import clean_bookings
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.plans.catalog import BOOKING_MONTH
from tidewharf.plans.run import Settings
from tidewharf.quality.checks import Check, no_rows_where, run_checks
from tidewharf.session import interim, run_concurrently
from tidewharf.sources.merge import MergeTable
from tidewharf.sources.tables import overwrite_partitions, read_table
from tidewharf.streaming.sinks import Sink

FAILED_CHECK = "failed_check"


class GatedBookings:
    """The three tables that :func:`gate_bookings` maintains under one folder.

    ``published`` holds each booking's latest valid version. ``quarantine`` holds one full copy of
    each invalid version, with the first check it failed. The log holds every batch's check results.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings | None = None
    ) -> None:
        self.spark = spark
        self.settings = settings or Settings()
        self.published = MergeTable(
            spark, f"{path}/published", ("booking_id",), BOOKING_MONTH
        )
        quarantine_key = ("booking_id", EXTRACTED_AT)
        self.quarantine = MergeTable(
            spark, f"{path}/quarantine", quarantine_key, BOOKING_MONTH
        )
        self.log_path = f"{path}/log"

    def read_log(self) -> DataFrame:
        """Read failure counts per ``batch_id`` and check. Only a row's first failure is counted."""
        return read_table(self.spark, self.log_path)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch, then write its check results and rows idempotently."""
        rules = self._rules()
        first_failure = first_match(
            ((condition, name) for name, (_, condition) in rules.items()), None
        )
        failed_check = col(FAILED_CHECK)
        checks = [
            Check(name, description, no_rows_where(failed_check == name), "rows")
            for name, (description, _) in rules.items()
        ]

        with interim(
            clean_bookings(batch.distinct()).withColumn(FAILED_CHECK, first_failure)
        ) as rows:
            results = run_checks(rows, "silver", "bookings", checks)
            log_rows = results.withColumn("batch_id", lit(batch_id).cast("long"))
            valid_rows = rows.filter(failed_check.isNull()).drop(FAILED_CHECK)
            writes = [
                lambda: overwrite_partitions(log_rows, self.log_path, ["batch_id"]),
                lambda: self.quarantine.insert_missing(
                    rows.filter(failed_check.isNotNull())
                ),
                lambda: self.published.upsert(valid_rows, EXTRACTED_AT),
            ]
            run_concurrently(batch.sparkSession, lambda write: write(), writes)

    def _rules(self) -> dict[str, tuple[str, Column]]:
        """Return each check's description and failure condition, in evaluation order."""
        year_range = self.settings.first_year, self.settings.last_year
        return {
            "no_null_booking_date": (
                "The booking has a readable time",
                isnull("booking_date"),
            ),
            "date_sk_in_dim_date": (
                "The calendar holds the booking day",
                ~col("booking_year").between(*year_range),
            ),
            "positive_teu_count": (
                "A known volume is at least one TEU",
                col("teu_count") == 0,
            ),
        }


def gate_bookings(
    raw_bookings: DataFrame, sink: Sink, settings: Settings | None = None
) -> StreamingQuery:
    """Validate each micro-batch, quarantine invalid rows and upsert valid ones.

    Rows are validated independently. A newer invalid version leaves the previous valid one
    published, and a later correction does not remove rows from quarantine.
    """
    tables = GatedBookings(raw_bookings.sparkSession, sink.table_path, settings)
    return sink.for_each_batch(raw_bookings, tables.take_in)
