"""Merge new extracts into existing tables instead of rebuilding them.

Batches may arrive out of order or be replayed, and an interrupted merge is safe to retry.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    make_date,
    when,
    xxhash64,
)

from tidewharf.functions.measures import total
from tidewharf.model.cleaning import booking_day, clean_bookings, clean_cargo_events
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.history import HistorySpec, build_history
from tidewharf.operators.keys import require_keys
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.operators.temporal import VersionLookup
from tidewharf.plans.catalog import BOOKING_MONTH
from tidewharf.session import cut_lineage, interim
from tidewharf.sources.merge import REPLACES, MergeTable
from tidewharf.sources.revisions import VersionedTable


class CurrentBookings:
    """The latest record for each booking, partitioned by booking month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, ("booking_id",), BOOKING_MONTH)

    def read(self) -> DataFrame:
        """Return one cleaned row per booking."""
        return self.table.read()

    def upsert(self, raw_df: DataFrame) -> None:
        """Clean and upsert rows. A newer record replaces the old one and may change partition."""
        self.table.upsert(clean_bookings(raw_df), EXTRACTED_AT)


class CurrentEvents:
    """The latest record for each tracking event, partitioned by event date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, ("event_id",), ("event_date",))

    def read(self) -> DataFrame:
        """Return one cleaned row per event."""
        return self.table.read()

    def upsert(self, raw_df: DataFrame) -> None:
        """Clean and upsert new, late and corrected rows, rewriting only changed partitions."""
        self.table.upsert(clean_cargo_events(raw_df), EXTRACTED_AT)

    def upsert_and_report(self, raw_df: DataFrame) -> DataFrame:
        """Upsert as in :meth:`upsert` and return before, after and change counts per event date."""
        with self.table.changes(clean_cargo_events(raw_df), EXTRACTED_AT) as changes_df:
            change_counts_df = cut_lineage(_count_changes_by_day(changes_df))
            self.table.apply(changes_df)
        current_df = self.read().select(
            "event_date", lit(1).alias("stored"), "delay_hours"
        )
        count_before = (
            total("stored") - total("inserted") - total("moved_in") + total("moved_out")
        )
        return (
            change_counts_df.unionByName(current_df, allowMissingColumns=True)
            .groupBy("event_date")
            .agg(
                count_before.alias("events_before"),
                *(
                    total(metric).alias(metric)
                    for metric in ("inserted", "updated", "moved_out")
                ),
                total("stored").alias("events_after"),
                total("delay_hours").alias("delay_hours"),
            )
        )


def _count_changes_by_day(changes_df: DataFrame) -> DataFrame:
    """Count pending inserts, updates and moves into and out of each date partition."""
    old_date = col(REPLACES)["event_date"]
    is_update = isnotnull(REPLACES)
    partition_changed = is_update & ~old_date.eqNullSafe(col("event_date"))
    incoming_df = changes_df.groupBy("event_date").agg(
        count_if(~is_update).alias("inserted"),
        count_if(is_update).alias("updated"),
        count_if(partition_changed).alias("moved_in"),
    )
    outgoing_df = (
        changes_df.filter(partition_changed)
        .groupBy(old_date)
        .count()
        .toDF("event_date", "moved_out")
    )
    return incoming_df.unionByName(outgoing_df, allowMissingColumns=True)


class StoredHistory:
    """An SCD2 history table whose merge cost scales with the batch size.

    A merge scans the existing versions for the batch's keys without shuffling them, and writes only
    new or changed versions. Call :meth:`compact` periodically, between merges.
    """

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec) -> None:
        self.table = VersionedTable(spark, path, spec.surrogate_key)
        self.spec = spec

    def read(self) -> DataFrame:
        """Return one row per version, with the ``_extracted_at`` that identifies it."""
        return self.table.read()

    def compact(self) -> None:
        """Compact the history into a single table without changing its rows."""
        self.table.compact()

    def merge(self, updates_df: DataFrame) -> None:
        """Deduplicate cleaned records and merge them into the history, including late arrivals.

        Adjacent versions are end-dated and renumbered, and all keep their surrogate keys.
        """
        spec = self.spec
        source_df = require_keys(updates_df, spec.key).withColumnRenamed(
            spec.effective, "valid_from"
        )
        batch_df = source_df.select(
            *self._state_columns(), lit(None).cast("long").alias("_stored_key")
        )
        if not self.table.exists():
            self.table.write(self._versions(batch_df).drop("_stored_key"))
            return

        def read_matching_versions(keys_df: DataFrame, join_key: str) -> DataFrame:
            return self.table.read(lambda df: df.join(keys_df, join_key, "left_semi"))

        sk = spec.surrogate_key
        with interim(batch_df) as batch_df, interim(
            read_matching_versions(batch_df, spec.key)
        ) as existing_df:
            combined_df = (
                existing_df.withColumnRenamed(sk, "_stored_key")
                .select(batch_df.columns)
                .union(batch_df)
            )
            with interim(self._versions(combined_df)) as versions_df:
                used_keys_df = read_matching_versions(versions_df, sk).select(
                    sk, lit(True).alias("_taken")
                )
                rehashed_key = when(col("_taken"), xxhash64(sk, *self._state_columns()))
                keyed_df = versions_df.join(used_keys_df, sk, "left")
                keyed_df = keyed_df.withColumn(
                    sk, coalesce("_stored_key", rehashed_key, sk)
                )
                self.table.write(
                    keyed_df.select(existing_df.columns).subtract(existing_df)
                )

    def _versions(self, df: DataFrame) -> DataFrame:
        """Build SCD2 versions from existing and new records, preserving any ``_stored_key``."""
        deduped_df = df.groupBy(*self._state_columns()).agg(
            F.max("_stored_key").alias("_stored_key")
        )
        attributes = (*self.spec.attributes, "_stored_key")
        return build_history(
            deduped_df,
            replace(self.spec, effective="valid_from", attributes=attributes),
        )

    def _state_columns(self) -> tuple[str, ...]:
        return (self.spec.key, "valid_from", EXTRACTED_AT, *self.spec.attributes)


class KeyedBookings:
    """The latest record for each booking, with the ``account_sk`` valid on its booking date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, ("booking_id",), BOOKING_MONTH)

    def read(self) -> DataFrame:
        """Return one cleaned row per booking, with its ``account_sk``."""
        return self.table.read()

    def upsert(self, raw_df: DataFrame, history_df: DataFrame) -> None:
        """Clean and upsert rows, resolving ``account_sk`` against the latest account history."""
        self.table.upsert(
            _with_account_sk(clean_bookings(raw_df), history_df), EXTRACTED_AT
        )

    def rekey(self, history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Update ``account_sk`` on bookings that now match another version, and return them.

        ``changes_df`` holds the cleaned records merged into ``history_df`` since the keys were last
        resolved. Only bookings for those accounts are looked up, from the earliest changed month
        onward, and only partitions with a rekeyed booking are rewritten. The old values come from
        the history, which retains previous versions under their original surrogate keys.
        """
        changed_since = F.min(ACCOUNTS.effective).alias("since")
        changed_accounts_df = cut_lineage(
            changes_df.groupBy("account_id").agg(changed_since).dropna()
        )
        earliest_change = changed_accounts_df.agg(F.min("since")).first()[0] or date.max
        history_df = cut_lineage(
            history_df.join(changed_accounts_df, "account_id", "left_semi")
        )

        existing_df = self.table.read_for_update()
        month_start = make_date(*BOOKING_MONTH, lit(1))
        candidates_df = existing_df.filter(
            month_start >= earliest_change.replace(day=1)
        )
        rekeyed_df = cut_lineage(
            _with_account_sk(
                candidates_df.join(
                    changed_accounts_df, "account_id", "left_semi"
                ).withColumnRenamed("account_sk", "old_sk"),
                history_df,
                new_valid_from="valid_from",
                new_tier="account_tier",
            ).filter(~col("account_sk").eqNullSafe(col("old_sk")))
        )
        self.table.replace(rekeyed_df, rekeyed_df.select(existing_df.columns))

        old_versions_df = history_df.select(
            "account_sk", "valid_from", "account_tier"
        ).toDF("old_sk", "old_valid_from", "old_tier")
        return rekeyed_df.join(old_versions_df, "old_sk", "left").select(
            "booking_id",
            "account_id",
            "booking_date",
            "total_revenue_usd",
            "old_valid_from",
            "new_valid_from",
            "old_tier",
            "new_tier",
        )


def _with_account_sk(
    bookings_df: DataFrame, history_df: DataFrame, **extra_columns: str
) -> DataFrame:
    return VersionLookup(history_df, ACCOUNTS.key).attach(
        bookings_df,
        "account_id",
        booking_day(),
        {"account_sk": "account_sk", **extra_columns},
    )
