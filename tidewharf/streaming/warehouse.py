"""Streaming jobs that update the bronze, account history and event fact tables from raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tidewharf.model.cleaning import clean_accounts, clean_cargo_events
from tidewharf.model.facts import is_delay_event
from tidewharf.model.histories import ACCOUNTS, PORTS, VESSELS
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.operators.temporal import VersionLookup
from tidewharf.plans.incremental import StoredHistory
from tidewharf.session import cut_lineage, run_concurrently
from tidewharf.sources.landing import add_lineage, stream_landing
from tidewharf.sources.merge import MergeTable
from tidewharf.streaming.sinks import PERIOD, Sink


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    entity: str,
    sink: Sink,
    **source_options: object,
) -> StreamingQuery:
    """Append an entity's CSV files to a bronze table as they land, each file exactly once."""
    records = stream_landing(spark, landing_dir, entity, **source_options)
    return sink.append(add_lineage(records, entity, current_timestamp()))


def maintain_account_history(
    raw_accounts: DataFrame, sink: Sink, compact_every: int = 500
) -> StreamingQuery:
    """Merge full snapshot and change records into the account history table.

    The history is consistent after every micro-batch. As the table's only writer, the stream
    also compacts it every ``compact_every`` batches.
    """
    history = StoredHistory(raw_accounts.sparkSession, sink.table_path, ACCOUNTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.merge(batch_df)
        if (batch_id + 1) % compact_every == 0:
            history.compact()

    return sink.for_each_batch(clean_accounts(raw_accounts), merge_batch)


def read_account_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`maintain_account_history`."""
    return StoredHistory(spark, path, ACCOUNTS).read()


def maintain_event_fact(
    raw_events: DataFrame,
    vessel_history: DataFrame,
    port_history: DataFrame,
    sink: Sink,
) -> StreamingQuery:
    """Insert events into the fact table, enriched with their vessel and port versions.

    Rows are deduplicated on event ID and extraction time against the event's period partition
    rather than streaming state, so duplicates may arrive arbitrarily late. The vessel and port
    histories are read once, when the stream starts.
    """
    spark = raw_events.sparkSession
    fact_table = _event_fact_table(spark, sink.table_path)
    vessel_history, port_history = run_concurrently(
        spark, cut_lineage, [vessel_history, port_history]
    )
    vessel_lookup = VersionLookup(vessel_history, VESSELS.key)
    port_lookup = VersionLookup(port_history, PORTS.key)
    event_date = col("event_date")
    vessel_columns = {"vessel_version": "version_number", "operator": "operator"}
    port_columns = {"port_version": "version_number", "port_type": "port_type"}

    def insert_batch(batch_df: DataFrame, _: int) -> None:
        fact_table.insert_missing(
            batch_df.distinct()
            .transform(vessel_lookup.attach, "vessel_id", event_date, vessel_columns)
            .transform(port_lookup.attach, "port_id", event_date, port_columns)
            .drop("vessel_id", "port_id")
        )

    events = clean_cargo_events(raw_events).select(
        "event_id",
        EXTRACTED_AT,
        "booking_id",
        "vessel_id",
        "port_id",
        "event_type",
        "event_timestamp",
        event_date,
        "delay_hours",
        is_delay_event().alias("is_delay_event"),
        sink.period_of(col("event_timestamp")),
    )
    return sink.for_each_batch(events, insert_batch)


def read_event_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`maintain_event_fact`."""
    return _event_fact_table(spark, path).read().drop(PERIOD)


def _event_fact_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, ("event_id", EXTRACTED_AT), (PERIOD,))
