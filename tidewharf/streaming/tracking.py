"""Streaming views of tracking events, unaffected by arrival order, late data or restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tidewharf.functions.dates import SECONDS_PER_HOUR
from tidewharf.functions.measures import zero_if_null, total
from tidewharf.model.cleaning import clean_cargo_events, clean_cases
from tidewharf.model.facts import is_delay_event
from tidewharf.operators.intervals import merge_periods
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.session import interim
from tidewharf.sources.merge import MergeTable
from tidewharf.streaming.sinks import PERIOD, Sink

DELAY_WINDOW = "6 hours"

QUAYSIDE_EVENTS = ("On Board", "Sailed", "Berthed", "Unloaded")
CALL_GAP_SECONDS = 48 * SECONDS_PER_HOUR
CALL_KEY = ("vessel_id", "port_id")
CALL_COUNTS = ("messages", "loadings", "unloadings")

CASE_FOLLOWS_WITHIN_DAYS = 7
DEDUP_SALT_BUCKETS = 64


def count_port_delays(raw_events: DataFrame, sink: Sink) -> StreamingQuery:
    """Aggregate messages and delays per port and six-hour window, and flag congested windows.

    There is no watermark, because late messages must still be counted. State is one small row per
    port and window, so it grows with time rather than volume. A window's message count only
    increases, so it serves as the upsert version and replayed batches are ignored.
    """
    table = _port_delays_table(raw_events.sparkSession, sink.table_path)
    message_count = count("*")
    delay_count = count_if(is_delay_event())
    metrics = {
        "messages": message_count,
        "delay_messages": delay_count,
        "total_delay_hours": total("delay_hours"),
        "max_delay_hours": zero_if_null(F.max("delay_hours")),
        "is_congested": 2 * delay_count > message_count,
    }
    window_start = col("window.start")
    port_delays = (
        clean_cargo_events(raw_events)
        .dropna(subset=["port_id", "event_timestamp"])
        .groupBy("port_id", window("event_timestamp", DELAY_WINDOW))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "port_id",
            window_start.alias("window_start"),
            *metrics,
            sink.period_of(window_start),
        )
    )
    return sink.for_each_batch(
        port_delays, lambda batch, _: table.upsert(batch, "messages")
    )


def read_port_delays(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`count_port_delays`."""
    return _port_delays_table(spark, path).read().drop(PERIOD)


def _port_delays_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, ("port_id", "window_start"), (PERIOD,))


def track_bookings(raw_events: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain one row per booking with its latest event.

    The target row is the only state. Min and max are unaffected by duplicates, so merging a batch
    is idempotent. Rows are partitioned by the period of their first event, so partitions that hold
    only completed shipments are not rewritten.
    """
    table = _tracked_bookings_table(raw_events.sparkSession, sink.table_path)
    event_time = col("event_timestamp")
    events = (
        clean_cargo_events(raw_events)
        .dropna(subset=["booking_id", "event_timestamp"])
        .select(
            "booking_id",
            col("event_id").alias("last_event_id"),
            col("event_type").alias("last_event_type"),
            event_time.alias("last_event_at"),
            col("port_id").alias("last_port_id"),
            event_time.alias("first_event_at"),
            col("delay_hours").alias("max_delay_hours"),
            EXTRACTED_AT,
            sink.period_of(event_time),
        )
    )
    return sink.for_each_batch(
        events, lambda batch, _: table.merge(batch, _aggregate_tracking_state)
    )


def _aggregate_tracking_state(sightings: DataFrame) -> DataFrame:
    latest_event = F.max(
        struct(
            "last_event_at",
            EXTRACTED_AT,
            "last_event_id",
            "last_event_type",
            "last_port_id",
        )
    )
    output_cols = ("last_event_id", "last_event_type", "last_event_at", "last_port_id")
    return sightings.groupBy("booking_id").agg(
        *(latest_event[name].alias(name) for name in (*output_cols, EXTRACTED_AT)),
        F.min("first_event_at").alias("first_event_at"),
        F.max("max_delay_hours").alias("max_delay_hours"),
        F.min(PERIOD).alias(PERIOD),
    )


def read_tracked_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`track_bookings`."""
    return _tracked_bookings_table(spark, path).read().drop(EXTRACTED_AT, PERIOD)


def _tracked_bookings_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, ("booking_id",), (PERIOD,))


def derive_port_calls(raw_events: DataFrame, sink: Sink) -> StreamingQuery:
    """Sessionize quayside events into vessel port calls, splitting on gaps over 48 hours.

    Spark's session windows can only emit closed sessions or all sessions, so each batch is merged
    with the existing calls instead. A late event can therefore extend a call or merge two.
    """
    table = _port_calls_table(raw_events.sparkSession, sink.table_path)
    event_time = col("event_timestamp")
    events = (
        clean_cargo_events(raw_events)
        .dropna(subset=[*CALL_KEY, "event_timestamp"])
        .filter(col("event_type").isin(*QUAYSIDE_EVENTS))
        .select(
            *CALL_KEY,
            "event_type",
            event_time,
            "event_date",
            sink.period_of(event_time),
        )
    )
    return sink.for_each_batch(
        events, lambda batch, batch_id: _upsert_port_calls(table, batch, batch_id)
    )


def _upsert_port_calls(table: MergeTable, events: DataFrame, batch_id: int) -> None:
    """Idempotently merge a batch of cleaned quayside events into the port calls table.

    A day is shorter than the session gap, so events are pre-aggregated into daily intervals. Only
    existing calls within the gap of an interval are replaced, and new calls are appended. Counts
    are additive, so each call records the batch that last updated it. If that batch is replayed,
    the intervals within the call are skipped to avoid double counting.
    """
    daily_intervals = (
        events.groupBy(*CALL_KEY, "event_date")
        .agg(
            F.min("event_timestamp").alias("call_start"),
            F.max("event_timestamp").alias("call_end"),
            count("*").alias("messages"),
            count_if(col("event_type") == "On Board").alias("loadings"),
            count_if(col("event_type") == "Unloaded").alias("unloadings"),
            lit(None).cast("long").alias("_batch_id"),
            F.min(PERIOD).alias(PERIOD),
        )
        .drop("event_date")
    )
    if not table.exists():
        table.create(
            _sessionize_port_calls(daily_intervals, batch_id).drop("extends_stored")
        )
        return

    with interim(daily_intervals) as intervals:
        min_start, max_end = intervals.agg(
            F.min(unix_seconds("call_start")), F.max(unix_seconds("call_end"))
        ).first()
        candidate_calls = table.read_for_update().filter(
            _is_within_gap(lit(min_start), lit(max_end))
        )
        with interim(
            _join_within_gap(candidate_calls, intervals, "left_semi")
        ) as matched_calls:
            is_processed = col("_batch_id") == batch_id
            old_calls = matched_calls.filter(~is_processed)
            pending = _join_within_gap(
                intervals, matched_calls.filter(is_processed), "left_anti"
            )
            with interim(
                _sessionize_port_calls(old_calls.unionByName(pending), batch_id)
            ) as calls:
                updates = calls.filter("extends_stored")
                inserts = calls.filter("NOT extends_stored")
                table.replace(
                    old_calls,
                    updates.select(old_calls.columns),
                    inserts.select(old_calls.columns),
                )


def _is_within_gap(start_seconds: Column, end_seconds: Column) -> Column:
    """Check whether a call is within the session gap of an interval given in Unix seconds."""
    ends_in_range = col("call_end") >= timestamp_seconds(
        start_seconds - CALL_GAP_SECONDS
    )
    return ends_in_range & (
        col("call_start") <= timestamp_seconds(end_seconds + CALL_GAP_SECONDS)
    )


def _join_within_gap(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join intervals on vessel and port, matching those within the session gap."""
    bounds = right.select(
        *CALL_KEY, unix_seconds("call_start"), unix_seconds("call_end")
    )
    keys_match = (col("vessel_id") == col("vessel")) & (col("port_id") == col("port"))
    join_condition = keys_match & _is_within_gap(col("first"), col("last"))
    return left.join(
        bounds.toDF("vessel", "port", "first", "last"), join_condition, how
    )


def _sessionize_port_calls(intervals: DataFrame, batch_id: int) -> DataFrame:
    return merge_periods(
        intervals,
        CALL_KEY,
        "call_start",
        "call_end",
        CALL_GAP_SECONDS,
        *(F.sum(name).alias(name) for name in CALL_COUNTS),
        (count("_batch_id") > 0).alias("extends_stored"),
        lit(batch_id).cast("long").alias("_batch_id"),
        F.min(PERIOD).alias(PERIOD),
    )


def read_port_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`derive_port_calls`."""
    return _port_calls_table(spark, path).read().drop("_batch_id", PERIOD)


def _port_calls_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, (*CALL_KEY, "call_start"), (PERIOD,))


def match_cases_to_delays(
    raw_cases: DataFrame, raw_events: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each case joined to its booking's delays from the same day or the previous seven.

    Either side may arrive first or arbitrarily late, so both are kept in state with only the
    required columns. Each case is exploded into its eight dates to make this an equi-join. That
    spreads a skewed booking across dates and avoids comparing rows that cannot match.
    """
    cases = (
        clean_cases(raw_cases)
        .select("case_id", "booking_id", "created_date")
        .dropna(subset=["booking_id", "created_date"])
        .transform(_deduplicate_stream)
        .withColumn(
            "days_after", explode(sequence(lit(0), lit(CASE_FOLLOWS_WITHIN_DAYS)))
        )
        .withColumn("event_date", date_sub("created_date", "days_after"))
    )
    delays = (
        clean_cargo_events(raw_events)
        .filter(is_delay_event())
        .select(
            "event_id", "booking_id", "event_timestamp", "event_date", "delay_hours"
        )
        .dropna(subset=["booking_id", "event_date"])
        .transform(_deduplicate_stream)
    )
    matches = cases.join(delays, ["booking_id", "event_date"]).select(
        "case_id",
        "event_id",
        "booking_id",
        "created_date",
        "event_timestamp",
        "delay_hours",
        "days_after",
    )
    return sink.append(matches)


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream so that duplicate rows never reach the join.

    Streaming deduplication shuffles all copies of a row to one task. To limit skew, a salted first
    pass reduces them to at most ``DEDUP_SALT_BUCKETS`` copies.
    """
    salted = rows.withColumn("_salt", spark_partition_id() % DEDUP_SALT_BUCKETS)
    return salted.dropDuplicates().drop("_salt").dropDuplicates()
