"""Operational reports: punctuality, port congestion, booking milestones and vessel load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    last_day,
    least,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from tidewharf.functions.dates import hours_between
from tidewharf.functions.measures import zero_if_null, total
from tidewharf.functions.rules import is_true, null_if_not_positive
from tidewharf.model.cleaning import booking_day
from tidewharf.model.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    vessel_size_category,
)
from tidewharf.model.facts import arrival_delay_days, is_delay_event, transit_days
from tidewharf.model.histories import PORTS, VESSELS
from tidewharf.operators.intervals import build_level_periods
from tidewharf.operators.latest import get_latest_rows
from tidewharf.operators.quantiles import histogram, percentile
from tidewharf.operators.temporal import VersionLookup
from tidewharf.reports.current import booking_totals, current_events, active_bookings


def trade_lane_performance(bookings: DataFrame, ports: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, planned transit and punctuality by year and directed port pair."""
    port_lookup = VersionLookup.from_states(ports, PORTS)
    as_of = booking_day()
    return (
        active_bookings(bookings)
        .transform(
            port_lookup.attach,
            "origin_port_id",
            as_of,
            {"origin_port_code": "port_code"},
        )
        .transform(
            port_lookup.attach,
            "destination_port_id",
            as_of,
            {"dest_port_code": "port_code"},
        )
        .groupBy("booking_year", "origin_port_code", "dest_port_code")
        .agg(
            *booking_totals(),
            avg(null_if_not_positive(transit_days())).alias("avg_transit_days"),
            avg((arrival_delay_days() <= 0).cast("int")).alias("on_time_share"),
        )
    )


def operator_punctuality(bookings: DataFrame, vessels: DataFrame) -> DataFrame:
    """Summarize arrival delays by vessel operator and size category as of the booking date."""
    vessel_attributes = {
        "operator": "operator",
        "vessel_size_category": vessel_size_category(),
    }
    voyages = (
        VersionLookup.from_states(vessels, VESSELS)
        .attach(
            active_bookings(bookings), "vessel_id", booking_day(), vessel_attributes
        )
        .withColumn("delay", arrival_delay_days())
    )
    delay, arrivals = col("delay"), col("count")
    return histogram(voyages, list(vessel_attributes), "delay").agg(
        F.sum(arrivals).alias("arrivals"),
        total(when(delay > 0, arrivals)).alias("late_arrivals"),
        (F.sum(delay * arrivals) / F.sum(arrivals)).alias("avg_delay_days"),
        percentile("delay", 50).alias("median_delay_days"),
        percentile("delay", 90).alias("p90_delay_days"),
    )


def port_delay_rolling(events: DataFrame) -> DataFrame:
    """Aggregate each port's events and delays daily and over a rolling 7-calendar-day window."""
    window = (
        Window.partitionBy("port_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return (
        current_events(events)
        .dropna(subset=["port_id", "event_date"])
        .groupBy("port_id", "event_date")
        .agg(
            count("*").alias("events"),
            count_if(is_delay_event()).alias("delay_events"),
            total("delay_hours").alias("delay_hours"),
        )
        .withColumns(
            {
                "events_7d": F.sum("events").over(window),
                "delay_hours_7d": F.sum("delay_hours").over(window),
                "delay_share_7d": F.sum("delay_events").over(window)
                / F.sum("events").over(window),
            }
        )
    )


def booking_milestones(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per booking with milestone timestamps, sea time and destination dwell time."""

    def get_event_timestamp(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_timestamp"))

    milestones = {
        "gate_in_at": F.min(get_event_timestamp("Gate In")),
        "sailed_at": F.min(get_event_timestamp("Sailed")),
        "berthed_at": F.max(get_event_timestamp("Berthed")),
        "gate_out_at": F.max(get_event_timestamp("Gate Out")),
    }
    event_summary = (
        current_events(events)
        .dropna(subset="event_timestamp")
        .groupBy("booking_id")
        .agg(
            count("*").alias("events"),
            *(expr.alias(name) for name, expr in milestones.items()),
            bool_or(col("event_type") == "Inspection Hold").alias("was_held"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
    return (
        get_latest_rows(bookings, "booking_id")
        .join(event_summary, "booking_id", "left")
        .select(
            "booking_id",
            "booking_status",
            zero_if_null("events").alias("events"),
            *milestones,
            hours_between(col("sailed_at"), col("berthed_at")).alias("sea_hours"),
            hours_between(col("berthed_at"), col("gate_out_at")).alias("dwell_hours"),
            is_true(col("was_held")).alias("was_held"),
            "max_delay_hours",
        )
    )


def vessel_peak_load(bookings: DataFrame, vessels: DataFrame) -> DataFrame:
    """Compare each vessel's peak planned load per calendar month with its capacity on that date."""
    load = col("level")
    start = greatest("day", "month_start")
    overlap_days = datediff(least("last_day", last_day("month_start")), start) + 1
    first_month = trunc("day", "month")
    max_month_offset = months_between(trunc("last_day", "month"), first_month).cast(
        "int"
    )
    monthly_peaks = (
        build_level_periods(_load_changes(bookings), "vessel_id")
        .filter(load > 0)
        .withColumn("months_on", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month_start", add_months(first_month, "months_on"))
        .groupBy("vessel_id", "month_start")
        .agg(
            F.max(load).alias("peak_teu"),
            min_by(start, struct(-load, start)).alias("peak_date"),
            F.sum(load * overlap_days).alias("teu_days"),
        )
    )
    return (
        VersionLookup.from_states(vessels, VESSELS)
        .attach(
            monthly_peaks,
            "vessel_id",
            col("peak_date"),
            {"capacity_teu": "capacity_teu"},
        )
        .withColumn("peak_utilization", col("peak_teu") / col("capacity_teu"))
    )


def _load_changes(bookings: DataFrame) -> DataFrame:
    """Emit +TEU on ``etd`` and -TEU on ``eta``, with both dates clamped to the calendar range."""
    load_date = greatest("etd", lit(CALENDAR_START))
    unload_date = least("eta", lit(CALENDAR_END + timedelta(days=1)))
    teu = col("teu_count")
    changes = array(
        struct(load_date.alias("day"), teu.alias("change")),
        struct(unload_date.alias("day"), (-teu).alias("change")),
    )
    return (
        active_bookings(bookings)
        .filter(
            isnotnull("vessel_id")
            & (teu > 0)
            & (transit_days() > 0)
            & (load_date < unload_date)
        )
        .select("vessel_id", inline(changes))
    )
