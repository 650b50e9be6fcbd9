"""Vessel tracks derived from tracking event coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    count_if,
    lag,
    radians,
    sin,
    sqrt,
    struct,
    trunc,
    when,
)

from tidewharf.functions.dates import hours_between
from tidewharf.functions.measures import total
from tidewharf.reports.current import current_events

EARTH_RADIUS_KM = 6371
# Event types whose coordinates are the vessel's own position.
POSITION_EVENTS = ("On Board", "Sailed", "Position Report", "Berthed", "Unloaded")
# A leg is an implausible jump if its distance exceeds tolerance + speed * elapsed hours.
JUMP_TOLERANCE_KM = 10
JUMP_KM_PER_HOUR = 100


def vessel_track_distance(events: DataFrame) -> DataFrame:
    """Return position count, jump count and distance excluding jumps per vessel and month.

    A leg is attributed to the month in which it ends. To limit skew from busy vessels, positions
    are sorted within vessel-day partitions, and only each day's first and last positions reach
    the per-vessel window.
    """
    position = struct(
        col("event_timestamp").alias("time"),
        "event_id",
        radians("location_lat").alias("lat"),
        radians("location_lon").alias("lon"),
    )
    intraday_window = Window.partitionBy("vessel_id", "event_date").orderBy("position")
    daily_summary = (
        current_events(events)
        .filter(col("event_type").isin(*POSITION_EVENTS))
        .dropna(subset=["vessel_id", "event_timestamp", "location_lat", "location_lon"])
        .select("vessel_id", "event_date", position.alias("position"))
        .withColumn("previous", lag("position").over(intraday_window))
        .transform(_with_leg_distance, "previous", "position")
        .groupBy("vessel_id", "event_date")
        .agg(
            count("*").alias("positions"),
            count_if("is_jump").alias("inner_jumps"),
            total("covered_km").alias("inner_km"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    vessel_window = Window.partitionBy("vessel_id").orderBy("event_date")
    return (
        daily_summary.withColumn("previous", lag("last").over(vessel_window))
        .transform(_with_leg_distance, "previous", "first")
        .groupBy("vessel_id", trunc("event_date", "month").alias("month_start"))
        .agg(
            F.sum("positions").alias("positions"),
            (F.sum("inner_jumps") + count_if("is_jump")).alias("jumps"),
            (F.sum("inner_km") + total("covered_km")).alias("distance_km"),
        )
    )


def _with_leg_distance(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Add an ``is_jump`` flag and, for non-jump legs, great-circle distance as ``covered_km``."""
    a, b = col(start), col(end)
    haversine = (
        sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    )
    central_angle = 2 * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
    max_km = JUMP_TOLERANCE_KM + JUMP_KM_PER_HOUR * hours_between(a.time, b.time)
    distance_km = col("km")
    return rows.withColumn("km", EARTH_RADIUS_KM * central_angle).withColumns(
        {
            "is_jump": distance_km > max_km,
            "covered_km": when(distance_km <= max_km, distance_km),
        }
    )
