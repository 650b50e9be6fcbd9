"""Approximate metrics from fixed-size sketches, where exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.sketches import find_frequent_values
from tidewharf.reports.current import active_bookings

# 2^13 HyperLogLog registers give a standard error of about 1.1 percent.
SKETCH_BITS = 13
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Join keys monitored for data skew.
SKEW_MONITORED_KEYS = {
    "bookings": ("account_id", "contract_id", "origin_port_id", "destination_port_id"),
    "cargo_events": ("booking_id", "vessel_id", "port_id"),
}


def port_month_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of booking IDs per port and month."""
    return (
        events.dropna(subset=["port_id", "booking_id", "event_date"])
        .groupBy("port_id", trunc("event_date", "month").alias("month_start"))
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("booking_id", SKETCH_BITS).alias("bookings_sketch"),
        )
    )


def port_booking_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct bookings per port and month, per port and per month."""
    port, month = "port_id", "month_start"
    return sketches.groupingSets([[port, month], [port], [month]], port, month).agg(
        F.sum("event_rows").alias("event_rows"),
        hll_sketch_estimate(hll_union_agg("bookings_sketch")).alias("approx_bookings"),
    )


def rate_percentiles(bookings: DataFrame) -> DataFrame:
    """Estimate the distribution of positive freight rates per origin port and cargo type."""
    rate = col("freight_rate_usd")
    quantiles = percentile_approx(rate, [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        active_bookings(bookings)
        .filter(rate > 0)
        .groupBy("origin_port_id", "cargo_type")
        .agg(
            count("*").alias("bookings"),
            F.min(rate).alias("min_rate"),
            quantiles[0].alias("p10_rate"),
            quantiles[1].alias("p50_rate"),
            quantiles[2].alias("p90_rate"),
            F.max(rate).alias("max_rate"),
        )
    )


def hot_keys(tables: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Find values of the monitored join keys whose relative frequency exceeds ``min_share``."""
    return union_all(
        with_label_columns(
            find_frequent_values(df, SKEW_MONITORED_KEYS[table], min_share),
            table_name=table,
        )
        for table, df in tables.items()
    )
