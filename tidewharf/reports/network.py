"""Graph analytics on the port network formed by bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tidewharf.functions.measures import total
from tidewharf.model.facts import transit_days
from tidewharf.operators.graphs import page_rank, find_shortest_paths
from tidewharf.operators.quantiles import histogram, percentile
from tidewharf.reports.current import active_bookings
from tidewharf.session import cut_lineage


def port_network_rank(bookings: DataFrame) -> DataFrame:
    """Return each port's outbound and inbound TEU, and its PageRank weighted by booked TEU."""
    edges = cut_lineage(
        _filter_interport_bookings(bookings, col("teu_count"))
        .groupBy("src", "dst")
        .agg(F.sum("value").alias("weight"))
    )
    volumes = (
        edges.withColumn("node", explode(array("src", "dst")))
        .groupBy("node")
        .agg(
            total(when(col("node") == col("src"), col("weight"))).alias("teu_out"),
            total(when(col("node") == col("dst"), col("weight"))).alias("teu_in"),
        )
    )
    return volumes.join(page_rank(edges), "node").withColumnRenamed("node", "port_id")


def fastest_port_routes(bookings: DataFrame) -> DataFrame:
    """Find the shortest planned transit per connected port pair, with any number of transfers."""
    lanes = cut_lineage(lane_transit_days(bookings))
    direct_routes = lanes.withColumnRenamed("length", "direct_days")
    return (
        find_shortest_paths(lanes)
        .join(direct_routes, ["src", "dst"], "left")
        .toDF(
            "origin_port_id",
            "destination_port_id",
            "transit_days",
            "legs",
            "direct_days",
        )
    )


def lane_transit_days(bookings: DataFrame) -> DataFrame:
    """Return the lower median of planned transit days for each lane."""
    day_counts = histogram(
        _filter_interport_bookings(bookings, transit_days()), ["src", "dst"], "value"
    )
    return day_counts.agg(percentile("value", 50).alias("length"))


def _filter_interport_bookings(bookings: DataFrame, value: Column) -> DataFrame:
    """Return active bookings between two different ports for which ``value`` is positive."""
    return (
        active_bookings(bookings)
        .select("origin_port_id", "destination_port_id", value)
        .toDF("src", "dst", "value")
        .filter((col("src") != col("dst")) & (col("value") > 0))
    )
