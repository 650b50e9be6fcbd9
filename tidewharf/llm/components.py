"""Connected components using alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tidewharf.llm.frames import Store
from tidewharf.operators.skew import prepare_for_skew_join


def connected_components(edge_list: DataFrame, materialize: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the
    component size, and the edge count never grows. Neighbourhoods are aggregated to their minimum
    before the shuffle and joined back, so no task has to hold all edges of a high-degree node.
    """
    src_col, dst_col = edge_list.columns
    oriented_edges = edge_list.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented_edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges.toDF("node", "component")


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_smallest_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return edges.join(_smallest_neighbours(edges, "high"), "high").select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("points_down") * count("*")).alias("links")
    )
    return nodes.filter("links > 1").isEmpty()
