"""Graph algorithms as joins and aggregations over an edge table with ``src`` and ``dst``.

Each pass is checkpointed to shared storage, so query plans stay small and losing an executor
requires recomputing at most one pass.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tidewharf.operators.skew import with_group_aggregates
from tidewharf.session import cut_lineage

STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges must be distinct and have a positive ``weight``. Dangling nodes distribute their score
    evenly across all nodes. That only rescales the solution of ``x = 1 + damping * inflow(x)``, so
    this simpler system is solved and normalised. The L1 error is at most ``tolerance``.

    On a nearly closed subgraph, power iteration converges slowly, by a factor of ``damping`` per
    step. Each pass therefore restarts from the reduced rank extrapolation of its iterates.
    Extrapolation is disabled if it ever converges more slowly than plain power iteration.
    """
    transitions = cut_lineage(_build_transition_edges(edges, damping))
    state = transitions.filter("is_self").select(
        col("src").alias("node"), lit(1.0).alias("x0")
    )
    iterates = [col(f"x{step}") for step in range(STEPS_PER_PASS + 1)]
    extrapolate = True
    previous_residual = float("inf")
    while True:
        for step in range(STEPS_PER_PASS):
            state = _run_power_iteration(state, transitions, step)
        state = cut_lineage(state)
        score_sum, residual, gram = _measure_convergence(state, iterates)
        if 2 * residual * damping / (1 - damping) <= tolerance * score_sum:
            return state.select("node", (iterates[-1] / score_sum).alias("score"))

        extrapolate &= residual <= previous_residual * damping**STEPS_PER_PASS
        previous_residual = residual
        start = (
            _extrapolate_iterates(iterates[1:], gram) if extrapolate else iterates[-1]
        )
        state = state.select("node", start.alias("x0"))


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Build damped transition probabilities, with zero-weight self-loops to retain every node."""
    transitions = with_group_aggregates(
        edges, "src", "dst", total=(F.sum, col("weight"))
    ).select(
        "src",
        "dst",
        (damping * col("weight") / col("total")).alias("share"),
        lit(False).alias("is_self"),
    )
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    return transitions.union(nodes.select("src", "src", lit(0.0), lit(True)))


def _run_power_iteration(
    state: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    """Run one power iteration step, carrying earlier iterates forward through the self-loops."""
    previous_iterates = (
        expr(f"sum(if(is_self, x{i}, 0)) AS x{i}") for i in range(step + 1)
    )
    return (
        transitions.join(state, col("src") == col("node"))
        .groupBy(col("dst").alias("node"))
        .agg(*previous_iterates, expr(f"1 + sum(share * x{step}) AS x{step + 1}"))
    )


def _measure_convergence(
    state: DataFrame, iterates: list[Column]
) -> tuple[float, float, np.ndarray]:
    """Return the last iterate's sum, the last delta's L1 norm and the Gram matrix of the deltas."""
    num_steps = len(iterates) - 1
    deltas = state.select(
        iterates[-1].alias("last"),
        *(
            (after - before).alias(f"d{i}")
            for i, (before, after) in enumerate(pairwise(iterates))
        ),
    )
    upper = np.triu_indices(num_steps)
    sums = deltas.selectExpr(
        "sum(last)",
        f"sum(abs(d{num_steps - 1}))",
        *(f"sum(d{i} * d{j})" for i, j in zip(*upper)),
    ).first()
    score_sum, residual, *inner_products = (value or 0.0 for value in sums)
    gram = np.zeros((num_steps, num_steps))
    gram[upper] = gram.T[upper] = inner_products
    return score_sum, residual, gram


def _extrapolate_iterates(iterates: list[Column], gram: np.ndarray) -> Column:
    """Return the weighted mean of the iterates that minimises the norm of their combined deltas."""
    scale = 1 / np.sqrt(gram.diagonal())
    correlations = gram * np.outer(scale, scale) + 1e-14 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlations, scale)
    return sum(
        float(weight) * x for weight, x in zip(weights / weights.sum(), iterates)
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``length`` and ``legs`` of the shortest path from each node to every other it reaches.

    Edges must be distinct and have a positive ``length``. Ties are broken by the fewest legs.
    Each pass extends only the paths that the previous pass improved.
    """
    next_edges = edges.select(
        col("src").alias("via"), "dst", col("length").alias("leg_length")
    )
    paths = edges.select("src", "dst", col("length").cast("long"), lit(1).alias("legs"))
    for legs in count(1):
        frontier = paths.filter(col("legs") == legs)
        if frontier.isEmpty():
            return paths
        candidates = (
            frontier.withColumnRenamed("dst", "via")
            .join(next_edges, "via")
            .filter(col("src") != col("dst"))
            .select("src", "dst", col("length") + col("leg_length"), col("legs") + 1)
        )
        paths = cut_lineage(
            paths.union(candidates)
            .groupBy("src", "dst")
            .agg(F.min(struct("length", "legs")).alias("route"))
            .select("src", "dst", "route.*")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge, ignoring edge direction.

    Each pass merges every node into its lowest-hash neighbour (randomised contraction).
    The graph shrinks geometrically, so even a long chain takes a logarithmic number of passes.
    Each component is labelled with the ID of one of its nodes.
    """
    mappings = []
    while True:
        mapping = cut_lineage(
            _find_min_hash_neighbour(edges, seed=f"pass {len(mappings)}")
        )
        mappings.append(mapping)
        edges = cut_lineage(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        labels = prev_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _find_min_hash_neighbour(edges: DataFrame, seed: str) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(seed), name).alias("priority"), col(name).alias("component")
        )
        for name in ("src", "dst")
    ]
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"),
            least(*endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["component"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("src", "a"), "src")
        .join(mapping.toDF("dst", "b"), "dst")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )
