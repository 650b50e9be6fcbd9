"""Test the graph jobs against reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from heapq import heappop, heappush
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import rows, sql_rows
from tidewharf.jobs import networks
from tidewharf.jobs.silver_sql import CLEAN_CONTACTS, NON_CANCELLED_BOOKINGS
from tidewharf.operators.graphs import (
    connected_components,
    page_rank,
    find_shortest_paths,
)


def voyages(weight_expr: str, source_dir: str) -> list[tuple]:
    return sql_rows(
        f"""SELECT origin_port_id, destination_port_id, {weight_expr} FROM ({NON_CANCELLED_BOOKINGS})
        WHERE origin_port_id <> destination_port_id AND {weight_expr} > 0""",
        source_dir,
    )


def solve_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.full(len(nodes), 0.15)
    )
    return {node: scores[node_index[node]] / len(nodes) for node in nodes}


def dijkstra(lengths: dict[tuple, int]) -> list[tuple]:
    adjacency = defaultdict(list)
    for (src, dst), length in lengths.items():
        adjacency[src].append((dst, length))
    routes = []
    for start in list(adjacency):
        shortest, queue = {}, [(0, 0, start)]
        while queue:
            length, legs, node = heappop(queue)
            if node not in shortest:
                shortest[node] = (length, legs)
                for neighbor, edge_length in adjacency[node]:
                    heappush(queue, (length + edge_length, legs + 1, neighbor))
        routes += [
            (start, end, *route) for end, route in shortest.items() if end != start
        ]
    return sorted(routes)


def test_port_rank_matches_exact_page_rank(spark, source_dir):
    flows = voyages("teu_count", source_dir)
    expected = solve_page_rank(flows)
    actual = rows(networks.port_network_rank(spark, source_dir))
    assert [row[:3] for row in actual] == [
        (
            port,
            sum(f[2] for f in flows if f[0] == port),
            sum(f[2] for f in flows if f[1] == port),
        )
        for port in expected
    ]
    assert sum(abs(score - expected[port]) for port, _, _, score in actual) < 1e-9


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 1)],
        [(0, 1, 3), (1, 0, 5)],
        [(0, 1, 1), (1, 0, 1), (2, 0, 1)],
        [(n, (n + 1) % 20, 1) for n in range(20)] + [(20, 0, 1)],
    ],
    ids=["dead end", "already settled", "see-saw", "long ring"],
)
def test_page_rank_converges_with_dangling_nodes_and_cycles(spark, edges):
    actual = rows(
        page_rank(spark.createDataFrame(edges, "src INT, dst INT, weight INT"))
    )
    assert dict(actual) == pytest.approx(solve_page_rank(edges), abs=1e-9)


def test_fastest_routes_match_dijkstra(spark, source_dir):
    transit_days = defaultdict(list)
    for src, dst, length in voyages("eta - etd", source_dir):
        transit_days[src, dst].append(length)
    lanes = {lane: median_low(lengths) for lane, lengths in transit_days.items()}
    expected = [(*route, lanes.get(route[:2])) for route in dijkstra(lanes)]
    assert rows(networks.fastest_port_routes(spark, source_dir)) == expected


def test_shortest_paths_allow_many_legs_and_break_ties_by_fewest_legs(spark):
    lengths = {(n, n + 1): 1 for n in range(12)} | {(0, 12): 13, (3, 5): 2, (12, 0): 1}
    edges = spark.createDataFrame(
        [(*e, n) for e, n in lengths.items()], ["src", "dst", "length"]
    )
    actual = rows(find_shortest_paths(edges))
    assert actual == dijkstra(lengths)
    assert (0, 12, 12, 11) in actual


def test_linked_account_groups_match_naive_union_find(spark, source_dir):
    groups = {
        key: {key} for (key,) in sql_rows("SELECT account_id FROM accounts", source_dir)
    }
    first_account_by_email = {}
    for email, account in sql_rows(
        f"SELECT email, account_id FROM ({CLEAN_CONTACTS})", source_dir
    ):
        if email and account in groups:
            merged = (
                groups[account]
                | groups[first_account_by_email.setdefault(email, account)]
            )
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (account, min(members), len(members)) for account, members in groups.items()
    ]
    assert rows(networks.linked_account_groups(spark, source_dir)) == expected


def test_connected_components_span_long_chains_and_large_stars(spark):
    node_id = col("id")
    chains = spark.range(2000).select(node_id.alias("src"), (node_id + 2).alias("dst"))
    star = spark.range(5000, 8000).select(node_id.alias("src"), lit(9000).alias("dst"))
    component_by_node = dict(rows(connected_components(chains.union(star))))
    assert sorted(Counter(component_by_node.values()).values()) == [1001, 1001, 3001]
    assert component_by_node[0] == component_by_node[2000] != component_by_node[1]
