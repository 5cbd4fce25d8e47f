"""Tests for PageRank against a linear solver and connected components against set merging."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crestline.operators.graphs import connected_components, page_rank
from crestline.plans.site.queries import page_importance, visitor_groups
from tests.support import query_oracle, to_multiset


def solve_stationary_distribution(edges):
    """Compute PageRank by directly solving the random walk's balance equations."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport)
    return dict(zip(nodes, scores, strict=True))


def expected_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_page_rank_with_hub_and_dangling_nodes(spark, as_if_large):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(30)] + [
        ("leaf0", "hub", 1),
        ("", "hub", 2),
    ]
    scores = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight bigint")
    )
    actual = {row.node: row.score for row in scores.collect()}
    assert actual == pytest.approx(solve_stationary_distribution(edges), rel=1e-7)


def test_page_importance(spark, small_tables):
    transitions = query_oracle(small_tables, "FROM page_moves")
    pages = page_importance(spark, small_tables).collect()
    scores = {row.url: row.score for row in pages}
    assert scores == pytest.approx(solve_stationary_distribution(transitions), rel=1e-7)
    for row in pages:
        assert row.moves_in == sum(
            count for _, target, count in transitions if target == row.url
        )


def test_connected_components_on_long_chain_star_and_pairs(spark, as_if_large):
    edges = [(n, n + 1) for n in range(200)] + [(1000, 1000 + n) for n in range(1, 40)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3001), (3000, 3000)]
    labels = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    actual = (
        labels.groupBy("component").agg(F.collect_list("node").alias("nodes")).collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(
        map(sorted, expected_components(edges))
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_visitor_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    requests = query_oracle(
        data_dir, "SELECT ip, nullif(user_id, '-') FROM access_events WHERE ip NOT NULL"
    )
    request_counts = Counter(ip for ip, _ in requests)
    edges = {
        (("ip", ip), ("ip", ip) if user is None else ("user", user))
        for ip, user in requests
    }
    expected = []
    for component in expected_components(edges):
        ips = sorted(name for kind, name in component if kind == "ip")
        totals = (
            ips[0],
            len(ips),
            len(component) - len(ips),
            sum(request_counts[ip] for ip in ips),
        )
        expected += [(ip, *totals) for ip in ips]
    assert to_multiset(visitor_groups(spark, data_dir)) == to_multiset(expected)
