"""Tests for the iterative graph algorithms against brute-force reference implementations."""

import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from hitmill.operators import graphs
from hitmill.operators.pagerank import page_rank
from hitmill.plans import visits
from tests.statements import fetch_sql_rows
from tests.support import make_df


def make_edges_df(spark, edges):
    return make_df(spark, edges, "source string, target string")


def generate_random_edges(node_count, edge_count):
    rng = random.Random(3)
    return [
        (str(rng.randrange(node_count)), str(rng.randrange(node_count)))
        for _ in range(edge_count)
    ]


def make_chain_edges(prefix, length):
    return list(pairwise(f"{prefix}{i}" for i in range(length + 1)))


def compute_exact_pagerank(edges, damping=0.85):
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    node_count = len(node_index)
    weights = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(node_count) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(node_count, 1 - damping) / node_count
            ),
        )
    )


def compute_hop_distances(edges, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def test_page_importance_matches_exact_solution_within_tolerance(spark, data_dir):
    transitions = [
        row[:3] for row in fetch_sql_rows(data_dir, visits.PAGE_TRANSITIONS_SQL)
    ]
    ranks = dict(visits.page_importance(spark, data_dir).collect())
    assert ranks == pytest.approx(compute_exact_pagerank(transitions), rel=1e-3)


@pytest.mark.parametrize("damping, ring", [(0.85, 5), (0.92, 4)])
def test_page_rank_handles_cycles_dangling_nodes_and_sharded_hub(spark, damping, ring):
    cycle_edges = [
        *make_chain_edges("a", 1),
        ("a1", "a0"),
        *make_chain_edges("b", ring - 1),
        (f"b{ring - 1}", "b0"),
    ]
    hub_edges = [("hub", node) for node in ["a0", "b0", *map(str, range(9))]]
    edges = [
        (*edge, 1 + i**3)
        for i, edge in enumerate([*cycle_edges, *hub_edges, ("1", "hub")])
    ]
    edges_df = make_df(spark, edges, "source string, target string, weight long")
    ranks = dict(page_rank(edges_df, damping, busy_rows=3).collect())
    assert ranks == pytest.approx(compute_exact_pagerank(edges, damping), rel=1e-3)


def test_hop_distances_respect_edge_direction(spark):
    edges = generate_random_edges(60, 130) + [
        ("unreached", "0"),
        ("0", "0"),
        ("0", "15"),
    ]
    hops = graphs.hops_from(make_edges_df(spark, edges), "0").collect()
    assert sorted(hops) == sorted(compute_hop_distances(edges, "0").items())


def test_finds_shortest_paths_across_long_chains_in_few_iterations(spark):
    chains = [
        *make_chain_edges("a", 700),
        *make_chain_edges("b", 300),
        ("a5", "b0"),
        ("b300", "a650"),
        ("a700", "a0"),
    ]
    shortcuts = [("a1", "x"), ("a2", "x"), ("x", "y"), ("a9", "y"), ("y", "b250")]
    edges = [
        *chains,
        *shortcuts,
        *make_chain_edges("ring", 3),
        ("ring2", "ring0"),
        ("self", "self"),
    ]
    with patch.object(
        graphs, "materialize_counted", wraps=graphs.materialize_counted
    ) as materialize_spy:
        hops = graphs.hops_from(make_edges_df(spark, edges), "a0").collect()
    assert sorted(hops) == sorted(compute_hop_distances(edges, "a0").items())
    assert materialize_spy.call_count < 20


def test_connected_components_handles_long_chains_and_stars(spark):
    star_edges = [("hub", f"leaf{i}") for i in range(200)]
    edges = [
        *make_chain_edges("link", 150),
        *star_edges,
        *star_edges,
        *generate_random_edges(90, 50),
        ("alone", "alone"),
    ]
    undirected_edges = [
        pair for edge in edges if edge[0] != edge[1] for pair in (edge, edge[::-1])
    ]
    components = {}
    for node, label in graphs.connected_components(
        make_edges_df(spark, edges)
    ).collect():
        components.setdefault(label, []).append(node)
    assert sorted(sum(components.values(), [])) == sorted(
        {source for source, _ in undirected_edges}
    )
    for members in components.values():
        assert set(members) == set(compute_hop_distances(undirected_edges, members[0]))


def test_bidirectional_pagination_chain_converges_in_few_iterations(spark):
    forward_edges = make_chain_edges("p", 1_000)
    home_edges = [(page, "home") for page, _ in forward_edges]
    backward_edges = [edge[::-1] for edge in forward_edges]
    edges = [
        *forward_edges,
        *backward_edges,
        *home_edges,
        ("home", "p0"),
        ("home", "p700"),
    ]
    with patch.object(
        graphs, "materialize_counted", wraps=graphs.materialize_counted
    ) as materialize_spy:
        hops = graphs.hops_from(make_edges_df(spark, edges), "home").collect()
    assert sorted(hops) == sorted(compute_hop_distances(edges, "home").items())
    assert materialize_spy.call_count < 20


def test_deep_graph_without_chains_materializes_each_node_once(spark):
    layers = [[f"{depth}{suffix}" for suffix in "abc"] for depth in range(19)]
    edges = [
        (a, b)
        for upper, lower in pairwise([["home"], *layers])
        for a in upper
        for b in lower
    ]
    materialized_counts = []
    original_materialize = graphs.materialize_counted

    def materialize_spy(df, *args):
        materialized_df, row_count = original_materialize(df, *args)
        materialized_counts.append(row_count if "hops" in df.columns else 0)
        return materialized_df, row_count

    with patch.object(graphs, "materialize_counted", materialize_spy):
        hops = graphs.hops_from(make_edges_df(spark, edges), "home").collect()
    assert sorted(hops) == sorted(compute_hop_distances(edges, "home").items())
    assert sum(materialized_counts) == 57
