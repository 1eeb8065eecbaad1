"""Tests that path-doubling graph algorithms match breadth-first search at any depth."""

import random

import pytest

from tablesync.operators import graphs
from tests.support import collect_by_key, create_df, rows

EDGES_SCHEMA = "source int, target int"


def shortest_path_lengths(edges, source):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_reachability_matches_bfs_on_random_cyclic_graph(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(80)}
    expected = [
        (src, dst, hops)
        for src in range(60)
        for dst, hops in shortest_path_lengths(edges, src).items()
    ]
    assert any(src == dst for src, dst, _ in expected)
    assert rows(graphs.find_reachable(create_df(spark, edges, EDGES_SCHEMA))) == sorted(
        expected
    )


def test_cycle_detection_excludes_nodes_between_cycles(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(80)}
    edges |= {(-1, -1), (-1, -2), (-2, -3), (-3, -4), (-4, -3), (-4, 0)}
    expected = [
        (node,) for node in range(-4, 60) if node in shortest_path_lengths(edges, node)
    ]
    assert (
        rows(graphs.find_cycle_nodes(create_df(spark, edges, EDGES_SCHEMA))) == expected
    )


def test_cycle_detection_handles_large_component_without_transitive_closure(spark):
    hub_edges = spark.range(1, 50_001).selectExpr("id AS source", "0L AS target")
    assert (
        graphs.find_cycle_nodes(
            hub_edges.union(hub_edges.select("target", "source"))
        ).count()
        == 50_001
    )


@pytest.mark.parametrize("length", [7, 8, 70])
def test_longest_paths_ignore_shortcuts_and_end_at_cycles(spark, length):
    edges = {(n, n + 1) for n in range(length)} | {
        (0, length),
        (0, -1),
        (-1, -2),
        (-2, -1),
        (-2, -3),
    }
    depths = collect_by_key(
        graphs.longest_paths(create_df(spark, edges, EDGES_SCHEMA)), "target", "depth"
    )
    assert depths == {n: n for n in range(1, length + 1)} | dict.fromkeys([-1, -2, -3])


def test_longest_paths_avoid_join_explosion_on_high_degree_node(spark):
    degree = 100_000
    in_edges = spark.range(1, degree + 1).selectExpr("-id AS source", "0L AS target")
    out_edges = spark.range(1, degree + 1).selectExpr("0L", "id")
    tail_edges = spark.range(degree, degree + 2).selectExpr("id", "id + 1")
    depths = graphs.longest_paths(in_edges.union(out_edges).union(tail_edges))
    assert rows(depths.groupBy("depth").count()) == [
        (1, 1),
        (2, degree),
        (3, 1),
        (4, 1),
    ]


def test_trace_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(1, 1001)]
    cycle_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    roots_df = graphs.trace_roots(
        create_df(
            spark, [*chain_edges, *cycle_edges, (-9, None)], "node int, parent int"
        )
    )
    assert collect_by_key(roots_df, "node", "root", "depth", "root_parent") == {
        **{n: (1, n - 1, 0) for n, _ in chain_edges},
        **{n: (None, None, None) for n, _ in cycle_edges},
        -9: (-9, 0, None),
    }
