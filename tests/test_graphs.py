"""Tests for arbitrary-depth graph traversal against pure Python reference implementations."""

from functools import cache
from random import Random
from unittest.mock import Mock

import pytest

from tests.support import assert_rows_equal, make_df
from tieout.distributed import graphs, joins
from tieout.distributed.graphs import (
    find_connected_components,
    compute_topological_levels,
    find_roots,
)


@pytest.fixture(params=["broadcast", "salted"], autouse=True)
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)


def test_find_roots_handles_deep_chains_high_fanout_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 700)} | {n: 350 for n in range(1000, 1300)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2003, 3000: None}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(make_df(spark, "node int, parent int", *parents.items()))
    assert_rows_equal(
        roots_df,
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )


def test_topological_levels_use_longest_path_and_are_null_for_cycles(spark):
    rng = Random(0)
    edges = {(n, rng.randrange(n)) for n in range(1, 40) for _ in range(2)}
    cycle_dependent_edges = {(50, 51), (51, 50), (51, 3), (52, 51), (53, 52), (53, 0)}

    @cache
    def compute_level(node):
        return max(
            (compute_level(parent) + 1 for child, parent in edges if child == node),
            default=0,
        )

    children = [child for child, _ in edges | cycle_dependent_edges]
    expected = [
        (n, children.count(n), compute_level(n) if n < 50 else None)
        for n in set(children)
    ]
    assert_rows_equal(
        compute_topological_levels(
            make_df(spark, "child int, parent int", *edges, *cycle_dependent_edges)
        ),
        expected,
    )


def test_long_dependency_chain_converges_in_few_iterations(spark, monkeypatch):
    iteration_spy = Mock(wraps=graphs._tightened)
    monkeypatch.setattr(graphs, "_tightened", iteration_spy)
    # Every node in the chain also depends on the root. The three-node cycle is a separate component.
    chain = {(n, parent) for n in range(1, 200) for parent in (0, n - 1)}
    cycle = [(-1, -2), (-2, -3), (-3, -1)]
    levels_df = compute_topological_levels(
        make_df(spark, "child int, parent int", *chain, *cycle)
    )
    expected = [(n, min(n, 2), n) for n in range(1, 200)] + [
        (n, 1, None) for n, _ in cycle
    ]
    assert_rows_equal(levels_df, expected)
    assert iteration_spy.call_count <= 10


@pytest.mark.parametrize("one_task_edges", [0, 200, graphs.ONE_TASK_EDGES])
def test_connected_components_of_long_chains_stars_and_random_edges(
    spark, monkeypatch, one_task_edges
):
    monkeypatch.setattr(graphs, "ONE_TASK_EDGES", one_task_edges)
    rng = Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    labels_df = find_connected_components(
        make_df(spark, "node int, neighbour int", *edges, (5000, 5000))
    )
    nodes_by_label = {}
    for node, label in labels_df.collect():
        nodes_by_label.setdefault(label, []).append(node)
    expected = set(map(frozenset, components.values()))
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, expected))
