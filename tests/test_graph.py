import random
from functools import cache

import pytest

from legwork.operators.graph import find_reachable_nodes, compute_topological_levels
from legwork.sources.frames import create_literal_df
from tests.builders import collect_sorted_rows


def _random_edges():
    rng = random.Random(5)
    forward_edges = {tuple(sorted(rng.sample(range(10, 50), 2))) for _ in range(60)}
    return {
        (str(source), str(target))
        for source, target in forward_edges | {(30, 35), (35, 30)}
    }


GRAPHS = {
    "no_edges": set(),
    "only_a_cycle": {("a", "b"), ("b", "a")},
    "chain_with_shortcut": {(f"n{i}", f"n{i + 1}") for i in range(14)} | {("n0", "n3")},
    "random_with_cycle": _random_edges(),
}


def _breadth_first_search(edges, start):
    """Run a pure-Python BFS, returning node -> (hops, smallest predecessor on a shortest path)."""
    visited, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        next_edges = [
            (s, t)
            for s, t in edges
            if s in frontier and t not in visited and t != start
        ]
        frontier = {target for _, target in next_edges}
        visited |= {
            node: (hops, min(s for s, t in next_edges if t == node))
            for node in frontier
        }
    return visited


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def nodes(edges):
    return sorted({"alone"}.union(*edges))


def test_reachable_nodes_match_bfs_from_each_node(spark, edges, nodes):
    starts_df = create_literal_df(spark, [(node,) for node in nodes], "start string")
    reachable_df = find_reachable_nodes(
        create_literal_df(spark, edges, "source string, target string"), starts_df
    )
    expected = [
        (s, node, *path_info)
        for s in nodes
        for node, path_info in _breadth_first_search(edges, s).items()
    ]
    assert collect_sorted_rows(reachable_df, "start", "node", "hops", "via") == sorted(
        expected
    )


def test_topological_levels_are_longest_paths_and_null_when_blocked_by_cycles(
    spark, edges, nodes
):
    cycle_nodes = {
        source
        for source, target in edges
        if source in _breadth_first_search(edges, target)
    }
    blocked = cycle_nodes.union(
        *[_breadth_first_search(edges, node) for node in cycle_nodes]
    )

    @cache
    def get_level(node):
        return max(
            (get_level(source) + 1 for source, target in edges if target == node),
            default=0,
        )

    levels_df = compute_topological_levels(
        create_literal_df(spark, edges, "source string, target string"),
        create_literal_df(spark, [(node,) for node in nodes], "node string"),
    )
    assert collect_sorted_rows(levels_df) == [
        (node, None if node in blocked else get_level(node)) for node in nodes
    ]
