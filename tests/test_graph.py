"""Test iterative algorithms on small graphs with hubs, long chains and disconnected components."""

import pytest

from linkscout import adjacency_of
from linkscout.graph import reach, scores, structure
from tests import brute_force
from tests.brute_force import random_edges
from tests.support import make_edge_counts, collect_as_dict, collect_sorted_rows

CHAIN = [("0", "c0"), *[(f"c{n}", f"c{n + 1}") for n in range(7)]]
DISCONNECTED_EDGES = [("loop", "loop"), ("x", "y")]
EDGES = random_edges(11, size=70) + CHAIN + DISCONNECTED_EDGES


@pytest.mark.side_by_side
def test_bfs_has_no_depth_limit(session):
    assert collect_sorted_rows(
        reach.compute_bfs_distances(make_edge_counts(session, EDGES), "0")
    ) == brute_force.circles(EDGES, "0")


@pytest.mark.side_by_side
def test_bfs_is_empty_when_source_has_only_a_self_loop(spark):
    assert reach.compute_bfs_distances(make_edge_counts(spark, EDGES), "loop").isEmpty()


@pytest.mark.side_by_side
def test_connected_components_with_long_chain(session):
    edges = EDGES + [(f"n{n + 1}", f"n{n}") for n in range(200)]
    assert collect_sorted_rows(
        structure.components(make_edge_counts(session, edges))
    ) == brute_force.components(edges)


@pytest.mark.side_by_side
def test_core_numbers_match_brute_force(session):
    cores_df = structure.core_numbers(adjacency_of(make_edge_counts(session, EDGES)))
    assert collect_sorted_rows(cores_df) == brute_force.cores(EDGES)


@pytest.mark.side_by_side
def test_reach_estimates_are_exact_for_small_neighborhoods(session):
    successors = brute_force.targets(EDGES)
    expected = [
        (
            node,
            *[
                len(brute_force.distances(successors, node, hops))
                for hops in (1, 2, 3, 4)
            ],
        )
        for node in sorted(successors)
    ]
    assert (
        collect_sorted_rows(
            reach.estimate_reach_counts(make_edge_counts(session, EDGES))
        )
        == expected
    )


@pytest.mark.side_by_side
def test_widest_path_prefers_fewer_hops_when_bottlenecks_tie(spark):
    edges = [("s", "m")] + [("s", "a"), ("a", "m")] * 5 + [("m", "t"), ("t", "s")]
    paths_df = reach.find_widest_paths(make_edge_counts(spark, edges), "s")
    assert collect_sorted_rows(paths_df) == [("a", 5, 1), ("m", 5, 2), ("t", 1, 2)]


@pytest.mark.side_by_side
def test_pagerank_redistributes_dangling_node_scores(spark):
    ranks = collect_as_dict(
        scores.pagerank(
            make_edge_counts(spark, [("a", "b")]), iterations=2, damping=0.5
        )
    )
    assert ranks == pytest.approx({"a": 13 / 32, "b": 19 / 32})
