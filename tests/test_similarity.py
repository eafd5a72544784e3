"""Test Jaccard similarity and undirected link discovery, with and without skew handling for hubs."""

from itertools import combinations

import pytest

from linkscout import adjacency_of, rank_by_jaccard
from linkscout.operators import undirected
from linkscout.operators.similarity import sort_by_similarity
from tests import brute_force
from tests.brute_force import jaccard, random_edges
from tests.support import (
    make_edge_counts,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
)

LINKS_SCHEMA = "src string, dst string"
KNOWN = [
    ("1", "2"),
    ("1", "3"),
    ("10", "2"),
    ("10", "3"),
    ("10", "9"),
    ("2", "3"),
    ("2", "4"),
]
NOVEL = [
    ("1", "10"),
    ("10", "10"),
    ("10", "4"),
    ("2", "9"),
    ("3", "4"),
    ("3", "9"),
    ("9", "9"),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("links", "entity", "expected"),
    [
        (NOVEL, 10, [("10", "10", 1), ("1", "10", 1 / 3), ("10", "4", 1 / 4)]),
        (
            KNOWN,
            "2",
            [("2", "3", 2 / 5), ("1", "2", 1 / 5), ("10", "2", 1 / 6), ("2", "4", 0)],
        ),
        (KNOWN, "x' OR true --", []),
    ],
)
def test_ranks_links_for_single_entity(spark, links, entity, expected):
    ranked_df = rank_by_jaccard(
        make_df(spark, links, LINKS_SCHEMA), "src", "dst", entity
    )
    assert [tuple(row) for row in ranked_df.collect()] == expected


@pytest.mark.side_by_side
def test_full_ranking_keeps_duplicates_and_drops_null_endpoints(session):
    edges = random_edges(5, size=200, hubs=2)
    adjacency = brute_force.neighbors(edges, loops=True)
    ranked_df = rank_by_jaccard(
        make_df(session, [*edges, ("0", None)], LINKS_SCHEMA), "src", "dst"
    )
    expected = [(a, b, jaccard(adjacency[a], adjacency[b])) for a, b in edges]
    assert [tuple(row) for row in ranked_df.collect()] == sorted(
        expected, key=lambda r: (-r[2], r)
    )


@pytest.mark.side_by_side
def test_scores_sort_numerically(spark):
    scores_df = make_df(spark, [(0.9,), (0.0005,), (1.0,)], "jaccard_sim double")
    assert [score for (score,) in sort_by_similarity(scores_df).collect()] == [
        1.0,
        0.9,
        0.0005,
    ]


def make_social_graph(seed: int) -> list[tuple]:
    """Generate random edges plus follower nodes whose only common neighbors are one to three hubs."""
    follower_edges = [
        (f"f{n:02}", str(hub)) for n in range(18) for hub in range(n % 3 + 1)
    ]
    return (
        random_edges(seed, nodes=40, size=70, hubs=3)
        + follower_edges
        + [("f00", "f01")]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("seed", [1, 2])
def test_suggestions_match_brute_force(session, seed):
    edges = make_social_graph(seed)
    adjacency = brute_force.neighbors(edges)
    expected = []
    for node, neighbors in sorted(adjacency.items()):
        non_neighbors = adjacency.keys() - neighbors - {node}
        top_candidates = sorted(
            (-len(neighbors & adjacency[other]), other) for other in non_neighbors
        )[:4]
        expected += [
            (node, rank, other, -n)
            for rank, (n, other) in enumerate(top_candidates, 1)
            if n
        ]
    suggestions_df = undirected.suggest_neighbors(
        adjacency_of(make_edge_counts(session, edges))
    )
    assert (
        collect_sorted_rows(suggestions_df, "node", "rank", "other", "shared")
        == expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("threshold", "min_shared"), [(0.5, 1), (0.2, 2), (1, 1)])
def test_similar_nodes_match_brute_force(session, threshold, min_shared):
    edges = make_social_graph(3)
    adjacency = brute_force.neighbors(edges)
    expected = {
        (a, b): jaccard(adjacency[a], adjacency[b])
        for a, b in combinations(sorted(adjacency), 2)
        if len(adjacency[a] & adjacency[b]) >= min_shared
        and jaccard(adjacency[a], adjacency[b]) >= threshold
    }
    similar_df = undirected.find_similar_nodes(
        adjacency_of(make_edge_counts(session, edges)), threshold, min_shared
    )
    assert (
        expected
        and collect_as_dict(similar_df, "a_node", "b_node", "jaccard_sim") == expected
    )
