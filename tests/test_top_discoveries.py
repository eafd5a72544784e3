"""Test top-k discoveries on graphs with hub nodes against a brute-force ranking of all pairs."""

import random

import pytest

from linkscout import Caps, strongest_discoveries, strongest_links
from linkscout.operators import top_discoveries
from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from tests import brute_force
from tests.brute_force import random_edges
from tests.support import make_edge_counts, make_df, collect_sorted_rows, settings


def make_hub_graph(seed: int, num_hubs: int, weights: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    edges = [
        edge for edge in random_edges(seed, 100, 60, num_hubs) if "007" not in edge
    ]
    for hub in map(str, range(num_hubs)):
        for node in map(str, range(130)):
            edges += [(node, hub)] * rng.choice(weights) + [(hub, node)] * rng.choice(
                weights
            )
    return [edge for edge in edges if all(endpoint.isdigit() for endpoint in edge)]


GRAPHS = {
    "all ties": (make_hub_graph(1, 1, [1]), Caps()),
    "two hubs": (make_hub_graph(2, 2, [0, 1, 1, 2, 3, 5]), Caps(None, None)),
    "low caps": (make_hub_graph(3, 1, [0, 1, 1, 2, 3, 9]), Caps(4, 7)),
    "many hubs": (make_hub_graph(4, 9, [0, 0, 0, 0, 1, 1, 1, 2]), Caps(4, 12)),
}


@pytest.fixture(params=GRAPHS)
def graph(request, spark, monkeypatch):
    """Yield edge counts, caps and all novel pairs in rank order, with full discovery disabled."""
    edges, caps = GRAPHS[request.param]
    monkeypatch.delattr(top_discoveries, "discover")
    monkeypatch.delattr(top_discoveries, "novel_links")
    novel_pairs = brute_force.novel(edges, caps.known or 10**9, caps.candidate or 10**9)
    with settings(spark, {TILE_ROWS_CONF_KEY: 900}):
        yield make_edge_counts(spark, edges), caps, sorted(
            novel_pairs.items(), key=lambda kv: (-kv[1], kv[0])
        )


def test_strongest_discoveries_breaks_integer_id_ties_lexicographically(graph):
    counts_df, caps, novel_pairs = graph
    bigint_counts_df = counts_df.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "edges"
    )
    actual = strongest_discoveries(bigint_counts_df, 150, caps).collect()
    assert [((a, b), weight) for a, b, weight in actual] == novel_pairs[:150]


def test_strongest_links_returns_top_k_per_entity(spark, graph):
    counts_df, caps, novel_pairs = graph
    entity_ids = sorted(map(str, range(120)))
    expected = []
    for entity in entity_ids:
        links = [
            (b if a == entity else a, weight)
            for (a, b), weight in novel_pairs
            if entity in (a, b)
        ]
        expected += [(entity, rank, *link) for rank, link in enumerate(links[:4], 1)]
    entities_df = make_df(spark, [(entity,) for entity in entity_ids], "entity string")
    assert (
        collect_sorted_rows(strongest_links(counts_df, caps=caps, entities=entities_df))
        == expected
    )
