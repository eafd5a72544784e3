"""Test estimators on small graphs, using sketches small enough to force approximation."""

import pytest

from linkscout.operators.sketches import (
    estimate_discovery_size,
    estimate_overlap,
    find_heavy_hitter_pairs,
    estimate_weight_quantiles,
)
from tests import brute_force
from tests.brute_force import jaccard, random_edges
from tests.support import (
    make_edge_counts,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
)

GRAPH_COUNTS_SCHEMA = "graph string, src string, dst string, edges bigint"


@pytest.mark.side_by_side
def test_size_estimate_returns_total_row_for_empty_input(spark):
    assert collect_sorted_rows(
        estimate_discovery_size(make_df(spark, [], GRAPH_COUNTS_SCHEMA), "graph")
    ) == [(None, 0, 0, 0)]


@pytest.mark.side_by_side
def test_heavy_hitter_threshold_is_inclusive_and_counts_both_directions(spark):
    edges = [("", "é")] * 50 + [("é", "")] * 50 + [("x", "x")] * 99
    edges += [(str(n), "hub") for n in range(801)]
    heavy_hitters_df = find_heavy_hitter_pairs(
        make_df(spark, edges, "src string, dst string"), one_in=10
    )
    assert collect_as_dict(heavy_hitters_df) == {("", "é"): 100}


@pytest.mark.side_by_side
def test_quantiles_return_observed_weights_and_skip_empty_groups(spark):
    edges = [(f"from{n}", f"to{n}") for n in range(1, 11) for _ in range(n * n)]
    quantiles_df = estimate_weight_quantiles(make_edge_counts(spark, edges), [450, 999])
    assert collect_sorted_rows(quantiles_df) == [
        ("known", 450, 25, 10),
        ("known", 999, 100, 10),
    ]


@pytest.mark.side_by_side
def test_overlap_error_is_bounded_when_neighborhoods_exceed_sketch_size(spark):
    pairs = sorted(
        {brute_force.pair(*edge) for edge in random_edges(6, nodes=150, size=12_000)}
    )
    adjacency = brute_force.neighbors(pairs, loops=True)
    estimates = collect_as_dict(
        estimate_overlap(make_df(spark, pairs, "a_node string, b_node string"), 48)
    )
    errors = [
        abs(estimates[a, b] - jaccard(adjacency[a], adjacency[b])) for a, b in pairs
    ]
    assert 0 < sum(errors) / len(errors) < 0.5 / 48**0.5


@pytest.mark.side_by_side
def test_sampled_candidate_estimate_handles_multiple_walks_per_pair(spark):
    graphs = {
        "sparse": random_edges(7, 3000, 6000, hubs=300),
        "dense": random_edges(8, 100, 6000),
    }
    rows = [(name, *edge, 1) for name, edges in graphs.items() for edge in set(edges)]
    counts_df = make_df(spark, rows, GRAPH_COUNTS_SCHEMA)
    estimates = collect_as_dict(
        estimate_discovery_size(counts_df, "graph", min_sample=1000),
        "graph",
        "candidate_estimate",
    )
    graphs[None] = graphs["sparse"] + graphs["dense"]
    exact_counts = {
        name: len(brute_force.walk_weights(edges)) for name, edges in graphs.items()
    }
    assert estimates != exact_counts and estimates == pytest.approx(
        exact_counts, rel=3 / 1000**0.5
    )
