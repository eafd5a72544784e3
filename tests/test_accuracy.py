"""Check plans with no SQL equivalent against brute-force results and held-out sample data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkscout.learning import cold_start
from linkscout.operators.edges import adjacency_of
from linkscout.plans import estimates, evidence, graph, social
from linkscout.plans.inputs import FOCUS_ENTITY
from linkscout.sources.tables import read_table, table_path
from tests import brute_force
from tests.brute_force import pair
from tests.support import (
    make_edge_counts,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*rows.to_pydict().values()))


@pytest.fixture(scope="module")
def lines(data_dir):
    rows = table(data_dir, "edge_lines", "batch_no", "site", "line")
    return [
        (batch, site, tuple(line.split(" ")[:2]))
        for batch, site, line in rows
        if " " in line
    ]


@pytest.fixture(scope="module")
def edges(lines):
    return [edge for _, _, edge in lines]


@pytest.mark.side_by_side
def test_entity_circles_match_brute_force(spark, data_dir, edges):
    assert collect_sorted_rows(
        graph.entity_circles(spark, data_dir)
    ) == brute_force.circles(edges, FOCUS_ENTITY)


@pytest.mark.side_by_side
def test_connected_components_match_brute_force(spark, data_dir, edges):
    assert collect_sorted_rows(
        graph.connected_components(spark, data_dir)
    ) == brute_force.components(edges)


@pytest.mark.side_by_side
def test_core_numbers_match_brute_force(spark, data_dir):
    friendships = table(data_dir, "friendships", "user_id", "friend_id")
    assert collect_sorted_rows(
        social.core_numbers(spark, data_dir)
    ) == brute_force.cores(friendships)


@pytest.mark.side_by_side
def test_approx_jaccard_within_tolerance(spark, data_dir, edges, record_property):
    novel = brute_force.novel(edges)
    neighbors = brute_force.neighbors(novel, loops=True)
    rows = collect_sorted_rows(estimates.approx_jaccard_rank(spark, data_dir))
    assert {(a, b): weight for a, b, weight, _ in rows} == novel
    errors = [
        abs(estimate - brute_force.jaccard(neighbors[a], neighbors[b]))
        for a, b, _, estimate in rows
    ]
    record_property("mean and greatest error", (np.mean(errors), max(errors)))
    assert np.quantile(errors, 0.95) <= 0.1 and np.mean(errors) <= 0.04
    assert all(estimate == 1 for a, b, _, estimate in rows if a == b)


@pytest.mark.side_by_side
def test_approx_circle_sizes_within_tolerance(spark, data_dir, edges):
    successors = brute_force.targets(edges)
    rows = collect_sorted_rows(estimates.approx_circle_sizes(spark, data_dir))
    assert [code for code, *_ in rows] == sorted(successors)
    within_tolerance = []
    for code, *approx_sizes in rows:
        assert 1 <= approx_sizes[0] <= approx_sizes[1] <= approx_sizes[2]
        distances = brute_force.distances(successors, code, limit=4).values()
        exact_sizes = [
            sum(distance <= hops for distance in distances) for hops in (2, 3, 4)
        ]
        within_tolerance.append(
            [
                abs(estimate - n) <= max(0.1 * n, 2)
                for estimate, n in zip(approx_sizes, exact_sizes)
            ]
        )
    assert np.mean(within_tolerance, axis=0).min() >= 0.95


@pytest.mark.side_by_side
def test_approx_discovery_size_within_tolerance(spark, data_dir, lines):
    rows = collect_sorted_rows(estimates.approx_discovery_size(spark, data_dir))
    assert [row[0] for row in rows] == [None, *sorted({site for _, site, _ in lines})]
    for site_filter, walk_count, known_count, candidate_count in rows:
        site_edges = [edge for _, site, edge in lines if site_filter in (None, site)]
        weights = brute_force.walk_weights(site_edges)
        assert walk_count == weights.total()
        assert known_count == pytest.approx(
            len(brute_force.edge_weights(site_edges)), rel=0.05, abs=3
        )
        assert candidate_count == pytest.approx(len(weights), rel=0.05, abs=3)


@pytest.mark.side_by_side
def test_approx_weight_quantiles_within_rank_tolerance(spark, data_dir, edges):
    weights_by_side = {
        "known": sorted(brute_force.edge_weights(edges).values()),
        "candidate": sorted(brute_force.walk_weights(edges).values()),
    }
    rows = collect_sorted_rows(estimates.approx_weight_quantiles(spark, data_dir))
    assert len(rows) == 8
    for side, per_mille, weight, pair_count in rows:
        assert (
            pair_count == len(weights_by_side[side]) and weight in weights_by_side[side]
        )
        assert (
            bisect_left(weights_by_side[side], weight) / pair_count
            <= per_mille / 1000 + 0.0005
        )
        assert (
            bisect_right(weights_by_side[side], weight) / pair_count
            >= per_mille / 1000 - 0.0005
        )


@pytest.mark.side_by_side
def test_approx_heavy_pairs_match_exact_counts(spark, data_dir, edges):
    weights = brute_force.edge_weights(edges)
    expected = {
        node_pair: n for node_pair, n in weights.items() if n * 1000 >= len(edges)
    }
    assert (
        expected
        and collect_as_dict(estimates.approx_heavy_pairs(spark, data_dir)) == expected
    )


@pytest.mark.side_by_side
def test_witness_samples_are_valid_and_unbiased(spark, data_dir, record_property):
    obs_ids_by_pair = defaultdict(lambda: defaultdict(set))
    columns = ["obs_id", "first_code", "second_code", "finding"]
    for obs_id, first_code, second_code, finding in table(
        data_dir, "co_diagnoses", *columns
    ):
        obs_ids_by_pair[pair(first_code, second_code)][finding].add(obs_id)
    rows = collect_sorted_rows(evidence.sampled_witnesses(spark, data_dir))
    assert len(rows) == len(obs_ids_by_pair)
    percent_ranks = []
    for a, b, positive_count, negative_count, positive_sample, negative_sample in rows:
        samples = [
            ("confirmed", positive_count, positive_sample),
            ("ruled_out", negative_count, negative_sample),
        ]
        for finding, count, sample in samples:
            population = sorted(obs_ids_by_pair[a, b][finding])
            assert count == len(population) and len(sample) == min(5, count)
            assert sample == sorted(set(sample) & set(population))
            percent_ranks += [
                population.index(sampled_id) / (count - 1)
                for sampled_id in sample
                if count > 5
            ]
    record_property("mean place", np.mean(percent_ranks))
    assert 0.45 <= np.mean(percent_ranks) <= 0.55


@pytest.mark.side_by_side
def test_word_rules_beat_popularity_baseline_on_held_out_codes(
    spark, data_dir, edges, record_property
):
    neighbors = brute_force.neighbors(edges)
    held_out = set(random.Random(1).sample(sorted(neighbors), 150))
    train_edges = [edge for edge in edges if not held_out & set(edge)]
    vocabulary_df = cold_start.extract_entity_words(
        read_table(spark, data_dir, "disease_names"),
        read_table(spark, data_dir, "disease_descriptions"),
    )
    rules = cold_start.fit_word_rules(
        vocabulary_df, adjacency_of(make_edge_counts(spark, train_edges))
    )
    suggestions_df = cold_start.suggest_from_words(
        vocabulary_df.filter(vocabulary_df.node.isin(held_out)), rules
    )
    model_precision = np.mean(
        [
            other in neighbors[node]
            for node, other in collect_sorted_rows(suggestions_df, "node", "other")
        ]
    )
    popular_codes = sorted(
        neighbors.keys() - held_out, key=lambda code: -len(neighbors[code])
    )[:4]
    baseline_precision = np.mean(
        [other in neighbors[node] for node in held_out for other in popular_codes]
    )
    record_property("precision", (baseline_precision, model_precision))
    assert model_precision >= 2 * baseline_precision
