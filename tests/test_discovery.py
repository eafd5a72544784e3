"""Check known, candidate and novel relations against hand-computed and brute-force results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linkscout import Caps, HookBundle, Hooks, python_validator, python_witness, rules
from linkscout.operators import discovery, walks
from tests import brute_force
from tests.brute_force import pair, random_edges
from tests.support import (
    make_edge_counts,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
)

LINES = ["1 2", "1 2", "2 3", "2 10", "3 10", "10 9", "9 10", "4 2", "1 3"]
EDGES = [tuple(line.split()) for line in LINES]
WEIGHT_COLUMNS = ("a_node", "b_node", "_weight")


def parse_weights(text: str) -> dict:
    return {(a, b): int(n) for a, b, n in (item.split() for item in text.split(","))}


@pytest.mark.side_by_side
def test_known_relations_merge_both_directions_and_sort_ids_as_strings(spark):
    known_df = discovery.known_relations(make_edge_counts(spark, EDGES))
    assert collect_as_dict(known_df, *WEIGHT_COLUMNS) == parse_weights(
        "1 2 2, 1 3 1, 10 2 1, 10 3 1, 10 9 2, 2 3 1, 2 4 1"
    )
    assert collect_sorted_rows(
        known_df.select("_positive_witness", "_negative_witness").distinct()
    ) == [([], [])]


@pytest.mark.side_by_side
def test_candidates_respect_edge_direction(spark):
    candidates = collect_as_dict(
        discovery.candidate_relations(make_edge_counts(spark, EDGES)), *WEIGHT_COLUMNS
    )
    expected = "1 10 3, 1 3 2, 10 10 1, 10 2 1, 10 4 1, 2 9 1, 3 4 1, 3 9 1, 9 9 1"
    assert candidates == parse_weights(expected)


@pytest.mark.side_by_side
def test_discover_excludes_known_pairs(spark):
    novel = collect_as_dict(discovery.discover(make_edge_counts(spark, EDGES)))
    assert novel == parse_weights("1 10 3, 10 10 1, 10 4 1, 2 9 1, 3 4 1, 3 9 1, 9 9 1")


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("caps", "expected"),
    [
        (Caps(3, 3), {}),
        (Caps(2, 2), {("a", "c"): 1}),
        (Caps(None, 2), {}),
        (Caps(2, 1), {}),
    ],
)
def test_known_pair_at_cap_is_reported_as_novel(spark, caps, expected):
    edges_df = make_edge_counts(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("a", "c")])
    assert collect_as_dict(discovery.discover(edges_df, caps=caps)) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.sampled_from(["9", "10", "", "x", None])] * 2), max_size=25)
)
def test_discover_on_reversed_multigraph_matches_brute_force(spark, edges):
    reversed_df = make_edge_counts(spark, [edge[::-1] for edge in edges])
    actual = collect_as_dict(discovery.discover(reversed_df, caps=Caps(3, 6)))
    assert actual == brute_force.novel(edges, 3, 6)


@pytest.mark.side_by_side
def test_hub_tiling_preserves_results(session):
    edges = random_edges(1, size=300, hubs=2)
    assert collect_as_dict(
        discovery.discover(make_edge_counts(session, edges))
    ) == brute_force.novel(edges)


@pytest.mark.side_by_side
def test_discover_for_matches_full_discovery_filtered_by_entity(session):
    edges = random_edges(2)
    entity_codes = ["0", "5", "", "absent"]
    entities_df = make_df(session, [(code,) for code in entity_codes], "entity string")
    expected = {
        (entity, other): weight
        for node_pair, weight in brute_force.novel(edges, 3, 9).items()
        for entity, other in (node_pair, node_pair[::-1])
        if entity in entity_codes
    }
    result_df = discovery.discover_for(
        make_edge_counts(session, edges), entities_df, Caps(3, 9)
    )
    assert collect_as_dict(result_df) == expected


@pytest.mark.side_by_side
def test_counts_walks_between_requested_pairs(session):
    edges = random_edges(3)
    requested_pairs = {pair(*edge) for edge in random_edges(4)} | {
        ("0", "0"),
        ("0", "absent"),
    }
    pairs_df = make_df(session, requested_pairs, "a_node string, b_node string")
    expected = {
        node_pair: n
        for node_pair, n in brute_force.walk_weights(edges).items()
        if node_pair in requested_pairs
    }
    assert (
        collect_as_dict(
            walks.count_walks_between(pairs_df, make_edge_counts(session, edges))
        )
        == expected
    )


@pytest.mark.side_by_side
def test_unset_candidate_witnesses_fall_back_to_known_hooks(spark):
    hooks = HookBundle(
        Hooks(rules.make_constant_witness("seen")),
        Hooks(validator=rules.make_min_count_validator("seen", 2)),
    )
    assert collect_as_dict(
        discovery.discover(make_edge_counts(spark, EDGES), hooks)
    ) == parse_weights("1 10 3")


@pytest.mark.side_by_side
def test_known_pair_failing_validation_is_treated_as_unknown(spark):
    known_hooks = Hooks(validator=lambda positive, negative: lit(False))
    candidate_hooks = Hooks(
        negative=python_witness(lambda row: row.b_node if row.a_node != "1" else None),
        validator=python_validator(lambda positive, negative: not negative),
    )
    novel_df = discovery.discover(
        make_edge_counts(spark, EDGES), HookBundle(known_hooks, candidate_hooks)
    )
    assert collect_as_dict(novel_df) == parse_weights("1 10 3, 1 3 2")


@pytest.mark.side_by_side
def test_large_edge_counts_do_not_overflow(spark):
    rows = [("a", "a", 10**13), ("a", "b", 10**12), ("b", "c", 1), ("c", "d", 2)]
    edges_df = make_df(spark, rows, "src string, dst string, edges bigint")
    assert collect_as_dict(discovery.discover(edges_df)) == {("b", "d"): 2}
    assert collect_as_dict(
        discovery.candidate_relations(edges_df), *WEIGHT_COLUMNS
    ) == {("b", "d"): 2}
