"""Test connected components against brute-force pairwise comparison within each bucket."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list, expr

from linkscout.llm.groups import TILE, connected_components, find_linked_groups
from tests.llm.made_up import groups_of
from tests.support import make_df, collect_as_dict


def expected_roots(edges) -> dict:
    return {
        node: min(group)
        for node, group in groups_of(edges).items()
        if node != min(group)
    }


def group_numbers(
    spark, values: dict[int, int], entries: list[tuple]
) -> tuple[dict, list]:
    """Link same-bucket values differing by at most one; return roots and per-tile pair counts."""
    pair_counts = []
    entries_df = make_df(spark, entries, "node bigint, bucket bigint")

    def load_nodes(node_ids):
        texts = [(node, str(value)) for node, value in values.items()]
        buckets = entries_df.groupBy("node").agg(
            collect_list("bucket").alias("buckets")
        )
        buckets = buckets.join(node_ids, "node")
        return make_df(spark, texts, "node bigint, text string").join(buckets, "node")

    def find_edges(left, right):
        pairs = left.alias("a").join(right.alias("b"), TILE).filter("a.turn < b.turn")
        candidates = pairs.filter(
            "a.root != b.root AND arrays_overlap(a.buckets, b.buckets)"
        )
        pair_counts.extend(
            row["count"] for row in candidates.groupBy(*TILE).count().collect()
        )
        return candidates.filter(expr("abs(int(a.text) - int(b.text)) <= 1")).select(
            "a.root", "b.root"
        )

    roots = find_linked_groups(entries_df, load_nodes, find_edges)
    return collect_as_dict(roots), pair_counts


@pytest.mark.side_by_side
def test_connected_components_handles_long_chain_hub_and_self_loop(strained):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*pairwise(chain), *[(900, leaf) for leaf in range(500, 600)], (7000, 7000)]
    assert collect_as_dict(
        connected_components(make_df(strained, edges, "a bigint, b bigint"))
    ) == expected_roots(edges)


@pytest.mark.side_by_side
def test_linked_groups_match_brute_force(strained):
    rng = random.Random(2)
    values = {node: rng.randrange(150) for node in range(150)}
    entries = [(node, bucket) for node in values for bucket in rng.sample(range(5), 2)]
    edges = [
        (src, dst)
        for (src, src_bucket), (dst, dst_bucket) in combinations(entries, 2)
        if src_bucket == dst_bucket and abs(values[src] - values[dst]) <= 1
    ]
    assert group_numbers(strained, values, entries)[0] == expected_roots(edges)


@pytest.mark.side_by_side
def test_large_near_duplicate_group_needs_linear_comparisons_in_small_tiles(spark):
    values = {node: 5 for node in range(3000)} | {-1: 80, -2: 81}
    entries = [(node, bucket) for node in values for bucket in range(4)]
    roots, pair_counts = group_numbers(spark, values, entries)
    assert roots == dict.fromkeys(range(1, 3000), 0) | {-1: -2}
    assert sum(pair_counts) <= 3 * len(values) and max(pair_counts) < 400
