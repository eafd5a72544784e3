"""Test the top-k threshold algorithm against brute-force inner product search."""

import math
import random

import numpy as np
import pytest

from linkscout.llm import queries
from linkscout.llm.threshold_search import quantise, threshold_top_k, top_inner_products
from tests.llm.made_up import sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, sample_dir

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def exact_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    result = []
    candidates = filter_valid_rows(candidate_rows)
    for query_id, query in set(filter_valid_rows(query_rows)):
        products = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in candidates
        ]
        scored = [
            (vec_id, max(1 - 2**63, min(score, 2**63 - 1)))
            for vec_id, score in products
            if vec_id != query_id
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]
        result += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return sorted(result)


@pytest.mark.parametrize("seed", range(40))
def test_breaks_ties_by_row_index_despite_early_termination(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (rng.integers(1, 300), 1 + seed % 4))
    query_vectors = rng.integers(-2, 3, (1 + seed % 3, vectors.shape[1]))
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :5]
    assert (
        threshold_top_k(vectors, query_vectors, 5).rows[:, : len(vectors)] == expected
    ).all()


def test_threshold_prunes_most_rows_in_low_dimensions():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.normal(0, 100, (size, 3)).astype(int) for size in (20_000, 20)
    )
    hits = threshold_top_k(vectors, query_vectors, 5)
    assert (hits.scores == -np.sort(-query_vectors @ vectors.T)[:, :5]).all()
    assert hits.scored.mean() < 0.2 * len(vectors)


@pytest.mark.side_by_side
def test_handles_edge_case_vectors_across_shards_and_blocks(strained):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.choice([3, 4, 4]))])
        for n in range(120)
    ]
    rows += [(n, [3, 3, 3, 3]) for n in range(200, 260)] + [(7, [9, 9, 0, 0])] * 7
    rows += [(None, [5]), (300, None), (301, [1, None]), (302, []), (303, [0, 0, 0, 0])]
    rows += [(304, [2**40, 1]), (305, [2**40, 2]), (306, [-(2**62)]), (307, [1] * 5000)]
    query_rows = rows[::9] + rows[-16:]
    input_dfs = [
        with_conflicting_columns(make_df(strained, data, VECTORS_SCHEMA))
        for data in (query_rows, rows)
    ]
    result_df = top_inner_products(*input_dfs, k=5, shard_rows=20, block_rows=8)
    assert collect_sorted_rows(result_df) == exact_top_k(query_rows, rows, 5)


@pytest.mark.side_by_side
def test_handles_few_candidates_and_empty_inputs(spark):
    vectors_df = make_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 1, skip_own=False)
    ) == [(1, 1, 1, 4), (2, 1, 2, 9)]
    assert (
        top_inner_products(vectors_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, vectors_df, 5).isEmpty()
    )


@pytest.mark.side_by_side
def test_quantise_maps_non_finite_components_to_null(spark):
    rows = [([-0.001, 0.5, math.nan, -math.inf, None],)]
    quantised_df = make_df(spark, rows, "embedding array<float>").select(
        quantise("embedding", 256)
    )
    assert collect_sorted_rows(quantised_df) == [([-1, 128, None, None, None],)]


@pytest.mark.side_by_side
def test_sample_embedding_search_matches_brute_force(spark):
    embeddings = sample_rows("embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = exact_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert (
        collect_sorted_rows(queries.nearest_vectors(spark, sample_dir("sf0.01")))
        == expected
    )
