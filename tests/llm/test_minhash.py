"""Test near-duplicate detection against exact pairwise Jaccard similarity."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from linkscout.llm import groups, queries
from linkscout.llm.minhash import (
    CirculantMinHash,
    DocumentSimilarity,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    groups_of,
    edge_case_texts,
    random_words,
    sample_rows,
    words,
)
from tests.support import in_order, collect_sorted_rows, sample_dir

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts if tokens}


def exact_groups(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_idx)
    candidate_pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    components = groups_of(
        (a, b)
        for a, b in candidate_pairs
        if (100 + threshold_pct) * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    result = []
    for row_idx, (doc_id, _) in enumerate(rows):
        component_id = min(
            {rows[member][0] for member in components.get(row_idx, [row_idx])} - {None},
            default=None,
        )
        result.append(
            (doc_id, len(shingle_sets[row_idx]), component_id, doc_id == component_id)
        )
    return in_order(result)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(coordinates=40, universe=97)
    members = np.array(random.Random(0).sample(range(97), 12), np.uint64)
    initial_perm, circulant_perm = minhash.permutations
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[members]].min()
        for shift in range(40)
    ]
    assert list(minhash.signature(members)) == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**63, size=1000, dtype=np.uint64)
    minhash = CirculantMinHash(coordinates=4000)
    matches = minhash.signature(hashes[:800]) == minhash.signature(hashes[200:])
    assert matches.mean() == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.99, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    bands, rows_per_band = DocumentSimilarity(threshold=threshold).banding()
    assert (
        bands * rows_per_band <= 384 and (1 - threshold**rows_per_band) ** bands <= 1e-6
    )


@pytest.mark.side_by_side
def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(strained):
    rng = random.Random(3)
    base = random_words(rng, 90)
    chain = [random_words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    tokens = [f"w{n}" for n in range(22)]
    at_threshold = [tokens, tokens[:19]]
    below_threshold = [tokens[::-1], tokens[:3:-1]]
    case_variants = [["É", "x", "Y"], ["É", "X", "y"], ["é", "x", "y"]]
    clustered_docs = [
        apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(70)
    ]
    clustered_docs += [
        chain[0][::-1] + random_words(rng, rng.randint(4, 30)) for _ in range(40)
    ]
    texts = [
        " ".join(text)
        for text in [
            *clustered_docs,
            *chain,
            *at_threshold,
            *below_threshold,
            *case_variants,
        ]
    ]
    rows = [*zip(rng.sample(range(500), len(texts)), texts), *edge_case_texts()]
    rows.append((999, max((text or "" for _, text in rows), key=len) + " more"))
    result_df = near_duplicates(documents(strained, rows), DocumentSimilarity(3, 0.85))
    assert collect_sorted_rows(result_df, *COLUMNS) == exact_groups(rows, 3, 85)


def test_shared_passage_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_links_in_tiles = groups._links_in_tiles

    def spy_links_in_tiles(members_df, *args):
        pair_counts.append(
            members_df.groupBy("pivot")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )
        return original_links_in_tiles(members_df, *args)

    monkeypatch.setattr(groups, "_links_in_tiles", spy_links_in_tiles)
    passage = random_words(rng, 80)
    rows = [(n, " ".join(passage + random_words(rng, 12))) for n in range(1500)]
    assert (
        near_duplicates(documents(spark, rows), DocumentSimilarity(3, 0.85))
        .filter("NOT kept")
        .isEmpty()
    )
    assert (pair_counts[-1] or 0) < 10 * len(rows)


@pytest.mark.side_by_side
def test_sample_corpus_groups_match_brute_force(spark):
    result_df = queries.near_duplicate_groups(spark, sample_dir("sf0.01"))
    assert result_df.columns == COLUMNS
    assert collect_sorted_rows(result_df) == exact_groups(
        sample_rows("documents", "doc_id", "text"), 3, 85
    )


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(4), 100))
    docs_df = documents(
        spark, [(2, text), (2, text), (3, text + " more"), (4, None), (5, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(2,), (4,), (5,)]


@pytest.mark.side_by_side
def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
