"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import pytest

from linkscout.llm import queries, substrings
from linkscout.llm.substrings import remove_repeats
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    edge_case_texts,
    random_words,
    sample_rows,
    words,
)
from tests.support import make_df, in_order, collect_sorted_rows, sample_dir


def expected_retained_words(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, original word count, retained words) for each row."""
    first_doc_by_ngram, result = {}, []
    for doc_id, text in in_order(rows):
        tokens, removed_indices = words(text), set()
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(tokens[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        result.append(
            (
                doc_id,
                len(tokens),
                [token for i, token in enumerate(tokens) if i not in removed_indices],
            )
        )
    return in_order(result)


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    result_rows = remove_repeats(documents(spark, rows), window).collect()
    actual = in_order((row.doc_id, row.n_words, words(row.text)) for row in result_rows)
    assert actual == expected_retained_words(rows, window)
    for row in result_rows:
        assert row.n_removed == row.n_words - len(words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.spans)


@pytest.mark.parametrize(
    ("alphabet", "window"), [("abcdefghijklmnopqrst", 2), ("ab", 10)]
)
def test_handles_graphs_with_many_branches_and_cycles(
    strained, monkeypatch, alphabet, window
):
    monkeypatch.setattr(substrings, "_BLOCK_WORDS", 64)
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(70))) for _ in range(50)]
    texts += ["a " * 200, "a " * 30, "a b " * 40, "b a " * 25]
    assert_matches_brute_force(
        strained, [(rng.randrange(40), text) for text in texts], window
    )


@pytest.mark.side_by_side
def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    base = random_words(rng, 200)
    passage = random_words(rng, 60)
    rows = edge_case_texts()
    texts = [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(30)]
    texts += [
        random_words(rng, n) + passage[n : 60 - n] + random_words(rng, 5)
        for n in range(30)
    ]
    rows += [(rng.randrange(2000), rng.choice(" \n\t").join(text)) for text in texts]
    rows.append((3000, "own " + dict(rows)[1007][-900:]))
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.side_by_side
def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "x y z"), (2, " a\tb\nx  y z\nc\n\nd "), (3, "x y"), (4, None)]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), 3), "doc_id", "text", "spans"
    ) == [
        (1, "x y z", []),
        (2, " a\tb\nc\n\nd ", [(2, 5)]),
        (3, "x y", []),
        (4, None, []),
    ]


@pytest.mark.side_by_side
def test_splits_passages_only_at_graph_branches(spark):
    rows = [(1, 1, "a b c d e f g h"), (2, 2, "x y c d e f g z")]
    unitigs_df = substrings._build_unitigs(
        make_df(spark, rows, "passage long, owner long, text string"), 3
    )
    expected_spans = [[[0, 4]], [[2, 7]], [[5, 8]]]
    assert collect_sorted_rows(unitigs_df, "passage", "spans") == [
        (n, spans) for n in (1, 2) for spans in expected_spans
    ]
    assert unitigs_df.select("words").distinct().count() == 5


def test_sample_corpus_deduplication_matches_brute_force(spark, losing_executors):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in expected_retained_words(
            sample_rows("documents", "doc_id", "text"), 13
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, sample_dir("sf0.01")))
        == expected
    )


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
