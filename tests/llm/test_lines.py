"""Test fuzzy line deduplication against reference SimHash and brute-force edit distances."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, raise_error

from linkscout.llm.lines import (
    LineSimilarity,
    dedup_lines,
    is_edit_similar,
    normalise_line,
    simhash,
)
from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    groups_of,
    edge_case_texts,
    random_words,
)
from tests.support import make_df, in_order, collect_as_dict, collect_sorted_rows

COLUMNS = ["doc.doc_id", "text", "n_lines", "n_removed"]


def normal(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def edit_distance(left: str, right: str) -> int:
    code_points = np.array([*map(ord, right)])
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_similar(left: str, right: str) -> bool:
    return 10 * edit_distance(left, right) <= max(len(left), len(right))


def compute_simhash_blocks(
    spark, lines, similarity: LineSimilarity
) -> dict[str, list[int]]:
    df = make_df(spark, [(line, line) for line in lines], "line string, text string")
    return collect_as_dict(simhash(df, similarity))


def with_typos(rng: random.Random, line: str, num_edits: int, edit_types: str) -> str:
    """Apply evenly spaced synthetic insertions, deletions or substitutions, then normalise."""
    for pos in [
        len(line) * (2 * n + 1) // (2 * num_edits) for n in reversed(range(num_edits))
    ]:
        edit_type = rng.choice(edit_types)
        char = rng.choice("7ж\U00020000")
        line = line[:pos] + char * (edit_type != "d") + line[pos + (edit_type != "i") :]
    return normal(line)


def assert_matches_brute_force(spark, lines: list[str], percent: int = 90) -> None:
    rows = list(enumerate(dict.fromkeys(lines)))
    df = make_df(spark, rows, "n long, text string")
    pairs = df.crossJoin(broadcast(df.toDF("m", "other"))).where("n < m")
    max_length = "greatest(length(text), length(other))"
    similar_pairs = pairs.where(
        f"100 * levenshtein(text, other) <= {100 - percent} * {max_length}"
    )
    duplicate_ids = {
        n
        for n, group in groups_of(collect_sorted_rows(similar_pairs, "n", "m")).items()
        if n > min(group)
    }
    result_df = dedup_lines(
        documents(spark, rows), LineSimilarity(threshold=percent / 100)
    )
    assert len(rows) / 4 < len(duplicate_ids)
    assert {
        n
        for (n,) in collect_sorted_rows(result_df.where("n_removed = 1"), "doc.doc_id")
    } == duplicate_ids


@pytest.mark.side_by_side
@pytest.mark.parametrize("percent", [90, 70])
def test_finds_near_duplicates_with_scattered_edits_up_to_threshold(spark, percent):
    rng, lines = random.Random(6), []
    for size in [*range(8, 30), 40, 60, 100]:
        for edit_types in ("i", "d", "s", "ids"):
            line = " ".join(random_words(rng, size))
            max_edits = (
                len(line) * (100 - percent) // (percent if edit_types == "i" else 100)
            )
            lines += [
                line,
                *[
                    with_typos(rng, line, max_edits + extra, edit_types)
                    for extra in (0, 1)
                ],
            ]
        line = " ".join(random_words(rng, size))
        max_edits = len(line) * (100 - percent) // 100
        lines += [line, normal(line[max_edits:]), normal(line[:-max_edits])]
        lines += [normal(("7" * (max_edits // 2) + line)[: len(line)])]
    assert_matches_brute_force(spark, lines, percent)


@pytest.mark.side_by_side
def test_finds_short_near_duplicates_for_any_edit_type_and_position(spark):
    # Synthetic web page boilerplate. The lines in the last pair have seven and eight words.
    lines = [
        "9 comments posted under this article",
        "10 comments posted under this article",
    ]
    lines += [
        "subscribe to our weekly newsletter",
        "subscribe to your weekly newsletter",
    ]
    lines += [
        "send this story to friend by mail",
        "send this story to a friend by mail",
    ]
    rng = random.Random(8)
    for size in range(8, 23):
        for pos in range(size):
            for inserted, num_deleted in (("ж", 0), ("", 1), ("ж", 1)):
                line = "".join(random_words(rng, size))[:size]
                lines += [line, line[:pos] + inserted + line[pos + num_deleted :]]
    assert_matches_brute_force(spark, lines)


@pytest.mark.side_by_side
def test_matches_equal_length_lines_across_tiles(spark):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set(TILE_ROWS_CONF_KEY, "80")
    lines = [" ".join(random_words(rng, 30))[:69] + "x" for _ in range(50)]
    assert_matches_brute_force(
        session, lines + [with_typos(rng, line, 7, "s") for line in lines]
    )


@pytest.mark.side_by_side
def test_normalise_line_collapses_separators_to_single_space(spark):
    rng = random.Random(5)
    alphabet = "aZé7  ,\t\xa0\u0301\U00020000\U0001f912"
    lines = {"".join(rng.choices(alphabet, k=n)) for n in range(99)}
    df = make_df(spark, [(line,) for line in lines], "line string")
    assert collect_as_dict(df.withColumn("text", normalise_line("line"))) == {
        line: normal(line) for line in lines
    }


@pytest.mark.side_by_side
def test_simhash_bits_are_majority_vote_of_distinct_bigrams_outside_each_section(spark):
    words = random_words(random.Random(0), 3000)
    expected = []
    bigrams = list(dict.fromkeys(zip([None, *words], words)))
    section_size = len(bigrams) // 3
    for block in range(3):
        features = (
            bigrams[: section_size * block]
            + bigrams[len(bigrams) - section_size * (2 - block) + 1 :]
        )
        df = make_df(spark, features, "before string, word string")
        hashes = np.array(df.selectExpr("xxhash64(before, word)").collect())
        bits = [bit for bit in range(44) if (hashes >> bit & 1).mean() > 0.5]
        expected.append(sum(1 << bit for bit in bits) + (block << 44))
    line = " ".join(words)
    assert compute_simhash_blocks(
        spark, [line], LineSimilarity(blocks=3, block_bits=44)
    ) == {line: expected}


@pytest.mark.side_by_side
def test_simhash_blocks_collide_for_single_edits_but_not_unrelated_lines(spark):
    rng = random.Random(3)
    originals = [random_words(rng, size) for size in range(8, 108) for _ in range(3)]
    substitutions = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, 1)))
        for words in originals
    ]
    insertions, typos = [], []
    for words in originals:
        pos = rng.randint(0, len(words))
        insertions.append(
            (" ".join(words), " ".join([*words[:pos], "added", *words[pos:]]))
        )
        short_line = " ".join(
            "".join(random_words(rng, 3)).ljust(7, "o")
            for _ in range(rng.randint(3, 7))
        )
        pos = rng.randrange(len(short_line))
        typos.append((short_line, f"{short_line[:pos]}7{short_line[pos + 1 :]}"))
    lines = {line for pair in substitutions + insertions + typos for line in pair}
    blocks = compute_simhash_blocks(spark, lines, LineSimilarity())

    def compute_recall(pairs: list[tuple[str, str]]) -> float:
        return np.mean(
            [bool(set(blocks[left]) & set(blocks[right])) for left, right in pairs]
        )

    assert (
        compute_recall(substitutions) == compute_recall(typos) == 1
        and compute_recall(insertions) >= 0.75
    )
    unrelated_blocks = [
        block for line, _ in substitutions + typos for block in blocks[line]
    ]
    assert len(set(unrelated_blocks)) == len(unrelated_blocks)


@pytest.mark.side_by_side
def test_repeated_phrase_does_not_cause_simhash_collisions(spark):
    rng = random.Random(4)
    lines = [" ".join(random_words(rng, 80) + ["buy", "now"] * 300) for _ in range(100)]
    blocks = sum(compute_simhash_blocks(spark, lines, LineSimilarity()).values(), [])
    assert len(set(blocks)) == len(blocks)


@pytest.mark.side_by_side
def test_deduplicates_footers_differing_only_by_year(spark):
    rows = [
        (n, f"Copyright {2020 + n} Example Press\n{'abc'[n] * 30}") for n in range(3)
    ]
    actual = collect_as_dict(dedup_lines(documents(spark, rows)), "doc.doc_id", "text")
    assert actual == {0: rows[0][1], 1: "b" * 30, 2: "c" * 30}


@pytest.mark.side_by_side
def test_edit_similarity_bounds_agree_with_exact_distance(spark):
    rng = random.Random(1)
    long_line = " ".join(random_words(rng, 500))
    pairs = [("abcdéfghij", "abcdéfghiX"), ("abcdéfghi", "abcdéfghX"), ("a", "a" * 30)]
    pairs += [
        (long_line, variant)
        for variant in (
            long_line[1:],
            long_line[200:],
            long_line[400:],
            long_line[::-1],
        )
    ]
    words = random_words(rng, 20)
    variants = [
        apply_random_edits(rng, words, rng.randint(0, 4))[: rng.randint(18, 20)]
        for _ in range(200)
    ]
    pairs += {(" ".join(words), " ".join(variant)) for variant in variants}
    similar_col = is_edit_similar(col("one"), col("other"), 0.9)
    actual = collect_as_dict(
        make_df(spark, pairs, "one string, other string").withColumn(
            "similar", similar_col
        )
    )
    assert actual == {pair: is_similar(*pair) for pair in pairs}


def test_rejects_unrelated_lines_without_computing_levenshtein(spark, monkeypatch):
    monkeypatch.setattr(
        F, "levenshtein", lambda *_: raise_error("compared").cast("int")
    )
    rng = random.Random(10)
    pairs = [
        tuple(" ".join(random_words(rng, n))[:n] for _ in range(2))
        for n in range(40, 240, 10)
    ]
    df = make_df(spark, pairs, "one string, other string")
    similar_col = is_edit_similar(col("one"), col("other"), 0.9)
    assert collect_as_dict(df.withColumn("similar", similar_col)) == dict.fromkeys(
        pairs, False
    )


def test_keeps_first_line_of_each_connected_component(strained, staged_plans):
    rng = random.Random(2)
    similarity = LineSimilarity(blocks=6, block_bits=12)
    originals = [random_words(rng, 14) for _ in range(3)]
    line_pool = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3)))
        for _ in range(90)
    ]
    line_pool += [
        " ".join(originals[0][::-1]),
        " ".join(originals[1]).upper() + "!",
        "",
        "-- * --",
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6)))) for n in range(60)
    ]
    distinct_lines = {normal(line) for _, text in rows for line in text.split("\n")} - {
        ""
    }
    components = groups_of(
        pair for pair in combinations(distinct_lines, 2) if is_similar(*pair)
    )
    assert len(components) > 15

    seen, expected = set(), []
    for doc_id, text in rows:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if normal(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normal(line), {normal(line)}) - {""}
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        collect_sorted_rows(
            dedup_lines(documents(strained, rows[::-1]), similarity), *COLUMNS
        )
        == expected
    )
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(staged_plans)
    )


def test_small_group_lookup_does_not_shuffle_lines(strained, staged_plans):
    line = " ".join(random_words(random.Random(9), 30))
    result_df = dedup_lines(documents(strained, [(1, line), (2, line + "s")]))
    assert collect_as_dict(result_df, "doc.doc_id", "n_removed") == {1: 0, 2: 1}
    (rebalance_plan,) = [plan for plan in staged_plans if "REBALANCE" in plan]
    assert rebalance_plan.count("Exchange hashpartitioning") == 1


@pytest.mark.side_by_side
def test_removes_only_previously_seen_lines_from_edge_case_rows(spark):
    rows = edge_case_texts(long_words=20_000)
    texts = dict(rows)
    rows.append((2000, texts[1007] + "x\nown line"))
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0) for n, text in rows
    ]
    expected[rows.index((1005, "two  WORDS"))] = (1005, "", 1, 1)
    expected[rows.index((None, texts[1008]))] = (None, "", 1, 1)
    expected[-1] = (2000, "own line", 2, 1)
    result_df = dedup_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, *COLUMNS) == in_order(expected)
    assert collect_sorted_rows(result_df.where("emptied"), "doc.doc_id") == [
        (None,),
        (1005,),
    ]


@pytest.mark.side_by_side
def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
