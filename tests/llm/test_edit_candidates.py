"""Test recall and shuffle volume of edit-distance candidate generation on synthetic text."""

import random

import pytest
from pyspark.sql.functions import broadcast

from linkscout.llm.edit_candidates import candidate_pairs
from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from tests.llm.made_up import random_words
from tests.support import make_df, collect_sorted_rows
from tests.test_traffic import traffic


def make_texts_df(spark, texts: list[str]):
    rows = [
        (node, node, text, len(text)) for node, text in enumerate(dict.fromkeys(texts))
    ]
    return make_df(spark, rows, "node long, root long, text string, size int")


def with_tile_rows(spark, tile_rows: int):
    session = spark.newSession()
    session.conf.set(TILE_ROWS_CONF_KEY, str(tile_rows))
    return session


def damaged(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply synthetic insertions, deletions and substitutions at random positions."""
    edit_types = rng.choice(["i", "d", "s", "ids"])
    for pos in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        edit_type = rng.choice(edit_types)
        text = (
            text[:pos]
            + rng.choice("7ÿĀ") * (edit_type != "d")
            + text[pos + (edit_type != "i") :]
        )
    return text


def assert_no_pair_is_missed(df, percent: int) -> None:
    right_df = broadcast(
        df.selectExpr("node AS other", "text AS second", "size AS second_size")
    )
    pairs = df.crossJoin(right_df).filter("node < other")
    max_edits = f"int({100 - percent} * greatest(size, second_size) div 100)"
    expected = collect_sorted_rows(
        pairs.filter(f"levenshtein(text, second) <= {max_edits}"), "node", "other"
    )
    candidates = {
        tuple(sorted(pair)) for pair in candidate_pairs(df, percent / 100).collect()
    }
    assert len(expected) >= 100 and not set(expected) - candidates


@pytest.mark.side_by_side
@pytest.mark.parametrize("percent", [95, 90, 75, 40])
def test_finds_pairs_at_threshold_across_scripts_and_repetitive_text(spark, percent):
    rng, texts = random.Random(percent), []
    for size in range(12, 220, 4):
        alphabet = rng.choice(
            ["ab", "abcdefgh éß", "жзийклм ", "一丁七\U00020000\U00020080"]
        )
        period = rng.choice([3, 8, size, size])
        text = ("".join(rng.choices(alphabet, k=period)) * size)[:size]
        texts += [
            text,
            *[damaged(rng, text, size * (100 - percent) // 100) for _ in range(4)],
        ]
    assert_no_pair_is_missed(make_texts_df(with_tile_rows(spark, 1500), texts), percent)


def test_finds_pairs_across_splits_of_a_skewed_key(spark, staged_plans):
    rng = random.Random(1)
    texts = [
        "a made up sentence with a number " + f"{rng.getrandbits(96):x}"
        for _ in range(300)
    ]
    texts += [text[:33] + damaged(rng, text[33:], 5) for text in texts]
    assert_no_pair_is_missed(make_texts_df(with_tile_rows(spark, 2500), texts), 90)
    assert "explode(sequence(0, (shares" in "".join(staged_plans)


def test_shuffled_rows_scale_linearly_with_input_size(spark, tmp_path_factory):
    session = with_tile_rows(spark, 1000)
    rng = random.Random(2)

    def count_shuffled_rows(num_texts: int) -> int:
        df = make_texts_df(
            session, [" ".join(random_words(rng, 30))[:70] for _ in range(num_texts)]
        )
        with traffic(session, tmp_path_factory.mktemp("events")) as metrics:
            candidate_pairs(df, 0.9).count()
        return metrics["rows"]

    assert count_shuffled_rows(300) < 6 * count_shuffled_rows(60)


def test_finds_all_pairs_in_zones_too_large_to_slice(spark, staged_plans):
    rng = random.Random(3)
    sizes = [70] * 150 + [*range(100, 220, 12)]
    texts = ["".join(rng.choices("abcdefghijklmnop", k=size)) for size in sizes]
    texts += [damaged(rng, text, len(text) // 10) for text in texts]
    assert_no_pair_is_missed(make_texts_df(with_tile_rows(spark, 40), texts), 90)
    join_plans = [plan for plan in staged_plans if "ShuffledHashJoin" in plan]
    assert {"ShuffledHashJoin [lot" in plan for plan in join_plans} == {True, False}


def test_scans_per_plan_do_not_grow_with_batch_count(spark, staged_plans):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=70)) for _ in range(300)]

    def count_plans_and_max_scans(session) -> tuple[int, int]:
        staged_plans.clear()
        candidate_pairs(make_texts_df(session, texts), 0.9)
        return len(staged_plans), max(plan.count("FileScan") for plan in staged_plans)

    baseline = count_plans_and_max_scans(spark)
    tiled = count_plans_and_max_scans(with_tile_rows(spark, 150))
    assert tiled[0] >= baseline[0] + 3 and tiled[1] == baseline[1]
