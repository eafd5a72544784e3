"""Test substring and fuzzy joins against a brute-force comparison of all texts and names."""

import random

import pytest

from linkscout import resolve_entities
from linkscout.operators.matching import match_text, suggest_spellings
from tests.support import make_df, collect_as_dict, collect_sorted_rows

NAMES_SCHEMA = "name string, code string"


def random_texts(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randint(0, max_length) for _ in range(count)]
    return sorted(
        {"".join(rng.choices("aaaAb %É\U0001f912", k=length)) for length in lengths}
    )


@pytest.mark.side_by_side
def test_resolve_entities_finds_all_substring_matches(session):
    rng = random.Random(0)
    names = [
        (name, rng.choice(["1", "10", "9", None])) for name in random_texts(1, 150, 45)
    ]
    texts = [name[rng.randint(0, 4) : rng.randint(5, 45)].upper() for name, _ in names]
    texts += [*random_texts(2, 60, 20), None]
    coded_names = sorted((name.lower(), code) for name, code in names if code)
    expected = []
    for n, text in enumerate(texts):
        matches = [entry for entry in coded_names if text and text.lower() in entry[0]]
        expected.append(
            (n, *(matches[0] if matches else (None, None)), len(dict(matches)))
        )
    requests_df = make_df(session, enumerate(texts), "n int, content string")
    resolved_df = resolve_entities(requests_df, make_df(session, names, NAMES_SCHEMA))
    assert collect_sorted_rows(resolved_df, "n", "name", "code", "matches") == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("text", "expected"),
    [("BOLT", [("blue bolt", "3")]), ("%", []), ("", []), (None, [])],
)
def test_match_text_prefers_first_sorted_name_over_exact_match(spark, text, expected):
    names_df = make_df(
        spark, [("Bolt", "1"), ("Blue Bolt", "3"), ("A bolt", None)], NAMES_SCHEMA
    )
    assert collect_sorted_rows(match_text(text, names_df)) == expected


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.side_by_side
def test_spelling_suggestions_differ_by_exactly_one_code_point(session):
    names = [name.lower() for name in random_texts(3, 120, 5)]
    texts = sorted({text.lower() for text in random_texts(4, 150, 6)} - {""})
    matches_by_text = {
        text: [name for name in names if one_edit_apart(text, name)] for text in texts
    }
    suggestions_df = suggest_spellings(
        make_df(session, [(text,) for text in texts], "text string"),
        make_df(session, [(name, "code") for name in names], NAMES_SCHEMA),
    )
    assert collect_as_dict(suggestions_df) == {
        text: min(matches) for text, matches in matches_by_text.items() if matches
    }


@pytest.mark.side_by_side
def test_long_names_and_texts_are_matched_without_truncation(spark):
    name = "".join(random.Random(5).choices("abé ", k=200_000)) + "end"
    names_df = make_df(spark, [(name, "1")], NAMES_SCHEMA)
    requests_df = make_df(
        spark, [("END",), (name[1:],), (name[:-1] + "x",)], "content string"
    )
    assert collect_sorted_rows(resolve_entities(requests_df, names_df), "code") == [
        (None,),
        ("1",),
        ("1",),
    ]
    typos = [name[:-1], "x" + name, name[:77_777] + "x" + name[77_778:]]
    two_edits = name[:500] + "xx" + name[502:]
    texts_df = make_df(spark, [(text,) for text in [*typos, two_edits]], "text string")
    assert collect_as_dict(suggest_spellings(texts_df, names_df)) == dict.fromkeys(
        typos, name
    )
