"""Test model training and prediction on small datasets."""

import pytest

from linkscout import adjacency_of
from linkscout.learning import cold_start, evidence_models
from linkscout.sources.tables import table_path
from tests.support import make_edge_counts, make_df, collect_sorted_rows

WITNESSES_SCHEMA = (
    "_positive_witness array<string>, _negative_witness array<string>, verdict boolean"
)


@pytest.mark.side_by_side
def test_stance_model_uses_full_sentence_and_ignores_case(spark):
    labelled = [
        ("x causes y", "supports"),
        ("x never causes y", "refutes"),
        ("x and y", "neutral"),
    ]
    schema = "sentence string, stance string"
    model = evidence_models.fit_stance_model(
        make_df(spark, labelled * 20 + [("x", "odd")], schema)
    )
    test_rows = [
        ("well " * 5000 + "X NEVER CAUSES Y", "refutes"),
        *labelled,
        (None, "ignored"),
    ]
    predictions = evidence_models.predict_stances(
        make_df(spark, test_rows, schema), model
    ).collect()
    assert [row.predicted_stance for row in predictions] == [
        stance for _, stance in test_rows[:-1]
    ]


@pytest.mark.side_by_side
def test_cold_start_ranks_specific_words_above_common_words(spark):
    organs = {f"{organ}{n}": organ for organ in ("duct", "lobe") for n in range(5)}
    names = [(f"Fever of the {organ}", code) for code, organ in organs.items()]
    names += [
        ("Duct fever", "new"),
        ("Uncoded", None),
        ("Ache", "ache"),
        ("Unheard", "odd"),
    ]
    vocabulary_df = cold_start.extract_entity_words(
        make_df(spark, names, "name string, code string"),
        make_df(
            spark,
            [("new", None), ("duct0", [None, ""])],
            "code string, lines array<string>",
        ),
    )
    edges = [(code, f"{organ} pain") for code, organ in organs.items()] + [
        ("ache", "sting")
    ]
    rules = cold_start.fit_word_rules(
        vocabulary_df, adjacency_of(make_edge_counts(spark, edges))
    )
    suggestions_df = cold_start.suggest_from_words(
        vocabulary_df.filter("node = 'new'"), rules
    )
    assert collect_sorted_rows(suggestions_df, "rank", "other", "word", "score") == [
        (1, "duct pain", "duct", 5 / 8),
        (2, "lobe pain", "fever", 5 / 13),
        (3, "sting", "", 1 / 14),
    ]
    fallback_df = cold_start.suggest_from_words(
        vocabulary_df.filter("node = 'odd'"), rules
    )
    assert collect_sorted_rows(fallback_df, "rank", "other") == collect_sorted_rows(
        suggestions_df, "rank", "other"
    )
