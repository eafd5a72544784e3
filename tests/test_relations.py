"""Test building relations with evidence, attributes and aggregates from arbitrary tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, when

from linkscout import Hooks, build_relations, python_witness, rules, validate
from linkscout.functions.lists import count_non_null_items
from linkscout.operators.relations import sample_witnesses
from linkscout.operators.sql import SqlRegistry
from tests.support import make_df, collect_sorted_rows

PAIR_COLUMNS = ("a_node", "b_node")
WITNESS_COLUMNS = ("_positive_witness", "_negative_witness")

COLUMN_HOOKS = Hooks(
    lambda row: when(row["tag"] == "ok", row["qty"].cast("string")),
    rules.make_field_witness("tag", "tag", "bad"),
    rules.majority,
)


@pytest.fixture
def observations(spark):
    rows = [
        (1, 2, 10, "ok", 1),
        (2, 1, None, "bad", 2),
        (1, 2, 30, "ok", 3),
        (9, 10, 5, "bad", 4),
        (7, None, 1, None, 5),
        (None, None, 2, "ok", 6),
    ]
    return make_df(
        spark, rows, "src bigint, dst bigint, qty bigint, tag string, _seq bigint"
    )


def test_named_aggregates(observations):
    aggregate_names = [
        "_weight",
        "_sum_qty",
        "_avg_qty",
        "_count_qty",
        "_min_qty",
        "_max_qty",
    ]
    relations_df = build_relations(
        observations, "src", "dst", aggregates=aggregate_names
    )
    assert relations_df.columns == [
        *PAIR_COLUMNS,
        *WITNESS_COLUMNS,
        "qty",
        "tag",
        *aggregate_names,
    ]
    assert collect_sorted_rows(relations_df, *PAIR_COLUMNS, *aggregate_names) == [
        (None, None, 1, 2, 2.0, 1, 2, 2),
        ("1", "2", 3, 40, 20.0, 2, 10, 30),
        ("10", "9", 1, 5, 5.0, 1, 5, 5),
        ("7", "7", 1, 1, 1.0, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "name", ["weight", "_median_qty", "_sum_nothing", "_sum__seq", "_", ""]
)
def test_rejects_invalid_aggregate_names(observations, name):
    with pytest.raises(ValueError, match="unknown"):
        build_relations(observations, "src", "dst", aggregates=[name])


def test_missing_endpoint_error_includes_column_name(observations):
    with pytest.raises(ValueError, match="'target'"):
        build_relations(observations, "src", "target")


@pytest.mark.parametrize(
    ("order", "expected"),
    [(["_seq"], (10, "ok")), (["qty"], (10, "ok")), ([], (None, "bad"))],
)
def test_attributes_come_from_same_row(observations, order, expected):
    relations_df = build_relations(observations, "src", "dst", first_by=order)
    assert collect_sorted_rows(relations_df.filter("a_node = '1'"), "qty", "tag") == [
        expected
    ]


@pytest.mark.side_by_side
def test_attributes_support_special_characters_in_names_and_complex_types(spark):
    input_df = spark.sql(
        "SELECT 2 AS `from.id`, 1 AS `to id`, map('k', 1) AS extra, 4 AS `unit.cost`"
    )
    relations_df = build_relations(
        input_df, "from.id", "to id", aggregates=["_sum_unit.cost"]
    )
    assert [tuple(row) for row in relations_df.collect()] == [
        ("1", "2", [], [], {"k": 1}, 4, 4)
    ]


@pytest.mark.parametrize("written_in", ["columns", "python"])
def test_witnesses_and_validator(observations, written_in):
    hooks = COLUMN_HOOKS
    if written_in == "python":
        hooks = Hooks.from_python(
            lambda row: row.qty if row.tag == "ok" else None,
            lambda row: row.tag if row.tag == "bad" else None,
            lambda positive, negative: len(positive) > len(negative) or None,
        )
    relations_df = build_relations(observations, "src", "dst", hooks)
    assert collect_sorted_rows(relations_df, *PAIR_COLUMNS, *WITNESS_COLUMNS) == [
        (None, None, ["2"], []),
        ("1", "2", ["10", "30"], ["bad"]),
        ("10", "9", [], ["bad"]),
        ("7", "7", [], []),
    ]
    valid_df = validate(relations_df, hooks.validator)
    assert valid_df.columns == [*PAIR_COLUMNS, "qty", "tag", "_weight"]
    assert collect_sorted_rows(valid_df, *PAIR_COLUMNS) == [(None, None), ("1", "2")]
    assert validate(relations_df).count() == 4


def test_hooks_receive_ordered_pair_without_internal_columns(observations):
    hooks = Hooks(python_witness(lambda row: " ".join(row.asDict())))
    relations_df = build_relations(observations.filter("src = 9"), "src", "dst", hooks)
    assert collect_sorted_rows(relations_df, WITNESS_COLUMNS[0]) == [
        (["a_node b_node qty tag"],)
    ]


def test_hooks_skip_pairs_dropped_by_cap(observations):
    def fail_on_capped_pair(row):
        if row.a_node == "1":
            raise RuntimeError("a capped pair reached the hook")

    relations_df = build_relations(
        observations, "src", "dst", Hooks(python_witness(fail_on_capped_pair)), cap=3
    )
    assert [row[0] for row in collect_sorted_rows(relations_df)] == [None, "10", "7"]


def test_witness_lists_require_cap(observations):
    with pytest.raises(ValueError, match="need a cap"):
        build_relations(observations, "src", "dst", COLUMN_HOOKS, cap=None)


@pytest.mark.side_by_side
def test_samples_do_not_depend_on_row_order(spark):
    rows = [(None, None, n, "confirmed") for n in range(50)] + [
        ("x", None, 99, "ruled_out")
    ]
    schema = "src string, dst string, id bigint, finding string"
    hooks = rules.clinical_findings("id")
    forward, backward = (
        collect_sorted_rows(
            sample_witnesses(make_df(spark, ordered_rows, schema), "src", "dst", hooks)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert forward[0][:4] == (None, None, 50, 0) and len(forward[0][4]) == 5
    assert forward[1] == ("x", "x", 0, 1, [], [99])


def test_sql_registries_expose_hooks_and_reject_name_collisions(spark, observations):
    relations_df = build_relations(observations, "src", "dst", COLUMN_HOOKS)
    witness_args = ", ".join(WITNESS_COLUMNS)
    with SqlRegistry(spark) as first_registry:
        first_registry.relations("all_of_first", relations_df, evidence=True)
        first_registry.validator("first_accepts", rules.MAJORITY_SQL)
        first_registry.witness("first_marker", rules.make_note_marker_witness("+"))
        with SqlRegistry(spark) as second_registry:
            second_registry.relations("valid_for_second", relations_df, rules.majority)
            second_registry.validator(
                "second_accepts", lambda positive, negative: not negative
            )
            with pytest.raises(ValueError, match="already has"):
                second_registry.validator("first_accepts", "true")
            with pytest.raises(AnalysisException):
                second_registry.relations("all_of_first", relations_df)
            valid_df = spark.sql("SELECT a_node FROM valid_for_second")
            no_negatives_df = spark.sql(
                f"SELECT a_node FROM all_of_first WHERE second_accepts({witness_args})"
            )
        assert not spark.catalog.functionExists("second_accepts")
        accepted_df = spark.sql(
            f"SELECT a_node FROM all_of_first WHERE first_accepts({witness_args})"
        )
        assert collect_sorted_rows(
            spark.sql("SELECT first_marker(struct('x +Kelt' AS note))")
        ) == [("kelt",)]
    assert (
        collect_sorted_rows(accepted_df)
        == collect_sorted_rows(valid_df)
        == [(None,), ("1",)]
    )
    assert collect_sorted_rows(no_negatives_df) == [(None,), ("7",)]


@pytest.mark.side_by_side
def test_sql_similarity_matches_column_api(spark):
    rows = [(["a", "a", "b", None], ["b", "c", None]), ([], None), (["a"], [])]
    arrays_df = make_df(spark, rows, "x array<string>, y array<string>")
    with SqlRegistry(spark) as registry:
        registry.similarity("overlap_of")
        scores_df = arrays_df.select(
            expr("overlap_of(x, y)"), count_non_null_items("x", "y")
        )
    assert collect_sorted_rows(scores_df) == [(None, None), (0, 0), (1 / 3, 1 / 3)]
