"""Test a custom hooks module from the CLI to every output. Email addresses are fictitious."""

import json

import pyarrow.parquet as pq
import pytest

from linkscout import (
    HookBundle,
    Hooks,
    TableStore,
    discover,
    discover_for,
    load_hooks,
    rules,
)
from linkscout.cli import main
from linkscout.sources.csv_export import read_export
from tests import brute_force
from tests.odd_tables import START, write_tables
from tests.support import (
    arrow_table,
    make_edge_counts,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
)

CUSTOM_HOOK_ARGS = ["--hooks", __name__]
LINES = ["a x", "x banned", "x banned", "x kept"]
DESCRIPTIONS = {"banned": ["no"], "kept": ["yes"]}


def candidate_negative(row):
    return rules.make_field_witness("b_node", "b_node", "banned")(row)


candidate_validator = rules.make_undisputed_validator(0)


@pytest.fixture
def at(tmp_path):
    """Write a small graph to ``tmp_path`` as tables and raw files, and return a path resolver."""
    tables = {
        "edge_lines": [(n, 1, "fen", line) for n, line in enumerate(LINES)],
        "disease_names": [("ache", "a")],
        "disease_descriptions": DESCRIPTIONS.items(),
        "search_requests": [(1, START, "a@x", "ache")],
        "request_posts": [(1, START, '{"to": "a@x", "content": "ache"}')],
    }
    write_tables(tables, str(tmp_path))
    (tmp_path / "edges").write_text("\n".join(LINES))
    dictionaries = {"names": {"ache": "a"}, "labels": {}, "descriptions": DESCRIPTIONS}
    for name, content in dictionaries.items():
        (tmp_path / name).write_text(json.dumps(content))
    return lambda name: str(tmp_path / name)


def build_path_args(resolve_path, *options: str) -> list[str]:
    return [arg for option in options for arg in (f"--{option}", resolve_path(option))]


def test_validator_excludes_pair_from_exports_and_search_reports(spark, at):
    path_args = build_path_args(
        at, "edges", "names", "labels", "descriptions", "export"
    )
    expected_report = [("ache\nweight 1\nyes",)]
    expected_export = [("a", "kept", 1.0)]

    main(
        [
            "search",
            "--text",
            "ache",
            *path_args,
            *CUSTOM_HOOK_ARGS,
            "--output",
            at("one"),
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(at("one")), "report") == expected_report
    )
    assert collect_sorted_rows(read_export(spark, at("export"))) == expected_export

    backlog_command = [
        "answer-and-export",
        "--table",
        at("search_requests.parquet"),
        *path_args,
    ]
    main([*backlog_command, "--output", at("all")])
    assert read_export(spark, at("export")).count() == 2
    main([*backlog_command, *CUSTOM_HOOK_ARGS, "--output", at("all")])
    main(
        [
            "stream-service",
            "--data-dir",
            at(""),
            *CUSTOM_HOOK_ARGS,
            "--output",
            at("service"),
        ]
    )
    main(
        [
            "export",
            *build_path_args(at, "edges", "labels"),
            *CUSTOM_HOOK_ARGS,
            "--output",
            at("csv"),
        ]
    )
    for store_name, export_name in (("all", "export"), ("service", "csv")):
        assert (
            collect_sorted_rows(
                TableStore(spark, at(store_name)).read("outbox"), "report"
            )
            == expected_report
        )
        assert (
            collect_sorted_rows(read_export(spark, at(export_name))) == expected_export
        )


def test_discovery_reruns_from_stored_relation_tables(spark, at):
    observations = {"known": [(2, 1)], "candidates": [(1, 2), (3, 1), (1, "banned")]}
    for name, side in (("known", "known"), ("candidates", "candidate")):
        rows = [tuple(map(str, node_pair)) for node_pair in observations[name]]
        pq.write_table(arrow_table(rows, "x string, y string"), at("observed"))
        input_args = ["--table", at("observed"), "--source", "x", "--target", "y"]
        main(
            [
                "relations",
                *input_args,
                *CUSTOM_HOOK_ARGS,
                "--side",
                side,
                "--output",
                at(name),
            ]
        )
    command = ["discover-tables", *build_path_args(at, "known", "candidates", "output")]
    for hook_args, expected in (
        ([], [("3",), ("banned",)]),
        (CUSTOM_HOOK_ARGS, [("3",)]),
    ):
        main([*command, *hook_args])
        assert (
            collect_sorted_rows(spark.read.parquet(at("output")), "b_node") == expected
        )
    with pytest.raises(ValueError, match="lacks a_node, b_node, _positive_witness"):
        main([*command, "--known", at("observed")])


@pytest.mark.parametrize(
    "address", ["no_such_module", "json", "linkscout.rules:majority", ""]
)
def test_load_hooks_error_includes_import_path(address):
    with pytest.raises(ValueError, match=f"cannot load hooks from '{address}'"):
        load_hooks(address)


def test_count_validators_avoid_arrays_and_match_array_validators(spark):
    edges = brute_force.random_edges(5, 12, 150)
    count_hooks = rules.REPEATED_EVIDENCE
    edges_df = make_edge_counts(spark, edges)
    known = brute_force.edge_weights(edges)
    walk_counts = brute_force.walk_weights(edges).items()
    expected = {
        node_pair: n
        for node_pair, n in walk_counts
        if n >= 10 and known[node_pair] < 2 and len({*node_pair}) > 1
    }

    def to_array_hooks(side_hooks: Hooks) -> Hooks:
        return Hooks(
            side_hooks.positive, side_hooks.negative, side_hooks.validator.__call__
        )

    for hooks in (
        count_hooks,
        HookBundle(
            to_array_hooks(count_hooks.known), to_array_hooks(count_hooks.candidate)
        ),
    ):
        novel_df = discover(edges_df, hooks)
        physical_plan = novel_df._jdf.queryExecution().executedPlan().toString()
        assert collect_as_dict(novel_df) == expected and (
            "array_repeat" in physical_plan
        ) == (hooks is not count_hooks)
        entity_pairs_df = discover_for(
            edges_df, make_df(spark, [("3",)], "entity string"), hooks=hooks
        )
        assert {
            brute_force.pair(*node_pair): n
            for node_pair, n in collect_as_dict(entity_pairs_df).items()
        } == {node_pair: n for node_pair, n in expected.items() if "3" in node_pair}
